"""Laws that hold whatever the data: cascades leave no orphan, splits
partition their input, and results do not depend on the partition count."""

import pytest
from ledgerline.plans import bank_reports
from tests.compare import rows_of_spark


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("job", [bank_reports.balance_summary_job, bank_reports.daily_transactions_job,
                                 ])
def test_results_do_not_depend_on_partition_count(spark, root, job):
    results = []
    for parts in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(rows_of_spark(job(spark, root)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_summary_refresh_publishes_versions_and_reports_changes(spark, data_dir, tmp_path):
    from ledgerline.plans import summaries

    root = f"{data_dir}/sf0.001"
    table = summaries.department_summary_table(spark, root, str(tmp_path / "summary"))
    with pytest.raises(RuntimeError):
        table.read()
    first = table.refresh()
    assert first.where("change = 'added'").count() == table.read().count()
    assert table.refresh().count() == 0
    assert table.current_version().strip() == "v000002"


def _serial_batches(staff_rows, dept_ids):
    target, out = set(), {}
    by_date = {}
    for r in staff_rows:
        by_date.setdefault(r.hire_date, []).append(r)
    for d in sorted(by_date):
        rows = by_date[d]
        ids = [r.emp_id for r in rows]
        ok = all(
            r.emp_id is not None and ids.count(r.emp_id) == 1 and r.emp_id not in target
            and (r.dept_id is None or r.dept_id in dept_ids) and (r.salary is None or r.salary > 0)
            for r in rows)
        if ok:
            target.update(ids)
        out[d] = (len(rows), ok)
    return out


def test_fingerprint_sees_a_changed_or_missing_row(spark):
    from ledgerline.sources.backup import fingerprint

    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k long, v string")
    same = spark.createDataFrame([(2, None), (1, "x"), (2, None)], "k long, v string")
    changed = spark.createDataFrame([(1, "y"), (2, None), (2, None)], "k long, v string")
    fewer = spark.createDataFrame([(1, "x"), (2, None)], "k long, v string")
    fa = tuple(fingerprint(a).first())
    assert tuple(fingerprint(same).first()) == fa
    assert tuple(fingerprint(changed).first()) != fa
    assert tuple(fingerprint(fewer).first()) != fa


def test_clock_based_reports_ignore_the_session_time_zone(spark, data_dir):
    from ledgerline.streaming import jobs
    from tests.compare import assert_same_rows

    root = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert_same_rows(bank_reports.suspicious_activity_job(spark, root), root, bank_reports.SUSPICIOUS_ACTIVITY_SQL)
        assert_same_rows(jobs.burst_senders_stream_job(spark, root), root, jobs.BURST_SENDERS_STREAM_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
