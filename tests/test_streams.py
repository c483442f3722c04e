"""Streaming jobs: a stop and restart in the middle neither loses nor double-counts."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming import jobs
from ledgerline.streaming.upsert import VersionedTable


def _txn(tid, frm, to, amount, typ, status, ts):
    return (tid, frm, to, Decimal(amount) if amount is not None else None, "KZT", Decimal("1"),
            Decimal(amount) if amount is not None else None, typ, status, ts, ts, "made-up test row")


def _write_part(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["ledger_txns"]).coalesce(1).write.mode("append").parquet(folder)


def test_daily_totals_and_balances_survive_restart(spark, tmp_path):
    root = str(tmp_path / "tables")
    state = str(tmp_path / "state")
    day1 = dt.datetime(2025, 3, 1, 10, 0)
    day2 = dt.datetime(2025, 3, 2, 9, 30)
    first = [
        _txn(1, 10, 20, "100.00", "transfer", "completed", day1),
        _txn(2, None, 10, "50.00", "deposit", "completed", day1),
        _txn(3, 20, 20, "5.00", None, "completed", day1),
    ]
    second = [
        _txn(1, 10, 20, "100.00", "transfer", "completed", day1),  # re-delivered after the restart
        _txn(4, 20, 99, "7.00", "transfer", "completed", day2),    # unknown receiver
        _txn(5, 10, 20, None, "transfer", "completed", day2),
        _txn(6, 10, 20, "1.00", "transfer", "failed", day2),
    ]
    accounts = spark.createDataFrame(
        [(10, 1, "A", "KZT", Decimal("1000.00"), True, day1, None),
         (20, 2, "B", "KZT", None, True, day1, None)], SCHEMAS["bank_accounts"])
    accounts.write.parquet(f"{root}/bank_accounts.parquet")
    _write_part(spark, first, f"{root}/ledger_txns.parquet")
    jobs.daily_totals(spark, root, state)
    jobs.balance_upserts(spark, root, state)
    _write_part(spark, second, f"{root}/ledger_txns.parquet")
    totals = {(r.txn_date, r.type): (r.txn_count, r.total_volume) for r in jobs.daily_totals(spark, root, state).collect()}
    assert totals == {
        (dt.date(2025, 3, 1), "transfer"): (1, Decimal("100.00")),
        (dt.date(2025, 3, 1), "deposit"): (1, Decimal("50.00")),
        (dt.date(2025, 3, 1), None): (1, Decimal("5.00")),
        (dt.date(2025, 3, 2), "transfer"): (3, Decimal("8.00")),
    }
    bal = {r.account_id: (r.balance, r.updates) for r in jobs.balance_upserts(spark, root, state).collect()}
    assert bal == {10: (Decimal("950.00"), 2), 20: (None, 3)}


def test_request_problems(spark):
    rows = [(1, "A", "B", Decimal("5"), "KZT"), (2, "  ", "B", Decimal("5"), "KZT"), (3, "A", "B", Decimal("0"), "KZT"),
            (4, "A", "B", Decimal("5"), " "), (5, "A", None, None, None)]
    df = spark.createDataFrame(rows, "request_seq long, from_account string, to_account string, "
                                     "amount decimal(15,2), currency string")
    got = {r.request_seq: r.problem for r in jobs.request_problem(df).collect()}
    assert got == {1: None, 2: "missing_account", 3: "invalid_amount", 4: "missing_currency", 5: "missing_account"}


def test_late_rows_raise_a_window_after_restart(spark, tmp_path):
    root = str(tmp_path / "tables")
    state = str(tmp_path / "state")
    hour = dt.datetime(2025, 5, 1, 14, 0)
    first = [_txn(i, 7, 8, "1.00", "transfer", "completed", hour + dt.timedelta(minutes=i)) for i in range(1, 9)]
    _write_part(spark, first, f"{root}/ledger_txns.parquet")
    assert jobs.burst_alerts(spark, root, state).count() == 0
    late = [_txn(i, 7, 8, "1.00", "transfer", "failed", hour + dt.timedelta(minutes=i)) for i in range(8, 12)]
    _write_part(spark, late, f"{root}/ledger_txns.parquet")
    got = [(r.from_account_id, r.window_start, r.txn_count) for r in jobs.burst_alerts(spark, root, state).collect()]
    assert got == [(7, hour, 11)]


def test_intake_lands_each_request_once_across_restarts(spark, tmp_path):
    root = str(tmp_path / "tables")
    state = str(tmp_path / "state")
    schema = "request_seq long, from_account string, to_account string, amount decimal(15,2), currency string, " \
             "description string, requested_at timestamp_ntz"
    t = dt.datetime(2025, 1, 1)
    part1 = [(1, "A", "B", Decimal("5"), "KZT", "made-up", t), (2, " ", "B", Decimal("5"), "KZT", "made-up", t)]
    part2 = [(1, "A", "B", Decimal("5"), "KZT", "made-up", t), (3, "A", "B", None, "KZT", "made-up", t)]
    spark.createDataFrame(part1, schema).coalesce(1).write.mode("append").parquet(f"{root}/transfer_requests.parquet")
    jobs.request_intake_stream_job(spark, root, state)
    spark.createDataFrame(part2, schema).coalesce(1).write.mode("append").parquet(f"{root}/transfer_requests.parquet")
    got = sorted((r.request_seq, r.valid, r.problem) for r in jobs.request_intake_stream_job(spark, root, state).collect())
    assert got == [(1, True, None), (2, False, "missing_account"), (3, False, "invalid_amount")]


def test_upserts_store_only_changed_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["k"], whole_every=3)

    def rows(*values):
        return spark.createDataFrame(values, "k long, v string")

    table.initialise(rows((1, "a"), (2, "b"), (None, "c")))
    table.upsert(rows((2, "B"), (None, None)), 0)
    assert spark.read.parquet(f"{tmp_path}/c{1:012d}").count() == 2
    # A batch that stopped while writing left a folder without its mark.
    rows((1, "half")).write.parquet(f"{tmp_path}/c{2:012d}")
    (tmp_path / f"c{2:012d}" / "_SUCCESS").unlink()
    assert {tuple(r) for r in table.read().collect()} == {(1, "a"), (2, "B"), (None, None)}
    for _ in range(2):
        table.upsert(rows((3, "d")), 1)
        table.upsert(rows((3, "D"), (1, None)), 2)
        assert {tuple(r) for r in table.read().collect()} == {(1, None), (2, "B"), (3, "D"), (None, None)}
    assert spark.read.parquet(f"{tmp_path}/v{3:012d}").count() == 4


@pytest.mark.parametrize("job, name", [
    (jobs.balance_upsert_stream_job, "balances"),
    (jobs.burst_senders_stream_job, "burst_alerts"),
    (jobs.daily_totals_stream_job, "daily_totals"),
    (jobs.request_intake_stream_job, "request_intake"),
])
def test_small_files_share_a_micro_batch(spark, tmp_path, job, name):
    root, state = str(tmp_path / "tables"), tmp_path / "state"
    day = dt.datetime(2025, 3, 1, 10, 0)
    account = (7, 1, "A", "KZT", Decimal("50.00"), True, day, None)
    spark.createDataFrame([account], SCHEMAS["bank_accounts"]).write.parquet(f"{root}/bank_accounts.parquet")
    for i in range(12):
        _write_part(spark, [_txn(i, 7, 8, "1.00", "transfer", "completed", day)], f"{root}/ledger_txns.parquet")
        request = (i, "A", "B", Decimal("5"), "KZT", "made-up test row", day)
        spark.createDataFrame([request], SCHEMAS["transfer_requests"]).coalesce(1).write.mode("append").parquet(f"{root}/transfer_requests.parquet")
    rows = job(spark, root, str(state)).collect()
    assert len(rows) == (12 if name == "request_intake" else 1)
    assert [f.name for f in (state / "_checkpoints" / name / "commits").iterdir() if f.name.isdigit()] == ["0"]
