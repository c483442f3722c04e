"""Loading: rows without a reference are spread over the tasks that check references."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.sources import loading
from ledgerline.sources.tables import SCHEMAS


def test_rows_without_a_reference_do_not_meet_in_one_task(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [(i, None, None if i % 50 else i, None, None, None, None, None, "completed", day, None, "made-up test row") for i in range(400)]
    accounts = [(i, None, str(i), None, None, None, day, None) for i in range(0, 400, 100)]
    raw = {"ledger_txns": spark.createDataFrame(rows, SCHEMAS["ledger_txns"]), "bank_accounts": spark.createDataFrame(accounts, SCHEMAS["bank_accounts"])}
    rules = next(r for r in loading.BANK_RULES if r.table == "ledger_txns")
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        tagged = loading.tag_rows(rules, raw).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.transaction_id for r in tagged if r.broken_rules} == {50, 150, 250, 350}
    assert len(tagged) == 400
    assert max(sum(r.task == task for r in tagged) for task in range(8)) < 100
