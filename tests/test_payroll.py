"""Payroll jobs against a brute-force batch-by-batch version."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import payroll
from tests import brute_force as ref


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_payroll_matches_serial(spark, root):
    exp = ref.payroll(root)
    got = {(r.batch_id, r.item_no): (r.iin, r.amount, r.status, r.reason, r.payee_account_id)
           for r in payroll.payroll_process_job(spark, root).collect()}
    assert got == exp


def test_summary_counts_add_up(spark, root):
    exp = ref.payroll(root)
    for r in payroll.payroll_summary_job(spark, root).collect():
        items = sorted((k[1], v) for k, v in exp.items() if k[0] == r.batch_id)
        assert r.success_count + r.failed_count == len(items)
        assert r.failed_iins == [v[0] for _, v in items if v[2] == "failed"]


def test_bad_amount_rejects_the_batch(spark):
    # made-up batch: one item amount is not a number
    batches = spark.createDataFrame(
        [(1, "ACC1", '[{"iin": "1", "amount": "abc"}, {"iin": "2", "amount": 5}]', None)],
        "batch_id long, company_account string, items string, submitted_at timestamp_ntz")
    accounts = spark.createDataFrame(
        [(7, 1, "ACC1", "KZT", 100, True, None, None)],
        "account_id long, customer_id long, account_number string, currency string, balance int, "
        "is_active boolean, opened_at timestamp_ntz, closed_at timestamp_ntz",
    ).withColumn("balance", F.col("balance").cast("decimal(15,2)"))
    customers = spark.createDataFrame([(1, "2")], "customer_id long, iin string")
    got = sorted((r.item_no, r.reason) for r in payroll.pay(batches, accounts, customers).collect())
    assert got == [(0, "bad_amount"), (1, "bad_amount")]


def test_failure_json_lists_failed_items_in_order(spark):
    import json
    outcomes = spark.createDataFrame(
        [(1, 1, "b", "failed", "account_not_found"), (1, 0, "a", "failed", "invalid_amount"),
         (1, 2, "c", "paid", None), (2, 0, None, "paid", None)],
        "batch_id long, item_no int, iin string, status string, reason string")
    got = {r.batch_id: json.loads(r.failed_details) for r in payroll.failures_json(outcomes).collect()}
    assert got == {1: [{"iin": "a", "error": "invalid_amount"}, {"iin": "b", "error": "account_not_found"}], 2: []}


def test_amounts_are_read_exactly(spark):
    # made-up batch with a large JSON number and a numeric string
    batches = spark.createDataFrame(
        [(1, "X", '[{"iin": "1", "amount": 123456789012.67}, {"iin": "2", "amount": "99.50"}]', None)],
        "batch_id long, company_account string, items string, submitted_at timestamp_ntz")
    got = sorted((r.item_no, r.amount, r.bad_text) for r in payroll.items(batches).collect())
    assert [(i, str(a.normalize()), b) for i, a, b in got] == [(0, "123456789012.67", False), (1, "99.5", False)]
