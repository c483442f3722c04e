"""The whole bank run against a one-at-a-time version, and accounts and batches that follow from payroll."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.plans import bank_run
from ledgerline.plans.payroll import post_salaries
from ledgerline.sources.tables import read_tables
from tests import brute_force as ref
from tests.test_statements import table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_run_stopped_after_the_salaries_ends_like_a_whole_one(spark, data_dir, tmp_path, scale):
    root, out = f"{data_dir}/{scale}", str(tmp_path)
    post_salaries(*read_tables(spark, root, "payroll_batches", "bank_accounts", "bank_customers", "ledger_txns"), f"{out}/salaries")
    with pytest.raises(RuntimeError):
        bank_run.result(spark, out, "bank_accounts")
    got = {r[0]: tuple(r[1:]) for r in bank_run.closing_balances_job(spark, root, out).collect()}
    assert got == ref.full_run(root)
    assert sum(r[1] for r in got.values()) == sum(r[2] for r in got.values()) > 0
    assert {r.account_id: r.balance for r in bank_run.result(spark, out, "bank_accounts").collect()} == {a: r[3] for a, r in got.items()}
    ids = [r.transaction_id for r in bank_run.result(spark, out, "transactions").collect()]
    assert len(ids) == len(set(ids)) and max(ids) - min(ids) + 1 == len(ids)


def batch(i, company, *items):
    """A made-up salary batch."""
    return {"batch_id": i, "company_account": company, "submitted_at": dt.datetime(2024, 5, i),
            "items": json.dumps([{"iin": iin, "amount": 5, "description": None} for iin in items])}


def test_payees_get_one_account_however_often_the_job_runs(spark, tmp_path):
    root = str(tmp_path / "tables")

    def store(name, *rows):
        table(spark, name, *rows).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    store("payroll_batches", batch(1, "C", "a", "b", "b", None, "x"), batch(2, "C", "c", "d", "b"))
    store("bank_customers", *({"customer_id": i, "iin": iin} for i, iin in [(9, "a"), (4, "b"), (5, "b"), (6, "c"), (2, "d")]))
    accounts = [{"account_id": i, "customer_id": c, "currency": k, "account_number": n} for i, c, k, n in [
        (11, 9, "KZT", "A"), (12, 4, "kzt", "P000000000000000099"), (13, 6, "KZT", "B"), (14, 6, "KZT", None), (20, None, "KZT", "D")]]
    store("bank_accounts", *accounts)
    expected = {("a", 9, "existing", 11), ("b", 4, "opened", 22), ("c", 6, "ambiguous", None), ("d", 2, "opened", 21), ("x", None, "unknown_customer", None)}
    state = str(tmp_path / "state")
    assert {tuple(r) for r in bank_run.payee_accounts_job(spark, root, state).collect()} == expected
    assert {tuple(r) for r in bank_run.payee_accounts_job(spark, root, state).collect()} == expected
    opened = bank_run.VersionedTable(spark, f"{state}/opened_accounts").read().collect()
    assert {(r.account_id, r.customer_id, r.account_number, r.currency, r.balance, r.is_active) for r in opened} == {
        (21, 2, "P000000000000000100", "KZT", 0, True), (22, 4, "P000000000000000101", "KZT", 0, True)}
    assert all(r.opened_at for r in opened)
    # The opened accounts reach the accounts table, and a customer comes by a second one.
    store("bank_accounts", *accounts, *(r.asDict() for r in opened), {"account_id": 30, "customer_id": 2, "currency": "KZT"})
    store("payroll_batches", batch(1, "C", "b", "d"))
    assert {tuple(r) for r in bank_run.payee_accounts_job(spark, root, state).collect()} == {("b", 4, "opened", 22), ("d", 2, "ambiguous", None)}


def test_failed_items_are_gathered_per_company(spark):
    batches = table(spark, "payroll_batches", batch(1, "C"), batch(2, "B"), batch(2, "B"), batch(3, "C"), batch(4, "A"))
    outcomes = spark.createDataFrame(
        [(3, 0, "x", Decimal(1), "account_not_found", "late"), (1, 1, "y", Decimal(2), "insufficient_company_funds", None), (1, 0, None, Decimal(2), "account_not_found", None),
         (2, 0, "x", Decimal(4), "account_not_found", None), (2, 1, "x", Decimal(0), "invalid_amount", None), (4, 0, "x", Decimal(9), None, None)],
        "batch_id long, item_no int, iin string, amount decimal(15,2), reason string, description string")
    got = {(r.batch_id, r.company_account, r.item_count, int(r.total), tuple((i.iin, int(i.amount), i.description) for i in r["items"])) for r in bank_run.retry_batches(outcomes, batches).collect()}
    assert got == {(5, "C", 3, 5, ((None, 2, None), ("y", 2, None), ("x", 1, "late"))), (6, "B", 1, 4, (("x", 4, None),))}

