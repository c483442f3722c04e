"""Broken transfer rules and traced money against a replay of the history, and on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import ledger_audit
from tests import brute_force as ref
from tests.test_statements import table


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_breaches_match_replay(spark, root):
    got = ledger_audit.rule_breaches_job(spark, root).collect()
    assert {(r.transaction_id, r.rule): r.excess for r in got} == ref.rule_breaches(root)
    assert len(got) == len({(r.transaction_id, r.rule) for r in got})


def test_traced_accounts_match_replay(spark, root):
    got = ledger_audit.blocked_funds_job(spark, root).collect()
    assert {r.account_id: (r.reached_at, r.transaction_id) for r in got} == ref.blocked_funds(root)


def move(i, source, target, amount, at, **more):
    return {"transaction_id": i, "from_account_id": source, "to_account_id": target, "amount": Decimal(amount), "amount_kzt": Decimal(amount),
            "type": "transfer", "status": "completed", "created_at": dt.datetime(2024, 3, 1) + dt.timedelta(minutes=at)} | more


def test_each_rule_looks_only_at_what_came_before(spark):
    customers = table(spark, "bank_customers", {"customer_id": 1, "daily_limit_kzt": Decimal(100)})
    accounts = table(spark, "bank_accounts", {"account_id": 1, "customer_id": 1, "balance": Decimal(60)}, {"account_id": 2, "customer_id": 9, "balance": Decimal(0)}, {"account_id": 3})
    history = table(
        spark, "ledger_txns",
        move(1, 1, 2, 60, 0), move(2, 1, 1, 1, 1), move(3, 2, 1, 60, 1), move(3, 2, 1, 60, 1),
        move(4, 1, None, 30, 70, type="withdrawal"), move(5, 1, 2, 10, 71), move(6, 1, 2, 30, 80, description="Salary: March"),
        move(7, 1, 2, 5, 24 * 60, amount_kzt=None), move(8, 3, 2, 10**6, 5), move(9, 77, 2, 5, 6))
    got = {(r[0], r[1], int(r[2])) for r in ledger_audit.rule_breaches(accounts, customers, history).collect()}
    assert got == {
        (2, "insufficient_funds", 1), (5, "daily_limit_exceeded", 1), (6, "insufficient_funds", 10), (7, "insufficient_funds", 15)}
    assert ledger_audit.rule_breaches(accounts, customers, history.limit(0)).count() == 0


@pytest.mark.parametrize("busy", [[], [1], [1, 2]])
def test_cutting_busy_accounts_into_hours_changes_no_result(spark, monkeypatch, busy):
    monkeypatch.setattr(ledger_audit, "busy_accounts", lambda movements: busy)
    customers = table(spark, "bank_customers", {"customer_id": 1, "daily_limit_kzt": Decimal(100)})
    accounts = table(spark, "bank_accounts", {"account_id": 1, "customer_id": 1, "balance": Decimal(100)}, {"account_id": 2, "balance": Decimal(0)})
    history = table(
        spark, "ledger_txns",
        move(1, 1, 2, 10, 0) | {"created_at": None}, move(2, 1, 2, 50, 5), move(3, 1, 2, 5, 65, type=None), move(4, 1, 2, 50, 130), move(5, 2, 1, 200, 131),
        move(6, 1, 2, 60, 24 * 60), move(7, 2, None, 30, 24 * 60 + 61), move(8, 1, 2, 41, 24 * 60 + 125, amount_kzt=Decimal(41)))
    got = {(r[0], r[1], int(r[2])) for r in ledger_audit.rule_breaches(accounts, customers, history).collect()}
    assert got == {(4, "insufficient_funds", 15), (4, "daily_limit_exceeded", 5), (5, "insufficient_funds", 85),
                   (7, "insufficient_funds", 55), (8, "daily_limit_exceeded", 1)}


def test_busy_accounts_are_found_and_their_number_is_bounded(spark):
    rows = spark.range(20_000).selectExpr("if(id % 5 = 0, -7, id) as from_account_id", "if(id % 2 = 0, null, -id) as to_account_id")
    found = ledger_audit.busy_accounts(rows)
    assert -7 in found and None not in found and len(found) <= 10 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_money_moves_on_only_after_it_arrived(spark):
    customers = table(spark, "bank_customers", {"customer_id": 1, "status": "blocked"}, {"customer_id": 2, "status": "active"})
    accounts = table(spark, "bank_accounts", *({"account_id": i, "customer_id": 1 if i == 1 else 2 if i % 2 else None} for i in range(1, 9)))
    history = table(
        spark, "ledger_txns",
        move(1, 2, 3, 5, 10), move(2, 1, 2, 5, 10), move(3, 2, 4, 5, 10), move(5, 2, 4, 5, 20), move(4, 1, 4, 5, 20),
        move(6, 4, 5, 5, 21), move(7, 5, 1, 5, 22), move(8, 5, 6, 5, 22), move(9, 5, 7, 0, 23), move(10, 5, 99, 5, 24), move(11, 99, 7, 5, 25),
        move(12, 5, 8, 5, 26, status="pending"))
    got = {r.account_id: r.transaction_id for r in ledger_audit.blocked_funds(accounts, customers, history).collect()}
    assert got == {2: 2, 4: 4, 5: 6, 6: 8}
    assert ledger_audit.blocked_funds(accounts, customers, history.limit(0)).count() == 0
