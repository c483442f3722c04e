"""Account statements, audit reconciliation and name patterns on small hand-worked tables."""

import datetime as dt
from decimal import Decimal
from ledgerline.plans.statements import account_statement, audit_ledger_reconcile
from ledgerline.sources.tables import SCHEMAS


def table(spark, name, *rows):
    """Rows given as dicts; columns that are left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def txn(i, source, target, amount, month, status="completed", **more):
    return {"transaction_id": i, "from_account_id": source, "to_account_id": target, "status": status, "type": "transfer",
            "amount": None if amount is None else Decimal(amount), "created_at": dt.datetime(2023, month, 28, 23, 59)} | more


def test_statement_carries_balances_through_quiet_months(spark):
    accounts = table(spark, "bank_accounts", {"account_id": 1, "balance": Decimal(90)}, {"account_id": 2}, {"account_id": 3, "balance": Decimal(5)})
    moved = txn(10, 1, 2, 40, 3)
    history = table(spark, "ledger_txns", moved, moved, txn(11, 1, 1, 7, 5), txn(12, None, 1, 15, 5), txn(13, 1, 2, 99, 1, "failed"), txn(14, 1, 2, None, 8), txn(15, 77, 2, 3, 5))
    got = {(r[0], r[1].month): tuple(None if v is None else int(v) for v in r[2:]) for r in account_statement(accounts, history).collect()}
    assert got == {
        (1, 3): (90, 40, 0, 1, 50), (1, 4): (50, 0, 0, 0, 50), (1, 5): (50, 7, 22, 2, 65),
        (2, 3): (None, 0, 40, 1, None), (2, 4): (None, 0, 0, 0, None), (2, 5): (None, 0, 3, 1, None),
        (3, 3): (5, 0, 0, 0, 5), (3, 4): (5, 0, 0, 0, 5), (3, 5): (5, 0, 0, 0, 5),
    }
    assert account_statement(accounts, history.limit(0)).count() == 0


def test_reconciliation_names_each_gap(spark):
    history = table(
        spark, "ledger_txns", txn(1, 1, 2, 5, 1), txn(2, 1, 2, 5, 1), txn(2, 1, 2, 5, 1), txn(3, 1, 2, 5, 1, description="Salary: May"),
        txn(4, 1, 2, 5, 1, "failed"), txn(5, 1, 2, 5, 1, type="deposit"))
    record = {"table_name": "transactions", "action": "COMPLETED"}
    audit = table(
        spark, "audit_log", record | {"log_id": 1, "record_id": 1}, record | {"log_id": 2, "record_id": 4}, record | {"log_id": 3, "record_id": 4},
        record | {"log_id": 4, "record_id": 50}, record | {"log_id": 5}, {"table_name": "transactions", "action": "ATTEMPT", "log_id": 6, "record_id": 2})
    got = {tuple(r) for r in audit_ledger_reconcile(history, audit).collect()}
    assert got == {
        ("missing_record", 2, None), ("not_completed", 4, 2), ("not_completed", 4, 3),
        ("unknown_transaction", 50, 4), ("unknown_transaction", None, 5),
    }
