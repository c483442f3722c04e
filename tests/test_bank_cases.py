"""Hand-worked transfer and payroll cases on a small made-up savings bank."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline.plans import payroll
from ledgerline.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 8, 14, 7, 30)
#: account: (status of its customer, daily limit, currency, balance)
PEOPLE = {
    21: ("active", 7_300, "KZT", 64_000), 22: ("blocked", 9_900, "KZT", 5_125), 23: ("active", 88_000, "KZT", 410),
    24: ("active", 61_000, "EUR", 777), 25: ("active", 10**9, "KZT", 0),
}
CHAIN = range(300, 331)


def acct(n):
    return f"KZ{n:018d}"


@pytest.fixture(scope="module")
def bank(spark):
    people = PEOPLE | {n: ("active", 500, "KZT", 0) for n in CHAIN}
    customers = spark.createDataFrame(
        [(n, f"{n:012d}", f"Saver {n}", None, None, status, T0, D(limit)) for n, (status, limit, _, _) in people.items()],
        SCHEMAS["bank_customers"])
    accounts = spark.createDataFrame(
        [(n, n, acct(n), currency, D(balance), True, T0, None) for n, (_, _, currency, balance) in people.items()],
        SCHEMAS["bank_accounts"])
    rates = spark.createDataFrame([(1, "EUR", "KZT", D("612.5"), T0, None), (2, "USD", "KZT", D("541"), T0, None)], SCHEMAS["fx_rates"])
    return customers, accounts, rates, spark.createDataFrame([], SCHEMAS["ledger_txns"])


def pay(spark, bank, *batches):
    customers, accounts, _, _ = bank
    rows = [(n, acct(company), items, T0) for n, (company, items) in enumerate(batches, 1)]
    table = spark.createDataFrame(rows, SCHEMAS["payroll_batches"])
    out = payroll.pay(table, accounts, customers)
    return {(r.batch_id, r.item_no): r.reason for r in out.collect()}, {r.batch_id: r for r in payroll.summarize(out, table).collect()}


def item(n, amount):
    return f'{{"iin": "{n:012d}", "amount": {amount}}}'


def test_payroll_pays_known_payees_and_an_earlier_batch_funds_a_later_one(spark, bank):
    got, _ = pay(spark, bank, (21, f"[{item(23, 3000)}, {item(9, 1)}]"), (23, f"[{item(21, 3410)}]"), (23, f"[{item(21, 1)}]"))
    assert got == {(1, 0): None, (1, 1): "account_not_found", (2, 0): None, (3, 0): "insufficient_company_funds"}


def test_odd_payroll_batches_each_get_a_summary(spark, bank):
    grouped, huge = item(23, '"1,000"'), item(23, "99999999999999999999")
    got, summary = pay(spark, bank, (21, f"[{grouped}, {item(23, 5)}]"), (21, "[]"), (21, f"[{huge}]"), (21, f"[{item(23, 5)}]"))
    assert got == {(1, 0): "bad_amount", (1, 1): "bad_amount", (3, 0): "insufficient_company_funds", (4, 0): None}
    assert {n: (r.batch_status, r.success_count, r.failed_count) for n, r in summary.items()} == {
        1: ("rejected", 0, 2), 2: ("processed", 0, 0), 3: ("rejected", 0, 1), 4: ("processed", 1, 0)}
    assert summary[2].failed_iins == []


def test_batches_of_huge_amounts_fail_alone(spark, bank):
    amounts = ["1e25", "9" * 28, f'"{"9" * 40}"', "-1e40", "5"]
    nines = f"[{item(23, '9' * 28)}, {item(23, '9' * 28)}]"
    batches = [(21, f"[{item(23, a)}]") for a in amounts] + [(21, nines)]
    got, _ = pay(spark, bank, *batches)
    short = "insufficient_company_funds"
    assert got == {(1, 0): short, (2, 0): short, (3, 0): short, (4, 0): "invalid_amount", (5, 0): None, (6, 0): short, (6, 1): short}
    table = spark.createDataFrame([(n, acct(c), items, T0) for n, (c, items) in enumerate(batches, 1)], SCHEMAS["payroll_batches"])
    checked = {r.batch_id: (r.batch_total, r.funded) for r in payroll.batch_totals(table, bank[1]).collect()}
    assert checked == {1: (None, False), 2: (None, False), 3: (None, False), 4: (0, True), 5: (5, True), 6: (None, False)}
