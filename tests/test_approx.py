"""Approximate reports stay within their stated error bounds."""

import duckdb
import pytest

from ledgerline.plans import bank_reports


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_quantiles_are_values_of_the_group_within_rank_error(spark, root):
    data = duckdb.sql(f"SELECT DISTINCT ON (transaction_id) type, amount_kzt FROM "
                      f"read_parquet('{root}/ledger_txns.parquet') WHERE amount_kzt IS NOT NULL").fetchall()
    groups: dict = {}
    for t, a in data:
        groups.setdefault(t, []).append(a)
    for r in bank_reports.amount_quantiles_job(spark, root).collect():
        values = sorted(groups[r.type])
        n = len(values)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_active_senders_within_five_percent(spark, root):
    exact = dict(duckdb.sql(f"SELECT CAST(created_at AS DATE), COUNT(DISTINCT from_account_id) FROM "
                            f"read_parquet('{root}/ledger_txns.parquet') WHERE from_account_id IS NOT NULL "
                            f"GROUP BY 1").fetchall())
    got = {r.txn_date: r.active_senders for r in bank_reports.daily_active_senders_job(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= round(0.05 * n)
