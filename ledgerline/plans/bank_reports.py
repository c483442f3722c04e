"""Bank reports over customers, accounts, rates and the transaction history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.ordering import rank_by
from ledgerline.functions.sql import exact_mean
from ledgerline.plans.ledger import distinct_txns
from ledgerline.plans.rates import rates_to_base
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_tables


def _wall_clock(t: dt.datetime | None):
    """A timestamp without time zone as a literal; from text, so the session
    time zone cannot shift it."""
    return F.lit(None if t is None else t.isoformat(sep=" ")).cast("timestamp_ntz")


def balance_summary(customers: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per account of a known customer: holder, number, balance, currency,
    balance in KZT, the holder's daily limit, and the rank by KZT balance.

    A currency without a chosen rate, or with a NULL one, converts at 1.
    The rank is over the whole table (NULL balance ranks first) and is
    computed with :func:`rank_by`, so no single task sees every account.
    """
    return rank_by(balances_in_kzt(customers, accounts, fx_rates), "balance_in_kzt", out="balance_rank",
                   descending=True, nulls_first=True)


def balances_in_kzt(customers: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Accounts of known customers with holder, balance and balance in KZT."""
    rates = rates_to_base(fx_rates)
    return (
        accounts.join(customers.select("customer_id", "full_name", "daily_limit_kzt"), "customer_id")
        .join(rates, "currency", "left")
        .select(
            "full_name",
            "account_number",
            "balance",
            "currency",
            (F.col("balance") * F.coalesce("rate", F.lit(1).cast("decimal(10,6)")))
            .cast("decimal(26,8)")
            .alias("balance_in_kzt"),
            "daily_limit_kzt",
        )
    )


def daily_transactions(ledger_txns: DataFrame) -> DataFrame:
    """Per calendar date and type (NULL type is a group), over all statuses:
    count, KZT volume and mean, running volume and growth from the previous row.

    After the per-day aggregate the table has one row per day and type, so the
    running total and the lag run over calendar days, not transactions.
    """
    t = distinct_txns(ledger_txns)
    daily = t.groupBy(F.to_date("created_at").alias("txn_date"), "type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_kzt").alias("total_volume"),
        F.avg("amount_kzt").alias("avg_amount"),
    )
    by_date = Window.orderBy(F.col("txn_date").asc_nulls_last())
    by_row = Window.orderBy(F.col("txn_date").asc_nulls_last(), F.col("type").asc_nulls_last())
    prev = F.lag("total_volume").over(by_row)
    growth = F.when(
        prev.isNotNull() & (prev != 0) & F.col("total_volume").isNotNull(),
        (F.col("total_volume") - prev).cast("double") / prev.cast("double") * 100.0,
    )
    return daily.select(
        "txn_date",
        "type",
        F.col("txn_count").cast("long").alias("txn_count"),
        F.col("total_volume").cast("decimal(25,2)").alias("total_volume"),
        F.col("avg_amount").cast("decimal(19,6)").alias("avg_amount"),
        F.sum("total_volume").over(by_date).cast("decimal(35,2)").alias("running_total"),
        growth.alias("growth_pct"),
    )


def suspicious_activity(
    ledger_txns: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    as_of: dt.datetime | None = None,
    threshold: int = 5_000_000,
    window: dt.timedelta = dt.timedelta(hours=1),
    max_recent: int = 10,
) -> DataFrame:
    """Transactions above ``threshold`` KZT, plus every transaction of senders
    with more than ``max_recent`` transactions in ``(as_of - window, as_of]``.

    ``as_of`` defaults to the newest ``created_at`` in the history, i.e. the
    report as of the end of the data. Rows without a sender, or whose sender account
    or customer is missing, drop out.
    """
    if as_of is None:
        # One scalar: copies share created_at, so no de-duplication is needed for it.
        as_of = ledger_txns.agg(F.max("created_at")).first()[0]
    # A literal window reaches the Parquet scan as a pushed filter; only that
    # hour's rows are shuffled for de-duplication.
    start = as_of - window if as_of is not None else None
    recent = (
        ledger_txns.where(F.col("from_account_id").isNotNull())
        .where((F.col("created_at") > _wall_clock(start)) & (F.col("created_at") <= _wall_clock(as_of)))
        .select("transaction_id", "from_account_id")
        .dropDuplicates(["transaction_id"])
        .groupBy("from_account_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > max_recent)
        .select(F.col("from_account_id").alias("busy_id"))
    )
    # Stored, the busy senders have a measured size, so the planner can send a short
    # list to the history instead of shuffling the history; copies go after the filter.
    spark = ledger_txns.sparkSession
    path = new_run_dir(spark, "busy_senders")
    recent.write.parquet(path)
    busy = spark.read.schema(recent.schema).parquet(path)
    flagged = ledger_txns.join(busy, F.col("from_account_id") == F.col("busy_id"), "left")
    picked = distinct_txns(flagged.where((F.col("amount_kzt") > threshold) | F.col("busy_id").isNotNull()).drop("busy_id"))
    owners = accounts.select(F.col("account_id").alias("from_account_id"), "customer_id").join(
        customers.select("customer_id", "full_name"), "customer_id"
    )
    return picked.join(owners, "from_account_id").select(*ledger_txns.columns, "full_name")


def amount_quantiles(ledger_txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of KZT amounts per type.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across executors; with ``accuracy`` 10,000 the rank error is at
    most 1/10,000 of the group size. ``n`` is exact.
    """
    t = distinct_txns(ledger_txns.where(F.col("amount_kzt").isNotNull()).select("transaction_id", "type", "amount_kzt"))
    q = F.percentile_approx("amount_kzt", [0.5, 0.9, 0.99], accuracy)
    g = t.groupBy("type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        "type",
        F.col("n").cast("long").alias("n"),
        *[F.col("q")[i].cast("decimal(15,2)").alias(a) for i, a in enumerate(["p50", "p90", "p99"])],
    )


def daily_active_senders(ledger_txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sending accounts per day (HyperLogLog++, ``rsd`` error).

    Repeated rows cannot change a distinct count, so no de-duplication pass is needed.
    """
    return (
        ledger_txns.where(F.col("from_account_id").isNotNull())
        .groupBy(F.to_date("created_at").alias("txn_date"))
        .agg(F.approx_count_distinct("from_account_id", rsd).cast("long").alias("active_senders"))
    )


def customer_exposure(customers: DataFrame, accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Per customer with accounts: how many, and their total balance in KZT at
    the chosen rates (a missing or NULL rate converts at 1, as in the balance
    summary). NULL balances add nothing; all NULL gives NULL."""
    rates = rates_to_base(fx_rates)
    kzt = (F.col("balance") * F.coalesce("rate", F.lit(1).cast("decimal(10,6)"))).cast("decimal(26,8)")
    per_customer = (
        accounts.where(F.col("customer_id").isNotNull()).join(rates, "currency", "left")
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum(kzt).alias("total_kzt"))
    )
    return customers.select("customer_id", "full_name", "daily_limit_kzt").join(per_customer, "customer_id").select(
        "customer_id", "full_name", F.col("accounts").cast("long").alias("accounts"),
        F.col("total_kzt").cast("decimal(38,8)").alias("total_kzt"), "daily_limit_kzt")


def top_balances(customers: DataFrame, accounts: DataFrame, fx_rates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts of known customers with the largest KZT balances
    (NULL balances last, ties by account number), with their position."""
    order = [F.col("balance_in_kzt").desc_nulls_last(), F.col("account_number").asc_nulls_last()]
    # orderBy + limit plans as a per-partition top-k followed by a merge of k rows per partition.
    top = balances_in_kzt(customers, accounts, fx_rates).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "full_name", "account_number", "currency", "balance", "balance_in_kzt")


def dormant_accounts(accounts: DataFrame, ledger_txns: DataFrame, days: int = 90,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Active accounts with no completed movement, in or out, in the ``days``
    before ``as_of`` (default: the newest created_at of the history), with the
    time of their last completed movement if any."""
    if as_of is None:
        as_of = ledger_txns.agg(F.max("created_at")).first()[0]
    done = ledger_txns.where(F.col("status") == "completed")
    legs = done.select(F.explode(F.array("from_account_id", "to_account_id")).alias("account_id"), "created_at")
    last = legs.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("created_at").alias("last_movement"))
    active = accounts.where(F.coalesce(F.col("is_active"), F.lit(False))).select(
        "account_id", "account_number", "customer_id", "balance")
    cutoff = (as_of - dt.timedelta(days=days)) if as_of is not None else None
    j = active.join(last, "account_id", "left")
    return j.where(F.col("last_movement").isNull() | (F.col("last_movement") <= _wall_clock(cutoff)))


# ---- jobs ----------------------------------------------------------------------------------

def balance_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return balance_summary(*read_tables(spark, root, "bank_customers", "bank_accounts", "fx_rates"))


def customer_exposure_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_exposure(*read_tables(spark, root, "bank_customers", "bank_accounts", "fx_rates"))


def top_balances_job(spark: SparkSession, root: str) -> DataFrame:
    return top_balances(*read_tables(spark, root, "bank_customers", "bank_accounts", "fx_rates"))


def dormant_accounts_job(spark: SparkSession, root: str) -> DataFrame:
    return dormant_accounts(*read_tables(spark, root, "bank_accounts", "ledger_txns"))


def daily_transactions_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_transactions(*read_tables(spark, root, "ledger_txns"))


def suspicious_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return suspicious_activity(*read_tables(spark, root, "ledger_txns", "bank_accounts", "bank_customers"))


def amount_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return amount_quantiles(*read_tables(spark, root, "ledger_txns"))


def daily_active_senders_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_senders(*read_tables(spark, root, "ledger_txns"))


# ---- DuckDB statements of the exact results -------------------------------------------------

BALANCE_SUMMARY_SQL = """
WITH r AS (
  SELECT from_currency, rate FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency
                                 ORDER BY valid_from DESC, rate_id DESC) AS rn
    FROM fx_rates) WHERE rn = 1 AND to_currency = 'KZT'),
j AS (
  SELECT c.full_name, a.account_number, a.balance, a.currency,
         CAST(CAST(a.balance AS DECIMAL(28,2)) * CAST(COALESCE(r.rate, 1) AS DECIMAL(10,6))
              AS DECIMAL(26,8)) AS balance_in_kzt,
         c.daily_limit_kzt
  FROM bank_accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
  LEFT JOIN r ON r.from_currency = a.currency)
SELECT *, CAST(RANK() OVER (ORDER BY balance_in_kzt DESC NULLS FIRST) AS INTEGER) AS balance_rank FROM j
"""

DAILY_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ledger_txns),
g AS (
  SELECT CAST(created_at AS DATE) AS txn_date, type, CAST(COUNT(*) AS BIGINT) AS txn_count,
         CAST(SUM(amount_kzt) AS DECIMAL(25,2)) AS total_volume,
         {exact_mean('amount_kzt', 2, 6, 19)} AS avg_amount
  FROM t GROUP BY 1, 2),
w AS (
  SELECT *, CAST(SUM(total_volume) OVER (ORDER BY txn_date) AS DECIMAL(35,2)) AS running_total,
         LAG(total_volume) OVER (ORDER BY txn_date, type NULLS LAST) AS prev
  FROM g)
SELECT txn_date, type, txn_count, total_volume, avg_amount, running_total,
       CASE WHEN prev IS NULL OR prev = 0 OR total_volume IS NULL THEN NULL
            ELSE CAST(total_volume - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100.0 END AS growth_pct
FROM w
"""

SUSPICIOUS_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM ledger_txns),
clock AS (SELECT MAX(created_at) AS as_of FROM t),
busy AS (
  SELECT from_account_id FROM t, clock
  WHERE from_account_id IS NOT NULL AND created_at > as_of - INTERVAL 1 HOUR AND created_at <= as_of
  GROUP BY from_account_id HAVING COUNT(*) > 10)
SELECT t.*, c.full_name
FROM t JOIN bank_accounts a ON t.from_account_id = a.account_id
JOIN bank_customers c ON a.customer_id = c.customer_id
WHERE t.amount_kzt > 5000000 OR t.from_account_id IN (SELECT from_account_id FROM busy)
"""

CUSTOMER_EXPOSURE_SQL = """
WITH r AS (
  SELECT from_currency, rate FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency
                                 ORDER BY valid_from DESC, rate_id DESC) AS rn
    FROM fx_rates) WHERE rn = 1 AND to_currency = 'KZT'),
g AS (
  SELECT a.customer_id, COUNT(*) AS n,
         SUM(CAST(CAST(a.balance AS DECIMAL(28,2)) * CAST(COALESCE(r.rate, 1) AS DECIMAL(10,6)) AS DECIMAL(38,8))) AS t
  FROM bank_accounts a LEFT JOIN r ON r.from_currency = a.currency
  WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id)
SELECT c.customer_id, c.full_name, CAST(g.n AS BIGINT) AS accounts, CAST(g.t AS DECIMAL(38,8)) AS total_kzt,
       c.daily_limit_kzt
FROM bank_customers c JOIN g ON g.customer_id = c.customer_id
"""

TOP_BALANCES_SQL = """
WITH r AS (
  SELECT from_currency, rate FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY from_currency, to_currency
                                 ORDER BY valid_from DESC, rate_id DESC) AS rn
    FROM fx_rates) WHERE rn = 1 AND to_currency = 'KZT'),
j AS (
  SELECT c.full_name, a.account_number, a.currency, a.balance,
         CAST(CAST(a.balance AS DECIMAL(28,2)) * CAST(COALESCE(r.rate, 1) AS DECIMAL(10,6)) AS DECIMAL(26,8))
           AS balance_in_kzt
  FROM bank_accounts a JOIN bank_customers c ON a.customer_id = c.customer_id
  LEFT JOIN r ON r.from_currency = a.currency)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY balance_in_kzt DESC NULLS LAST, account_number) AS INTEGER) AS position,
       full_name, account_number, currency, balance, balance_in_kzt
FROM j ORDER BY balance_in_kzt DESC NULLS LAST, account_number LIMIT 10
"""

DORMANT_ACCOUNTS_SQL = """
WITH clock AS (SELECT MAX(created_at) AS as_of FROM ledger_txns),
legs AS (
  SELECT from_account_id AS account_id, created_at FROM ledger_txns WHERE status = 'completed'
  UNION ALL
  SELECT to_account_id, created_at FROM ledger_txns WHERE status = 'completed'),
last AS (SELECT account_id, MAX(created_at) AS last_movement FROM legs WHERE account_id IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.account_number, a.customer_id, a.balance, l.last_movement
FROM bank_accounts a LEFT JOIN last l ON l.account_id = a.account_id, clock
WHERE a.is_active AND (l.last_movement IS NULL OR l.last_movement <= clock.as_of - INTERVAL 90 DAY)
"""
