"""Salary batches: funding checks, payment of every item and batch summaries.

A batch is a company account number and a JSON array of items
``{"iin", "amount", "description"}``. Items are exploded into rows and
joined to customers by national id; the only serial part, each company's
balance as batches run in ``batch_id`` order, is decided by the engine in
:mod:`ledgerline.plans.serial` with a batch as one request.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import rank_by
from ledgerline.llm.common import stored
from ledgerline.plans.ledger import post_movements
from ledgerline.plans.serial import decide_serially
from ledgerline.session import cut_lineage, new_run_dir, path_exists, write_marker
from ledgerline.sources.tables import read_tables

ITEM = T.ArrayType(T.StructType([
    T.StructField("iin", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("description", T.StringType()),
]))

AMOUNTS = T.ArrayType(T.StructType([T.StructField("amount", T.DecimalType(38, 10))]))

PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

#: Number text beyond the decimal type counts as this much, which no balance covers.
BEYOND = Decimal("9" * 28)

BATCH_WIDE = ("unknown_company", "bad_amount", "insufficient_company_funds")


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per batch_id (rows sharing it are copies)."""
    return batches.dropDuplicates(["batch_id"])


def items(batches: DataFrame) -> DataFrame:
    """One row per item: ``batch_id``, ``item_no`` (0-based), ``iin``, ``amount_text``,
    ``amount`` (exact decimal or NULL), ``bad_text`` (a non-numeric amount) and ``description``.

    The items are parsed twice: with a decimal amount, which reads JSON
    numbers and numeric strings exactly (no pass through a double), and with
    a text amount, which tells a missing amount from one that is not a number.
    """
    # Both parses feed one generator, so each batch's JSON is parsed once per
    # parse, not once per item.
    parsed = batches.select("batch_id", F.from_json("items", ITEM).alias("t"), F.from_json("items", AMOUNTS).alias("n"))
    exploded = parsed.select("batch_id", F.posexplode(F.arrays_zip("t", "n")).alias("item_no", "z")).select(
        "batch_id", "item_no", F.col("z.t").alias("it"), F.col("z.n.amount").alias("_num"))
    # The JSON reader drops grouping commas, so only text in plain number form counts.
    beyond = F.when(F.ltrim("it.amount").startswith("-"), F.lit(-BEYOND)).otherwise(F.lit(BEYOND))
    num = F.when(F.col("it.amount").rlike(PLAIN_NUMBER), F.coalesce("_num", beyond.cast("decimal(38,10)")))
    return exploded.select(
        "batch_id",
        F.col("item_no").cast("int").alias("item_no"),
        F.col("it.iin").alias("iin"),
        F.col("it.amount").alias("amount_text"),
        num.alias("amount"),
        (F.col("it.amount").isNotNull() & num.isNull()).alias("bad_text"),
        F.col("it.description").alias("description"),
    )


def _valid(amount: Column) -> Column:
    return amount.isNotNull() & (amount > 0)


def _batch_flags(it: DataFrame) -> DataFrame:
    """Per batch: ``_bad`` (1 if an amount is not a number) and ``_total`` of the valid
    amounts, 0 without any and NULL when it is more than a balance can hold."""
    total = F.try_sum(F.when(_valid(F.col("amount")), F.col("amount")))
    return it.groupBy("batch_id").agg(
        F.max(F.col("bad_text").cast("int")).alias("_bad"),
        F.when(F.count_if(_valid(F.col("amount"))) == 0, F.lit(0)).otherwise(total).try_cast("decimal(25,2)").alias("_total"))


def _company(accounts: DataFrame) -> DataFrame:
    best = F.min(F.struct("account_id", "balance")).alias("a")
    return accounts.groupBy("account_number").agg(best).select(
        F.col("account_number").alias("_cn"), F.col("a.account_id").alias("company_account_id"),
        F.col("a.balance").alias("company_balance"))


def batch_totals(batches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per distinct batch: company account and stored balance, the total of
    positive amounts (NULL when any amount text is not a number or the total is
    too large to hold) and whether the stored balance covers it, each batch
    judged alone."""
    b = distinct_batches(batches)
    j = b.select("batch_id", "company_account").join(_batch_flags(items(b)), "batch_id", "left").join(
        _company(accounts), F.col("company_account") == F.col("_cn"), "left")
    total = F.when(F.col("_bad").isNull(), F.lit(0)).when(F.col("_bad") == 0, F.col("_total")).cast("decimal(25,2)")
    return j.select(
        "batch_id", "company_account_id", "company_balance", total.alias("batch_total"),
        F.coalesce(F.col("company_balance") >= total, F.lit(False)).alias("funded"))


def pay(batches: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Outcome of every item of every distinct batch, batches in ``batch_id`` order.

    Reasons: unknown_company and bad_amount (whole batch), invalid_amount
    (NULL, zero or negative; left out of the total), insufficient_company_funds
    (the company's balance after earlier batches is below the total of the
    valid items), account_not_found (no KZT account of a customer with that
    iin). The payee is the lowest-id KZT account of customers with the iin.
    """
    b = distinct_batches(batches)
    it = items(b)
    payees = (
        accounts.where((F.col("currency") == "KZT") & F.col("customer_id").isNotNull())
        .join(customers.select("customer_id", F.col("iin").alias("_piin")), "customer_id")
        .groupBy("_piin").agg(F.min("account_id").alias("payee"))
    )
    comp = b.select("batch_id", "company_account", "submitted_at").join(
        _company(accounts), F.col("company_account") == F.col("_cn"), "left")
    # A total that no balance can hold is never funded, so its batch is decided here.
    holds = F.col("_total").try_cast("decimal(15,2)").isNotNull()
    # Items lie together by batch when they are parsed, so what concerns the batch is
    # joined first and only the search for payees shuffles them.
    x = (
        it.join(comp.select("batch_id", "company_account_id", "company_balance", "submitted_at"), "batch_id", "left")
        .join(_batch_flags(it), "batch_id", "left")
        .withColumn("_batch_ok", F.col("company_account_id").isNotNull() & (F.col("_bad") == 0) & holds)
        .join(payees, F.col("iin") == F.col("_piin"), "left")
    )
    # The exploded items feed the serial check, the credits and the outcome:
    # store them once instead of parsing and joining three times.
    x = cut_lineage(x.drop("amount_text", "bad_text", "_piin"))
    pays = x.where(F.col("_batch_ok") & _valid(F.col("amount")) & F.col("payee").isNotNull()
                   & (F.col("payee") != F.col("company_account_id")))
    # One serial "request" per batch: check the valid total, take the paid items.
    debit = pays.groupBy("batch_id").agg(F.sum("amount").alias("debit"))
    cands = cut_lineage(
        x.where("_batch_ok").groupBy("batch_id", "company_account_id", "company_balance")
        .agg(F.first("_total").alias("amount"))
        .join(debit, "batch_id", "left")
        .select(F.col("batch_id").alias("seq"), F.col("company_account_id").alias("sender"),
                F.lit(None).cast("long").alias("receiver"), F.lit(0).alias("day"),
                F.coalesce("amount", F.lit(0)).cast("decimal(38,10)").alias("amount"),
                F.coalesce("debit", F.lit(0)).alias("debit"),
                F.lit(None).cast("decimal(26,8)").alias("amt_kzt"),
                F.lit(None).cast("decimal(15,2)").alias("limit"),
                F.col("company_balance").alias("balance0"),
                F.lit(None).cast("decimal(25,2)").alias("ledger_spent"))
    )
    legs = pays.select(F.col("batch_id").alias("seq"), F.col("payee").alias("receiver"), "amount")
    # Stored, so that Spark knows the size of this short table and only moves the items to it when it is large.
    decided = stored(decide_serially(cands, use_limit=False, use_funds=True, credit_legs=legs).select(
        F.col("seq").alias("batch_id"), F.col("accepted").alias("_funded")), "decided_batches")
    y = x.join(decided, "batch_id", "left")
    reason = (
        F.when(F.col("company_account_id").isNull(), "unknown_company")
        .when(F.col("_bad") == 1, "bad_amount")
        .when(~_valid(F.col("amount")), "invalid_amount")
        .when(~F.coalesce("_funded", F.lit(False)), "insufficient_company_funds")
        .when(F.col("payee").isNull(), "account_not_found")
    )
    return y.select(
        "batch_id", "item_no", "iin",
        F.col("amount").try_cast("decimal(15,2)").alias("amount"),
        F.when(reason.isNull(), "paid").otherwise("failed").alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("payee")).alias("payee_account_id"),
        "company_account_id", "submitted_at", "description",
    )


def summarize(outcomes: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: paid and failed counts, failed iins in array order, status.

    A batch without items has zero counts. One item that failed for a reason
    that concerns the whole batch makes it rejected.
    """
    failed = F.col("status") == "failed"
    g = outcomes.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "paid").alias("success_count"),
        F.count_if(failed).alias("failed_count"),
        F.array_sort(F.collect_list(F.when(failed, F.struct("item_no", "iin")))).alias("_f"),
        F.count_if(F.col("reason").isin(*BATCH_WIDE)).alias("_wide"),
    )
    failed_iins = F.transform("_f", lambda s: s["iin"])
    return batches.select("batch_id").distinct().join(g, "batch_id", "left").select(
        "batch_id",
        F.when(F.col("_wide") > 0, "rejected").otherwise("processed").alias("batch_status"),
        F.coalesce("success_count", F.lit(0)).cast("long").alias("success_count"),
        F.coalesce("failed_count", F.lit(0)).cast("long").alias("failed_count"),
        F.coalesce(failed_iins, F.array().cast("array<string>")).alias("failed_iins"),
    )


def failures_json(outcomes: DataFrame) -> DataFrame:
    """Per batch, the failed items as a JSON array text of ``{"iin", "error"}``
    objects in array order; ``[]`` when nothing failed."""
    failed = F.when(F.col("status") == "failed", F.struct("item_no", "iin", F.col("reason").alias("error")))
    g = outcomes.groupBy("batch_id").agg(F.array_sort(F.collect_list(failed)).alias("_f"))
    items = F.transform("_f", lambda s: F.struct(s["iin"].alias("iin"), s["error"].alias("error")))
    return g.select("batch_id", F.to_json(items, {"ignoreNullFields": "false"}).alias("failed_details"))


def salary_transactions(outcomes: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """One completed transfer per paid item, numbered above the history's
    greatest id in (batch_id, item_no) order and made when its batch was submitted.
    Currency, rate and completion time stay NULL; the KZT amount equals the amount."""
    paid = outcomes.where(F.col("status") == "paid")
    per_batch = paid.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_w"))
    offsets = rank_by(per_batch, "batch_id", out="_r", descending=False, nulls_first=False, weight="_w")
    top = ledger_txns.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    pos = F.row_number().over(Window.partitionBy("batch_id").orderBy("item_no"))
    return (
        paid.withColumn("_pos", pos)
        .join(offsets.select("batch_id", "_r"), "batch_id")
        .select(
            (F.lit(top) + F.col("_r") - 1 + F.col("_pos")).alias("transaction_id"),
            F.col("company_account_id").alias("from_account_id"),
            F.col("payee_account_id").alias("to_account_id"),
            "amount",
            F.lit(None).cast("string").alias("currency"),
            F.lit(None).cast("decimal(10,6)").alias("exchange_rate"),
            F.col("amount").alias("amount_kzt"),
            F.lit("transfer").alias("type"),
            F.lit("completed").alias("status"),
            F.col("submitted_at").alias("created_at"),
            F.lit(None).cast("timestamp_ntz").alias("completed_at"),
            F.concat(F.lit("Salary: "), F.col("description")).alias("description"),
        )
    )


def run_payroll(spark: SparkSession, root: str, out_dir: str) -> str:
    """Pay every batch of ``root``; write ``outcomes``, ``bank_accounts`` (new
    balances of all accounts) and ``transactions`` under ``out_dir``, then a
    ``_COMMITTED`` marker. A committed run is never redone; a rerun after a
    stop overwrites partial output, so no payment is repeated or lost."""
    if path_exists(spark, f"{out_dir}/_COMMITTED"):
        return out_dir
    return post_salaries(*read_tables(spark, root, "payroll_batches", "bank_accounts", "bank_customers", "ledger_txns"), out_dir)


def post_salaries(batches: DataFrame, accounts: DataFrame, customers: DataFrame, ledger: DataFrame, out_dir: str) -> str:
    """Pay ``batches`` from the balances in ``accounts`` and write what :func:`run_payroll` lists."""
    spark = batches.sparkSession
    pay(batches, accounts, customers).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    stored = spark.read.parquet(f"{out_dir}/outcomes")
    salary_transactions(stored, ledger).write.mode("overwrite").parquet(f"{out_dir}/transactions")
    summarize(stored, batches).join(failures_json(stored), "batch_id", "left").write.mode("overwrite").parquet(
        f"{out_dir}/batch_summary")
    moves = stored.where(F.col("status") == "paid").select(
        F.col("company_account_id").alias("from_account_id"), F.col("payee_account_id").alias("to_account_id"),
        "amount")
    posting = post_movements(accounts, moves)
    nb = posting.select("account_id", F.col("new_balance").cast("decimal(15,2)").alias("_nb"))
    accounts.join(nb, "account_id", "left").select(
        *[F.col("_nb").alias("balance") if c == "balance" else F.col(c) for c in accounts.columns]
    ).write.mode("overwrite").parquet(f"{out_dir}/bank_accounts")
    write_marker(spark, f"{out_dir}/_COMMITTED", "ok")
    return out_dir


# ---- jobs ----------------------------------------------------------------------------------

def payroll_funds_check_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_totals(*read_tables(spark, root, "payroll_batches", "bank_accounts"))


def payroll_process_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = run_payroll(spark, root, out_dir or new_run_dir(spark, "payroll_process"))
    return spark.read.parquet(f"{out}/outcomes").select(
        "batch_id", "item_no", "iin", "amount", "status", "reason", "payee_account_id")


def payroll_summary_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = run_payroll(spark, root, out_dir or new_run_dir(spark, "payroll_summary"))
    return summarize(spark.read.parquet(f"{out}/outcomes"), *read_tables(spark, root, "payroll_batches"))


PAYROLL_FUNDS_CHECK_SQL = """
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM payroll_batches),
i AS (SELECT b.batch_id, json_extract_string(j, '$.amount') AS amt
      FROM b, unnest(from_json(b.items, '["JSON"]')) AS t(j)),
t AS (SELECT batch_id,
             MAX(CASE WHEN amt IS NOT NULL AND TRY_CAST(amt AS DECIMAL(38,10)) IS NULL THEN 1 ELSE 0 END) AS bad,
             SUM(CASE WHEN TRY_CAST(amt AS DECIMAL(38,10)) > 0 THEN TRY_CAST(amt AS DECIMAL(38,10)) END) AS total
      FROM i GROUP BY batch_id),
a AS (SELECT account_number, MIN(account_id) AS account_id FROM bank_accounts GROUP BY account_number)
SELECT b.batch_id, a.account_id AS company_account_id, acc.balance AS company_balance,
       CAST(CASE WHEN COALESCE(t.bad, 0) = 0 THEN COALESCE(t.total, 0) END AS DECIMAL(25,2)) AS batch_total,
       COALESCE(acc.balance >= CASE WHEN COALESCE(t.bad, 0) = 0 THEN COALESCE(t.total, 0) END, FALSE) AS funded
FROM b LEFT JOIN t ON t.batch_id = b.batch_id
LEFT JOIN a ON a.account_number = b.company_account
LEFT JOIN bank_accounts acc ON acc.account_id = a.account_id
"""
