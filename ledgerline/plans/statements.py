"""Monthly account statements, and the audit log held against the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.ledger import distinct_txns
from ledgerline.sources.tables import read_tables


def account_statement(accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Opening balance, money out and in, and closing balance of every account and month.

    The stored balance is the one before the first movement. Months run from the
    earliest completed movement to the latest; without movements there are no
    rows. Movements are summed per account and month before any join, so the
    running balance of an account reads one row per month.
    """
    moves = distinct_txns(ledger_txns.where((F.col("status") == "completed") & F.col("amount").isNotNull()).select(
        "transaction_id", "from_account_id", "to_account_id", "amount", F.trunc("created_at", "month").alias("month")))
    none = F.lit(0).cast("decimal(15,2)")
    to_self = F.col("from_account_id").eqNullSafe(F.col("to_account_id"))
    sides = F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.col("amount").alias("debit"), none.alias("credit"), F.lit(1).alias("n")),
        F.struct(F.col("to_account_id").alias("account_id"), none.alias("debit"), F.col("amount").alias("credit"), F.when(to_self, 0).otherwise(1).alias("n")),
    )
    monthly = moves.select("month", F.inline(sides)).where(F.col("account_id").isNotNull()).groupBy("account_id", "month").agg(
        F.sum("debit").alias("debits"), F.sum("credit").alias("credits"), F.sum("n").alias("movements"))

    first, last = ledger_txns.where((F.col("status") == "completed") & F.col("amount").isNotNull()).agg(
        F.trunc(F.min("created_at"), "month"), F.trunc(F.max("created_at"), "month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    rows = accounts.select("account_id", "balance", F.explode(months).alias("month")).join(monthly, ["account_id", "month"], "left")
    rows = rows.na.fill(0, ["debits", "credits", "movements"])
    so_far = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("balance") + F.sum(F.col("credits") - F.col("debits")).over(so_far)
    return rows.withColumn("closing", closing).select(
        "account_id",
        "month",
        (F.col("closing") - F.col("credits") + F.col("debits")).cast("decimal(27,2)").alias("opening_balance"),
        F.col("debits").cast("decimal(25,2)").alias("debits"),
        F.col("credits").cast("decimal(25,2)").alias("credits"),
        F.col("movements").cast("long").alias("movements"),
        F.col("closing").cast("decimal(27,2)").alias("closing_balance"),
    )


def account_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return account_statement(*read_tables(spark, root, "bank_accounts", "ledger_txns"))


def audit_ledger_reconcile(ledger_txns: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Completed transfers that no completion record names (``missing_record``), and
    completion records whose transaction is unknown (``unknown_transaction``) or has
    another status (``not_completed``). Salary payouts need no record.
    """
    txns = distinct_txns(ledger_txns.select("transaction_id", "type", "status", "description"))
    records = audit_log.where((F.col("table_name") == "transactions") & (F.col("action") == "COMPLETED")).select(
        F.col("record_id").cast("long").alias("transaction_id"), "log_id")
    salary = F.coalesce(F.col("description").startswith("Salary: "), F.lit(False))
    missing = (
        txns.where((F.col("type") == "transfer") & (F.col("status") == "completed") & ~salary)
        .join(records, "transaction_id", "left_anti")
        .select(F.lit("missing_record").alias("finding"), "transaction_id", F.lit(None).cast("long").alias("log_id"))
    )
    # Records without an id match nothing; they skip the join, where they would share one task.
    nameless = records.where(F.col("transaction_id").isNull()).select(F.lit("unknown_transaction").alias("finding"), "transaction_id", "log_id")
    known = txns.select("transaction_id", "status", F.lit(True).alias("known"))
    judged = records.where(F.col("transaction_id").isNotNull()).join(known, "transaction_id", "left").select(
        F.when(F.col("known").isNull(), "unknown_transaction").when(~F.col("status").eqNullSafe(F.lit("completed")), "not_completed").alias("finding"),
        "transaction_id", "log_id")
    return missing.union(nameless).union(judged.where(F.col("finding").isNotNull()))


def audit_ledger_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_ledger_reconcile(*read_tables(spark, root, "ledger_txns", "audit_log"))
