"""Posting the transaction history onto account balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_tables


def distinct_txns(ledger_txns: DataFrame) -> DataFrame:
    """One row per transaction_id (rows sharing an id are copies of one another)."""
    return ledger_txns.dropDuplicates(["transaction_id"])


def completed_movements(ledger_txns: DataFrame) -> DataFrame:
    """Distinct completed transactions that move money: ``(txn, from, to, amount)``.

    Copies of a transaction are identical, so filtering before de-duplication
    gives the same rows; it lets the filter reach the Parquet scan and keeps
    other statuses out of the shuffle.
    """
    return distinct_txns(
        ledger_txns.where((F.col("status") == "completed") & F.col("amount").isNotNull())
        .select("transaction_id", "from_account_id", "to_account_id", "amount")
    )


def post_movements(accounts: DataFrame, movements: DataFrame) -> DataFrame:
    """Per account: debits, credits and the balance after posting ``movements``.

    ``movements`` has ``from_account_id``, ``to_account_id`` and ``amount``.
    Debits and credits are summed per account in one pass (partial sums on
    each executor, so a busy account is not a hot spot) and joined to the accounts;
    movements naming unknown accounts move nothing. A self-transfer counts as
    both a debit and a credit and nets to zero.
    """
    # One pass: each movement becomes a debit leg and a credit leg, summed per account.
    leg = F.explode(F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.col("amount").alias("d"),
                 F.lit(None).cast(movements.schema["amount"].dataType).alias("c")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(None).cast(movements.schema["amount"].dataType)
                 .alias("d"), F.col("amount").alias("c")),
    )).alias("leg")
    sums = (movements.select(leg).select("leg.*").where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.sum("d").alias("debits"), F.sum("c").alias("credits")))
    zero = F.lit(0).cast("decimal(25,2)")
    out = (
        accounts.select("account_id", "balance")
        .join(sums, "account_id", "left")
        .select(
            "account_id",
            "balance",
            F.coalesce(F.col("debits").cast("decimal(25,2)"), zero).alias("debits"),
            F.coalesce(F.col("credits").cast("decimal(25,2)"), zero).alias("credits"),
        )
    )
    return out.withColumn(
        "new_balance", (F.col("balance") - F.col("debits") + F.col("credits")).cast("decimal(27,2)")
    )


def post_ledger(accounts: DataFrame, ledger_txns: DataFrame) -> DataFrame:
    """Post every distinct completed transaction with an amount onto the accounts."""
    return post_movements(accounts, completed_movements(ledger_txns))


def next_account_state(accounts: DataFrame, posting: DataFrame) -> DataFrame:
    """The accounts table with each balance replaced by its posted balance.

    The cast back to the stored money type fails loudly (ANSI mode) rather
    than wrapping if a balance no longer fits.
    """
    nb = posting.select("account_id", F.col("new_balance"))
    return accounts.join(nb, "account_id", "left").select(
        *[F.col("new_balance").cast("decimal(15,2)").alias("balance") if c == "balance" else F.col(c)
          for c in accounts.columns]
    )


def ledger_post_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Post the history, write the next account state and the posting report
    under ``out_dir`` (a fresh run folder by default); return the stored report."""
    accounts, ledger = read_tables(spark, root, "bank_accounts", "ledger_txns")
    out_dir = out_dir or new_run_dir(spark, "ledger_post")
    posting = post_ledger(accounts, ledger)
    posting.write.mode("overwrite").parquet(f"{out_dir}/posting")
    stored = spark.read.parquet(f"{out_dir}/posting")
    next_account_state(accounts, stored).write.mode("overwrite").parquet(f"{out_dir}/bank_accounts")
    return stored


LEDGER_POST_SQL = """
WITH t AS (SELECT DISTINCT * FROM ledger_txns WHERE status = 'completed' AND amount IS NOT NULL),
d AS (SELECT from_account_id AS account_id, SUM(amount) AS s FROM t GROUP BY 1),
c AS (SELECT to_account_id AS account_id, SUM(amount) AS s FROM t GROUP BY 1)
SELECT a.account_id, a.balance,
       CAST(COALESCE(d.s, 0) AS DECIMAL(25,2)) AS debits,
       CAST(COALESCE(c.s, 0) AS DECIMAL(25,2)) AS credits,
       CAST(a.balance - COALESCE(d.s, 0) + COALESCE(c.s, 0) AS DECIMAL(27,2)) AS new_balance
FROM bank_accounts a LEFT JOIN d ON d.account_id = a.account_id
LEFT JOIN c ON c.account_id = a.account_id
"""
