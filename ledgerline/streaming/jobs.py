"""Structured Streaming jobs over the transaction history and transfer requests.

Every job reads its table as a file stream under the declared schema,
keeps its progress in a checkpoint folder, and lands output through
``foreachBatch`` writes that are idempotent per micro-batch id, so a job
stopped at any point and started again with the same ``state_dir`` neither
loses nor double-applies input. Re-deliveries are dropped with
``dropDuplicates`` on the id, whose state remembers every id seen, so a
repeat is ignored however far apart it arrives; in production this state
belongs in the RocksDB state store.

Each ``*_job(spark, root)`` runs its stream until the input is exhausted
(``availableNow``) and returns the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import blank_or_null
from ledgerline.session import is_file, new_run_dir
from ledgerline.sources.tables import SCHEMAS, read_table, table_path
from ledgerline.streaming.upsert import VersionedTable


def read_stream(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Table ``name`` under ``root`` as a file stream with its declared schema.

    A micro-batch takes files up to ``bytes_per_trigger``. Each one stores the state of
    every partition, however few rows it holds, so many small files share a micro-batch.
    """
    path = table_path(root, name)
    if is_file(spark, path):
        # A file source lists a folder or a glob; a one-character class turns a
        # single file's path into a glob that matches just that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", bytes_per_trigger)
            .parquet(path))


def _run(query_df: DataFrame, state_dir: str, name: str, handler, mode: str = "update") -> None:
    q = (query_df.writeStream.outputMode(mode).foreachBatch(handler)
         .option("checkpointLocation", f"{state_dir}/_checkpoints/{name}")
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---- daily totals ---------------------------------------------------------------------------

def daily_totals(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Per created_at date and type: distinct transactions and KZT volume,
    upserted into ``state_dir/daily_totals`` as the history streams in."""
    txns = read_stream(spark, root, "ledger_txns").dropDuplicates(["transaction_id"])
    agg = txns.groupBy(F.to_date("created_at").alias("txn_date"), "type").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount_kzt").alias("total_volume"))
    table = VersionedTable(spark, f"{state_dir}/daily_totals", ["txn_date", "type"])
    table.initialise(spark.createDataFrame(
        [], "txn_date date, type string, txn_count bigint, total_volume decimal(25,2)"))

    def land(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.select("txn_date", "type", F.col("txn_count").cast("long").alias("txn_count"),
                                  F.col("total_volume").cast("decimal(25,2)").alias("total_volume")), batch_id)

    _run(agg, state_dir, "daily_totals", land)
    return table.read()


# ---- balances -------------------------------------------------------------------------------

def balance_upserts(spark: SparkSession, root: str, state_dir: str) -> DataFrame:
    """Account balances kept current from the streaming history.

    Version 0 holds the opening balances; each micro-batch upserts the
    accounts it touched with opening balance plus every movement so far.
    """
    accounts = read_table(spark, root, "bank_accounts").select("account_id", F.col("balance").alias("opening"))
    table = VersionedTable(spark, f"{state_dir}/balances", ["account_id"])
    table.initialise(accounts.select("account_id", F.col("opening").cast("decimal(27,2)").alias("balance"),
                                     F.lit(0).cast("long").alias("updates")))
    moves = (
        read_stream(spark, root, "ledger_txns").where((F.col("status") == "completed") & F.col("amount").isNotNull())
        .dropDuplicates(["transaction_id"])
    )
    own = F.col("from_account_id") == F.col("to_account_id")
    legs = F.when(own, F.array(F.struct(F.col("from_account_id").alias("account_id"),
                                        (F.col("amount") * 0).alias("delta")))).otherwise(
        F.array(F.struct(F.col("from_account_id").alias("account_id"), (-F.col("amount")).alias("delta")),
                F.struct(F.col("to_account_id").alias("account_id"), F.col("amount").alias("delta"))))
    known = accounts.select("account_id")
    per_account = (
        moves.select(F.explode(legs).alias("l")).select("l.*").where(F.col("account_id").isNotNull())
        .join(known, "account_id")
        .groupBy("account_id").agg(F.sum("delta").alias("delta"), F.count(F.lit(1)).alias("updates"))
    )

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(accounts, "account_id").select(
            "account_id", (F.col("opening") + F.col("delta")).cast("decimal(27,2)").alias("balance"),
            F.col("updates").cast("long").alias("updates"))
        table.upsert(rows, batch_id)

    _run(per_account, state_dir, "balances", land)
    return table.read()


# ---- bursts ---------------------------------------------------------------------------------

def burst_alerts(spark: SparkSession, root: str, state_dir: str, threshold: int = 10) -> DataFrame:
    """(sender, clock hour) windows with more than ``threshold`` distinct
    transactions, upserted as they qualify; late rows still count."""
    txns = (read_stream(spark, root, "ledger_txns").where(F.col("from_account_id").isNotNull())
            .dropDuplicates(["transaction_id"]))
    ts = F.col("created_at")
    # Built from the wall-clock fields, so the clock hour never depends on the session time zone.
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    counts = txns.groupBy("from_account_id", hour.alias("window_start")).agg(F.count(F.lit(1)).alias("txn_count"))
    table = VersionedTable(spark, f"{state_dir}/burst_alerts", ["from_account_id", "window_start"])
    empty = spark.createDataFrame([], "from_account_id bigint, window_start timestamp_ntz, txn_count bigint")
    table.initialise(empty)

    def land(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.where(F.col("txn_count") > threshold)
                     .select("from_account_id", "window_start", F.col("txn_count").cast("long")), batch_id)

    _run(counts, state_dir, "burst_alerts", land)
    return table.read()


# ---- request intake -------------------------------------------------------------------------

def request_problem(requests: DataFrame) -> DataFrame:
    """Add ``problem``: missing_account, invalid_amount or missing_currency (first applies)."""
    problem = (
        F.when(blank_or_null("from_account") | blank_or_null("to_account"), "missing_account")
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), "invalid_amount")
        .when(blank_or_null("currency"), "missing_currency")
    )
    return requests.withColumn("problem", problem)


def request_intake(spark: SparkSession, root: str, state_dir: str) -> tuple[str, str]:
    """Land distinct streamed requests: well-formed ones in ``requests``,
    malformed ones with their problem in ``quarantine`` (one folder per
    micro-batch, rewritten whole on replay). Returns both paths."""
    reqs = request_problem(read_stream(spark, root, "transfer_requests").dropDuplicates(["request_seq"]))
    good, bad = f"{state_dir}/requests", f"{state_dir}/quarantine"

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("problem").isNull()).drop("problem").write.mode("overwrite").parquet(
            f"{good}/batch_id={batch_id}")
        batch.where(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{bad}/batch_id={batch_id}")

    _run(reqs, state_dir, "request_intake", land, mode="append")
    return good, bad


# ---- jobs ------------------------------------------------------------------------------------

def daily_totals_stream_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return daily_totals(spark, root, state_dir or new_run_dir(spark, "daily_totals_stream"))


def balance_upsert_stream_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return balance_upserts(spark, root, state_dir or new_run_dir(spark, "balance_upsert_stream"))


def burst_senders_stream_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    return burst_alerts(spark, root, state_dir or new_run_dir(spark, "burst_senders_stream"))


def request_intake_stream_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    good, bad = request_intake(spark, root, state_dir or new_run_dir(spark, "request_intake_stream"))
    ok = spark.read.schema(SCHEMAS["transfer_requests"]).parquet(good).select(
        "request_seq", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("problem"))
    ko = spark.read.parquet(bad).select("request_seq", F.lit(False).alias("valid"), "problem")
    return ok.unionByName(ko)


DAILY_TOTALS_STREAM_SQL = """
SELECT CAST(created_at AS DATE) AS txn_date, type, CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(SUM(amount_kzt) AS DECIMAL(25,2)) AS total_volume
FROM (SELECT DISTINCT ON (transaction_id) * FROM ledger_txns) GROUP BY 1, 2
"""

BALANCE_UPSERT_STREAM_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM ledger_txns WHERE status = 'completed' AND amount IS NOT NULL),
legs AS (
  SELECT from_account_id AS account_id, CASE WHEN from_account_id = to_account_id THEN 0 ELSE -amount END AS delta FROM t
  UNION ALL
  SELECT to_account_id, amount FROM t WHERE to_account_id IS DISTINCT FROM from_account_id),
g AS (SELECT account_id, SUM(delta) AS d, COUNT(*) AS n FROM legs WHERE account_id IS NOT NULL GROUP BY 1)
SELECT a.account_id, CAST(a.balance + COALESCE(g.d, 0) AS DECIMAL(27,2)) AS balance,
       CAST(COALESCE(g.n, 0) AS BIGINT) AS updates
FROM bank_accounts a LEFT JOIN g ON g.account_id = a.account_id
"""

BURST_SENDERS_STREAM_SQL = """
SELECT from_account_id, date_trunc('hour', created_at) AS window_start, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM (SELECT DISTINCT ON (transaction_id) * FROM ledger_txns)
WHERE from_account_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 10
"""

REQUEST_INTAKE_STREAM_SQL = """
SELECT request_seq, problem IS NULL AS valid, problem FROM (
  SELECT request_seq,
         CASE WHEN from_account IS NULL OR trim(from_account) = '' OR to_account IS NULL OR trim(to_account) = ''
                THEN 'missing_account'
              WHEN amount IS NULL OR amount <= 0 THEN 'invalid_amount'
              WHEN currency IS NULL OR trim(currency) = '' THEN 'missing_currency' END AS problem
  FROM (SELECT DISTINCT ON (request_seq) * FROM transfer_requests))
"""
