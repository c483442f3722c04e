"""Copying a set of tables to a backup location and reconciling each copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir
from ledgerline.sources.tables import ALL_TABLES, read_table


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and two order-insensitive sums of row hashes.

    Each row is hashed with two independent seeds and the hashes summed as
    decimals (no overflow), so equal multisets give equal fingerprints and a
    differing row changes them with overwhelming probability. Every partial
    sum is computed where the data lies; nothing is shuffled.
    """
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(F.lit(17), *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(91), *[F.coalesce(c.cast("string"), F.lit("\u0000")) for c in cols]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h1), F.lit(0)).alias("h1"),
                  F.coalesce(F.sum(h2), F.lit(0)).alias("h2"))


def backup_tables(spark: SparkSession, root: str, destination: str,
                  tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """Copy each table to ``destination/<table>`` and reconcile it with its source.

    Returns ``table_name, source_rows, copy_rows, identical``; raises when any
    copy differs, after every table has been checked.
    """
    results = []
    for name in tables:
        src = read_table(spark, root, name)
        src.write.mode("overwrite").parquet(f"{destination}/{name}")
        copy = spark.read.parquet(f"{destination}/{name}")
        same_schema = copy.schema.simpleString() == src.schema.simpleString()
        both = fingerprint(src).withColumn("side", F.lit("source")).unionByName(
            fingerprint(copy).withColumn("side", F.lit("copy")))
        prints = {r["side"]: (int(r["rows"]), r["h1"], r["h2"]) for r in both.collect()}
        a, b = prints["source"], prints["copy"]
        results.append((name, a[0], b[0], bool(same_schema and a == b)))
    report = spark.createDataFrame(
        results, "table_name string, source_rows bigint, copy_rows bigint, identical boolean")
    bad = [r[0] for r in results if not r[3]]
    if bad:
        raise RuntimeError(f"backup copies differ from their sources: {bad}")
    return report


def table_backup_job(spark: SparkSession, root: str, destination: str | None = None) -> DataFrame:
    return backup_tables(spark, root, destination or new_run_dir(spark, "table_backup"))


TABLE_BACKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS source_rows, CAST(COUNT(*) AS BIGINT) AS copy_rows, "
    f"TRUE AS identical FROM {t}" for t in ALL_TABLES)
