"""Exact duplicates by sorting the corpus on its content.

Texts are compared after every run of white space became one space. Sampled
splitters deal the normalised texts out by range, each range is sorted (on disk
when it has to be), equal texts end up next to each other, and neighbours are
compared in full. A text that a sample shows to be very frequent is spread over
several ranges; its totals come from one small aggregation of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, documents, single_spaced, text_or_empty

SAMPLE_ROWS = 50_000
HOT_SHARE = 0.002
HOT_PARTS = 64


def _first_word(text: Column) -> Column:
    return F.regexp_extract(text, WORD, 0)


def _frequent_texts(docs: DataFrame, sample_rows: int, hot_share: float) -> DataFrame | None:
    """Exact totals (digest, smallest id, rows) of the texts that are frequent in a sample.

    At most ``1 / hot_share`` texts can qualify, so the list stays small at any size.
    """
    text = text_or_empty(F.col("text"))
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.sample(fraction, seed=11).select(_first_word(text).alias("word"), F.sha2(single_spaced(text), 256).alias("digest"))
    total = F.sum("n").over(Window.partitionBy())
    hot = (
        sample.groupBy("digest").agg(F.first("word").alias("word"), F.count("*").alias("n"))
        .withColumn("total", total)
        .filter((F.col("n") >= 20) & (F.col("n") >= hot_share * F.col("total")))
        .collect()
    )
    if not hot:
        return None
    # The first word is cheap to read and rules out nearly all other texts before they are hashed.
    digest = F.sha2(single_spaced(text), 256)
    rows = docs.filter(_first_word(text).isin([r["word"] for r in hot])).filter(digest.isin([r["digest"] for r in hot]))
    totals = rows.groupBy(digest.alias("_hot_digest")).agg(F.min("doc_id").alias("_hot_id"), F.count("*").alias("_hot_rows")).collect()
    schema = "_hot_digest string, _hot_id long, _hot_rows long"
    return docs.sparkSession.createDataFrame([tuple(r) for r in totals], schema)


def mark_copies(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, hot_share: float = HOT_SHARE) -> DataFrame:
    """Add to every row which document its text is a copy of.

    Adds ``keep_id`` (smallest doc_id with an equal text), ``group_size`` (rows
    with an equal text), ``kept`` and ``text_sha256`` (of the normalised text);
    input columns of these names are replaced. A null text counts as empty.
    Null ids are passed over when the smallest is sought and never stay while
    the group has an id. Of rows that repeat the kept doc_id, one stays. An
    empty table gives an empty result.
    """
    hot = _frequent_texts(docs, sample_rows, hot_share)
    norm = single_spaced(text_or_empty(F.col("text")))
    rows = docs.withColumn("_norm", norm).withColumn("text_sha256", F.sha2("_norm", 256)).withColumn("_head", F.substring("_norm", 1, 32))
    if hot is None:
        rows = rows.withColumns({"_hot_id": F.lit(None).cast("long"), "_hot_rows": F.lit(None).cast("long")})
    else:
        rows = rows.join(F.broadcast(hot), F.col("text_sha256") == F.col("_hot_digest"), "left").drop("_hot_digest")
    rows = rows.withColumn("_part", F.when(F.col("_hot_rows").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(HOT_PARTS))).otherwise(0))
    ranges = ["_head", "text_sha256", "_part"]
    equal = Window.partitionBy(*ranges, "_norm")
    return (
        rows.repartitionByRange(*ranges)
        .withColumn("_place", F.row_number().over(equal.orderBy(F.col("doc_id").asc_nulls_last())))
        .withColumn("keep_id", F.coalesce("_hot_id", F.min("doc_id").over(equal)))
        .withColumn("group_size", F.coalesce("_hot_rows", F.count("*").over(equal)))
        .withColumn("kept", (F.col("_place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .drop("_norm", "_head", "_part", "_place", "_hot_id", "_hot_rows")
    )


def exact_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: the document that stays for its text, how many rows share it, and whether it stays."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with the columns they came with."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"])
    kept = mark_copies(docs.select(others.alias("_row"), "doc_id", "text")).filter("kept")
    return kept.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
