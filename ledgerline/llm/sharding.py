"""Shuffled shards whose layout can be computed instead of stored.

Rows get global numbers in id order. A keyed permutation of these numbers (a
Feistel network, walked along its cycle until it lands inside the table) is the
shuffle: row ``i`` goes to place ``p(i)``, and the place alone says the shard
and the slot in it. The same seed always gives the same layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, text_or_empty
from ledgerline.session import cut_lineage

ROUNDS = 4
MAX_WALK = 64
_INDEX_BITS = 33


def permuted(number: Column, rows: int, seed: int) -> Column:
    """Place of a row number under a keyed permutation of ``range(rows)``.

    The network works on a grid of ``a`` by ``b`` cells with fewer than ``a``
    cells too many, so a walk beyond the first step is rare; for up to 4096 rows
    it cannot be longer than ``MAX_WALK``, and beyond that the chance is under
    64 ** -64. A walk that still did not land would stop the job.
    """
    a = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    b = max(1, -(-rows // a))

    def step(x: Column) -> Column:
        left, right = F.floor(x / F.lit(b)).cast("long"), F.pmod(x, F.lit(b))
        cell = F.struct(left.alias("l"), right.alias("r"))

        def mix(s: Column, k: Column) -> Column:
            moved = F.pmod(s["l"] + F.pmod(F.xxhash64(F.lit(seed), k, s["r"]), F.lit(a)), F.lit(a))
            return F.struct(moved.alias("l"), F.pmod(s["r"] + F.pmod(F.xxhash64(F.lit(~seed), k, moved), F.lit(b)), F.lit(b)).alias("r"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), cell, mix, lambda s: s["l"] * F.lit(b) + s["r"])

    inside = lambda x: x < F.lit(rows)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), step(number), lambda x, _: F.when(inside(x), x).otherwise(step(x)))
    return F.when(inside(walked), walked).otherwise(F.raise_error(F.lit("the permutation did not land inside the table")).cast("long"))


def numbered(rows: DataFrame, *keys: str) -> tuple[DataFrame, int]:
    """Number all rows from 0 in the order of ``keys`` and count them.

    Rows are dealt out by range and sorted there; only the row count of each
    partition reaches the driver. The column is called ``row_number``.
    """
    placed = cut_lineage(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", _INDEX_BITS)
    counts = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, total = [], 0
    for p in range(max(counts, default=-1) + 1):
        before.append(total)
        total += counts.get(p, 0)
    offsets = F.lit(before or [0]).cast("array<long>")
    number = F.get(offsets, part.cast("int")) + F.col("_at").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return placed.withColumn("row_number", number).drop("_at"), total


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 7) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most.

    Returns doc_id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (from 0, without gaps). A null text counts as empty. Rows that
    repeat an id are ordered by their content, so equal rows alone may trade
    places. An empty table gives an empty result.
    """
    text = text_or_empty(F.col("text"))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows, total = numbered(rows, "doc_id", "text_crc32", "size")
    place = permuted(F.col("row_number"), total, seed)
    return (
        rows.withColumn("_place", place)
        .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / F.lit(shards)).cast("long"))
        .drop("_place", "row_number")
    )


def shards_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents out to eight shards of equal row counts, in a reproducible random order."""
    return shuffled_shards(documents(spark, sf_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
