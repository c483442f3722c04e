"""Groups of linked documents, found by hooking trees together and flattening them, all in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))


def grouped(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``root``) for every id in ``links`` (``a``, ``b``), as ``id`` and ``root``.

    A distributed union-find: each round hangs the larger neighbours of every id,
    then the smaller ones, under the smallest neighbour. Trees get flat within a
    logarithmic number of rounds; the loop ends when a round changes nothing.
    Neighbours are never gathered, only their minimum.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        larger = both.join(_lowest(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        larger = larger.filter("u <> v").distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", "low"))
        edges = stored(smaller.filter("u <> v").distinct(), "links")
