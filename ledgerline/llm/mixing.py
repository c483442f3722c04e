"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source and set against the wanted shares. The quotient is
the source's repetition rate: every document comes ``floor(rate)`` times, and
once more if a hash of its id falls under the fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored, unit_hash, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target and repetition rate of every source, from rows with ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size. No target exceeds ``max_repeats`` times its source's size;
    what is cut off goes to the other sources by weight. The sources that are cut
    are those with the least size per unit of weight, so one pass over the
    sources in that order finds the common level of all others. The windows run
    over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.lit(list(weights)).cast("array<double>"), F.pmod(turn, F.lit(len(weights))))
    everything = Window.partitionBy()
    scarce = Window.orderBy("_scarcity", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    most = F.col("source_size") * F.lit(float(max_repeats))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(scarce), F.lit(0.0))
    level = left / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(scarce), F.lit(0.0)))
    target = F.least("_most", F.col("_weight") * F.col("_common"))
    return (
        totals.withColumn("_weight", weight)
        .withColumn("_most", most)
        .withColumn("_scarcity", F.col("_most") / F.col("_weight"))
        .withColumn("_level", level)
        .withColumn("_common", F.coalesce(F.max(F.when(F.col("_weight") * F.col("_level") <= F.col("_most"), F.col("_level"))).over(everything), F.lit(0.0)))
        .withColumn("target", target)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size"))).otherwise(0.0))
        .select("source", "source_size", "target", "rate")
    )


def with_copies(rows: DataFrame, rates: DataFrame, seed: int = 23) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with doc_id and source.

    Rows that repeat an id get the same number of copies. Columns of these
    names in ``rows`` are replaced.
    """
    known = rates.select(F.col("source").alias("_source"), "source_size", "target", "rate")
    rows = rows.drop("source_size", "target", "rate", "copies")
    whole = F.floor("rate")
    extra = unit_hash(seed, F.col("doc_id")) < F.col("rate") - whole
    return (
        rows.join(known, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", (whole + extra.cast("int")).cast("int"))
        .drop("_source", "rate")
    )


def mixture_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, next to its source's size and target.

    Words are counted once and stored, as both the sums and the rows need them.
    A document without words has size 0 and adds nothing.
    """
    sizes = stored(documents(spark, sf_dir).select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    mixed = with_copies(sizes, stored(source_rates(sizes), "mixing-rates"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate says, with the columns it came with."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    mixed = with_copies(docs.select("doc_id", "source", F.struct(*docs.columns).alias("_row")), stored(source_rates(sizes), "mixing-rates"))
    repeated = mixed.filter("copies > 0").select("_row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    return repeated.select("_row.*")
