"""Near duplicates by SuperMinHash signatures, banding, full comparison and union-find.

A text's set holds its distinct runs of five lower-cased words. In SuperMinHash
every element visits all slots of the signature in an order of its own, and the
k-th visit leaves a value between k and k + 1. Slots so get their values from
different elements more often than with independent hashes, which lowers the
variance, and once the largest value is below k no later visit can matter.

Texts that agree on all values of a band are candidates. Equal sets are one
class with one representative. In each bucket the member with the most company
is compared with all others first. Of the members that are still in different
groups, only those are then compared with each other that hold enough shingles
in common with other groups to be linked at all. Every link rests on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored
from ledgerline.llm.components import grouped
from ledgerline.llm.text_arrays import Block, blocks, owners, scramble, windows

SHINGLE_WORDS = 5
MIN_PERCENT = 85
SLOTS = 192
#: Highest chance that a pair at the lowest similarity shares no band.
MISSED = 3e-7
MEMBERS_PER_PART = 512
PRUNINGS = 2
_U64 = np.uint64
_FRACTION = _U64(40)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, and where each text's begin.

    A text with fewer than five words has all of them as its only shingle; one without words has none.
    """
    starts, ends = block.words
    bounds = block.word_bounds
    words = block.hashes(starts, ends, lower=True)
    keys, first = windows(words, bounds, SHINGLE_WORDS)
    owner = owners(bounds)[first]
    counts = np.diff(bounds)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = scramble(sum(words[bounds[short] + k] * _U64(2 * k + 3) for k in range(n)) + _U64(n))
            keys, owner = np.concatenate([keys, whole]), np.concatenate([owner, short])
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(owner[order].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(len(block) + 1))


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signature of every set: one row of ``SLOTS`` values each, visit number above a 40-bit fraction."""
    n = len(bounds) - 1
    signature = np.full((n, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    owner = owners(bounds)
    order = None
    for visit in range(SLOTS):
        drawn = scramble(keys + _U64(visit * 0xA0761D6478BD642F & (1 << 64) - 1))
        pick = visit + ((drawn >> _U64(48)) * _U64(SLOTS - visit) >> _U64(16)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            each = np.arange(len(keys))
            slot = order[each, pick]
            order[each, pick] = order[:, visit]
        np.minimum.at(flat, owner * SLOTS + slot, (_U64(visit) << _FRACTION) + (drawn & _U64((1 << 40) - 1)))
        open_sets = signature.max(1) >= _U64(visit + 1) << _FRACTION
        still = open_sets[owner]
        if not still.any():
            break
        if order is None:
            keys, owner, pick = keys[still], owner[still], pick[still]
            order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(keys), 1))
            order[np.arange(len(keys)), pick] = 0
        elif still.mean() < 0.7:
            keys, owner, order = keys[still], owner[still], order[still]
    return signature


def banding(min_percent: int) -> tuple[int, int]:
    """Number of bands and rows of each: as many rows as still find all but ``MISSED`` of the pairs at the limit."""
    rows = max((r for r in range(1, SLOTS + 1) if (1 - (min_percent / 100) ** r) ** (SLOTS // r) <= MISSED), default=1)
    return SLOTS // rows, rows


def sketches(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Size, two digests and band hashes of every document's shingle set."""
    n_bands, n_rows = banding(min_percent)
    names = ["doc_id", "n_shingles", "digest_1", "digest_2", "bands"]
    band_salts = np.arange(1, n_bands + 1, dtype=np.uint64) * _U64(0xE7037ED1A0B428DB)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), 1 << 20):
                keys, bounds = shingle_sets(block)
                digests = []
                for salt in (3, 5):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(keys * _U64(salt)), dtype=np.uint64)])
                    digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                rows = signatures(keys, bounds)[:, : n_bands * n_rows].reshape(len(block), n_bands, n_rows)
                mixed = np.zeros((len(block), n_bands), np.uint64)
                for k in range(n_rows):
                    mixed = scramble(mixed + rows[:, :, k])
                bands = scramble(mixed + band_salts).view(np.int64).reshape(-1)
                ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * n_bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(np.diff(bounds).astype(np.int64)), *map(pa.array, digests), pa.ListArray.from_arrays(ends, pa.array(bands))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest_1 long, digest_2 long, bands array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough.

    Each text goes once to every ``a`` that it is compared with. The partners of
    a frequent ``a`` are spread over several parts, each of which gets the text
    of ``a``; a task holds one set and reads the others as a stream.
    """
    parts = stored(pairs.groupBy("a").agg(F.ceil(F.count("*") / F.lit(MEMBERS_PER_PART)).cast("int").alias("parts")), "near-parts")
    firsts = parts.select("a", F.col("a").alias("id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = pairs.join(parts, "a").select("a", F.col("b").alias("id"), F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"))
    wanted = stored(firsts.union(others), "near-wanted")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, base = None, None
        for batch in batches:
            centre, part, ids = (batch.column(k).to_pylist() for k in range(3))
            links = []
            for block in blocks(batch.column(3)):
                keys, bounds = shingle_sets(block)
                for i in range(len(block)):
                    at, own = block.first + i, keys[bounds[i] : bounds[i + 1]]
                    if ids[at] == centre[at]:
                        current, base = (centre[at], part[at]), own.copy()
                    elif current == (centre[at], part[at]) and len(base):
                        place = np.minimum(np.searchsorted(base, own), len(base) - 1)
                        common = int((base[place] == own).sum())
                        if 100 * common >= min_percent * (len(base) + len(own) - common):
                            links.append((centre[at], ids[at]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    # The wanted ids are the small side; hashing them spares the texts a sort.
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted.hint("shuffle_hash"), "id").select("a", "part", "id", "text")
    dealt = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("id") != F.col("a"))
    return dealt.mapInArrow(run, "a long, b long")


def linkable(members: DataFrame, docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The members (``id``, ``n_shingles``, ``root``) that may still have a link to another group, with ``shared``.

    ``shared`` counts a text's shingles that a member of another group also has,
    so no link to another group can rest on more. Texts for which that is too few
    go, and the rest is counted again without them. No possible link is lost.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                keys, bounds = shingle_sets(block)
                at = pa.array(owners(bounds) + block.first)
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(at) for k in range(3)), pa.array(keys.view(np.int64))], ["id", "root", "n_shingles", "shingle"])

    members = members.select("id", "root", "n_shingles").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(members.hint("shuffle_hash"), "id").select("id", "root", "n_shingles", "text")
    held = stored(texts.mapInArrow(run, "id long, root long, n_shingles long, shingle long"), "near-shingles")
    for _ in range(PRUNINGS):
        common = held.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("shingle")
        counts = held.join(stored(common, "near-common"), "shingle").groupBy("id").agg(F.count("*").alias("shared"), F.min("n_shingles").alias("n"))
        left = stored(counts.filter(100 * F.col("shared") >= min_percent * F.col("n")).select("id", "shared"), "near-linkable")
        held = held.join(left.select("id"), "id", "left_semi")
    return left


def near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group of every document: doc_id, ``n_shingles``, ``component_id`` (smallest linked doc_id) and ``kept``.

    Two documents are linked if they share at least ``min_percent`` of their shingles.
    Documents without words are alone. Rows that repeat an id count as one
    document and each get its group. A row without an id joins the group of an
    equal text, if there is one, and never stays for it. An empty table gives an
    empty result.
    """
    docs = docs.select("doc_id", "text")
    known = stored(sketches(docs, min_percent), "near-sketches")
    same_set = ["n_shingles", "digest_1", "digest_2"]
    classes = stored(known.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")), "near-classes")

    entries = classes.filter("id is not null").select(F.explode("bands").alias("bucket"), "id", "n_shingles")
    shared = stored(entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "near-buckets")
    members = stored(entries.join(shared, "bucket"), "near-members")
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", (-F.col("id")).alias("id"), "n_shingles")).alias("c"))
    centres = stored(centres.select("bucket", (-F.col("c.id")).alias("a"), F.col("c.n_shingles").alias("a_size")), "near-centres")

    def comparable(x: str, y: str) -> Column:
        return 100 * F.least(x, y) >= min_percent * F.greatest(x, y)

    first = members.join(centres, "bucket").filter((F.col("id") != F.col("a")) & comparable("n_shingles", "a_size"))
    first = stored(first.select("a", F.col("id").alias("b")).distinct(), "near-pairs")
    links = stored(confirmed(first, docs, min_percent), "near-links")

    roots = stored(grouped(links), "near-roots")
    placed = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).select("bucket", "id", "n_shingles", "root")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket")
    placed = stored(placed.join(mixed, "bucket"), "near-open")
    placed = placed.join(linkable(placed, docs, min_percent), "id").withColumn("buckets", F.collect_set("bucket").over(Window.partitionBy("id")))
    placed = stored(placed, "near-open")
    left, right = (placed.select("bucket", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "n_shingles", "root", "shared", "buckets")]) for side in "xy")
    most = F.least("x_shared", "y_shared")
    enough = 100 * most >= min_percent * (F.col("x_n_shingles") + F.col("y_n_shingles") - most)
    # Of all buckets that two texts share, one names the pair.
    once = F.col("bucket") == F.array_min(F.array_intersect("x_buckets", "y_buckets"))
    second = left.join(right, "bucket").filter((F.col("x_id") < F.col("y_id")) & (F.col("x_root") != F.col("y_root")) & comparable("x_n_shingles", "y_n_shingles") & enough & once)
    second = second.select(F.col("x_id").alias("a"), F.col("y_id").alias("b")).distinct()
    tested = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = stored(second.join(tested, ["a", "b"], "left_anti"), "near-pairs")
    roots = stored(grouped(links.union(confirmed(second, docs, min_percent))), "near-roots")

    groups = classes.join(roots, "id", "left").select(*same_set, F.coalesce("root", "id").alias("component_id"))
    return (
        known.drop("bands").join(stored(groups, "near-groups"), same_set, "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
        .select("doc_id", "n_shingles", "component_id", "kept")
    )


def near_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document stays for its group."""
    return near_copies(documents(spark, sf_dir))


def drop_near_copies(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of every group, with the columns it came with; rows without an id stay."""
    gone = near_copies(docs, min_percent).filter("not kept and doc_id is not null").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(stored(gone, "near-gone"), F.col("doc_id") == F.col("_gone"), "left_anti")
