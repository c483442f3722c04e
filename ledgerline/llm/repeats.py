"""Remove long passages that occur earlier in the corpus, by suffix arrays over shared places.

All 100-byte strings of a text fall into tiles: neighbouring strings share one if
the same short piece inside them has the smallest hash. Equal strings always have
the same such piece, their anchor, so only tiles of one anchor can share a string.
A tile that occurs earlier as a whole goes as a whole. Where an anchor has
different tiles, an enhanced suffix array over them is scanned with a stack for its
tree of common-prefix intervals; intervals that can also not be extended to the
left are the maximal repeats, and all their occurrences but the earliest go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored
from ledgerline.llm.text_arrays import Block, blocks, scramble

LENGTH = 100
ANCHOR_BYTES = 40
CHUNK_BYTES = 1 << 20
PART_ROWS = 128
_SPAN = "doc_id long, start int, end int"


def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of a few texts each, so that Python copies of the texts stay small."""
    for batch in batches:
        for first in range(0, len(batch), PART_ROWS):
            yield batch.slice(first, PART_ROWS)


def tiles(block: Block) -> tuple[np.ndarray, ...]:
    """Text number, anchor hash, tile hash, start (in its text) and length of every tile of a block."""
    size, width = len(block.data), LENGTH - ANCHOR_BYTES + 1
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none, none, none, none, none
    at = np.arange(size - ANCHOR_BYTES + 1)
    grams = block.hashes(at, at + ANCHOR_BYTES)
    low = (grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)  # of equal hashes, the leftmost counts
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[: len(low) - step], low[step:])
        reach += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(block.starts, np.arange(len(anchor)), "right") - 1
    valid = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= block.starts[text + 1])
    if not len(valid):
        return none, none, none, none, none
    new = np.ones(len(valid), bool)
    new[1:] = (anchor[valid[1:]] != anchor[valid[:-1]]) | (text[valid[1:]] != text[valid[:-1]])
    starts = valid[new]
    ends = np.append(valid[np.flatnonzero(new)[1:] - 1], valid[-1]) + LENGTH
    owner = text[starts]
    return owner, grams[anchor[starts]].view(np.int64), block.hashes(starts, ends).view(np.int64), starts - block.starts[owner], ends - starts


def spread_later(ids: np.ndarray, anchor: np.ndarray, tile: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tiles also start earlier among the given ones, and the anchors with those tiles' replaced.

    Such a tile needs no other to be judged, so it gets an anchor of its own. Of a
    passage that fills the corpus, only one tile for each block keeps the shared anchor.
    """
    order = np.lexsort((start, ids, tile))
    new = np.ones(len(order), bool)
    new[1:] = (tile[order][1:] != tile[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    later = np.zeros(len(order), bool)
    later[order] = (ids[order] != ids[first]) | (start[order] != start[first])
    own = scramble(scramble(ids.astype(np.uint64)) + start.astype(np.uint64)).view(np.int64)
    return later, np.where(later, own, anchor)


def maximal_repeats(pieces: list[bytes], least: int = LENGTH) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and all occurrences (piece, offset) of every maximal repeat of at least ``least`` bytes.

    A repeat that begins a piece counts as one that cannot be extended.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.cumsum([0, *map(len, pieces)])
    piece = np.repeat(np.arange(len(pieces)), np.diff(bounds))
    left = bounds[piece + 1] - np.arange(len(data))
    levels = [data.astype(np.int64) + 1]
    while 1 << (len(levels) - 1) < max(map(len, pieces), default=0):
        half, rank = 1 << (len(levels) - 1), levels[-1]
        after = np.zeros(len(data), np.int64)
        inside = np.flatnonzero(left > half)
        after[inside] = rank[inside + half]
        levels.append(np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1] + 1)
    suffixes = np.flatnonzero(left >= least)
    suffixes = suffixes[np.argsort(levels[-1][suffixes], kind="stable")]
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    common, room = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
    for k in range(len(levels) - 1, -1, -1):
        fits = np.flatnonzero(common + (1 << k) <= room)
        same = fits[levels[k][a[fits] + common[fits]] == levels[k][b[fits] + common[fits]]]
        common[same] += 1 << k
    before = np.where(np.arange(len(data)) == bounds[piece], -1 - piece, np.roll(data.astype(np.int64), 1))[suffixes]

    stack: list[tuple[int, int]] = []  # common length and first suffix of each open interval
    for i, shared in enumerate([*common.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            if (before[first : i + 1] != before[first]).any():
                yield length, [(int(piece[s]), int(s - bounds[piece[s]])) for s in suffixes[first : i + 1]]
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (doc_id, start, end, in bytes) that cover every 100-byte string with an earlier occurrence."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    names = ["doc_id", "anchor", "tile", "start", "length", "later"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                owner, anchor, tile, start, length = tiles(block)
                ids = batch.column(0).to_numpy()[owner + block.first]
                later, anchor = spread_later(ids, anchor, tile, start)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (ids, anchor, tile, start.astype(np.int32), length.astype(np.int32), later))], names)

    place = F.struct("doc_id", "start")
    found = docs.mapInArrow(cut, "doc_id long, anchor long, tile long, start int, length int, later boolean")
    one_anchor = Window.partitionBy("anchor")
    found = found.withColumn("varied", F.min("tile").over(one_anchor) != F.max("tile").over(one_anchor))
    found = found.withColumn("later", F.col("later") | (place > F.min(place).over(Window.partitionBy("anchor", "tile"))))
    found = stored(found.filter("later or varied"), "repeats-tiles")
    whole = found.filter("later").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))

    # A text has at most one tile per byte, so a list is never longer than its text.
    wanted = found.filter("not later").distinct().groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("tiles"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        for batch in parts(batches):
            rows = []
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                rows += [(doc_id, p["anchor"], p["start"], data[p["start"] : p["start"] + p["length"]]) for p in places]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "anchor", "start", "piece"])

    def scan(rows: list[tuple]) -> pa.RecordBatch:
        spans, merged = [], []
        for length, places in maximal_repeats([r[3] for r in rows]):
            spots = sorted({(rows[p][0], rows[p][2] + offset) for p, offset in places})
            spans += [(doc_id, start, start + length) for doc_id, start in spots[1:]]
        for doc_id, start, end in sorted(spans):
            if merged and merged[-1][0] == doc_id and start <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([doc_id, start, end])
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in merged], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "end"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > CHUNK_BYTES and row[1] != rows[-1][1]:
                    yield scan(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield scan(rows)

    pieces = docs.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "tiles").mapInArrow(read, "doc_id long, anchor long, start int, piece binary")
    return whole.union(pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _SPAN))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).

    A null text is empty. Rows that repeat an id count as one text. Rows without
    an id neither lose text nor cost others theirs. An empty table gives an
    empty result.
    """
    spans = stored(repeated_spans(docs), "repeats-spans").groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in parts(batches):
            rows = []
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                data, kept, at, runs, removed = (text or "").encode(), [], 0, 0, 0
                last = -1
                for start, end in sorted((p["start"], p["end"]) for p in places or []):
                    if start > last:
                        runs += 1
                        kept.append(data[at:start])
                    removed += max(0, end - max(start, at))
                    at = last = max(at, end)
                kept.append(data[at:])
                rows.append((doc_id, len(data), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return without_repeats(documents(spark, sf_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
