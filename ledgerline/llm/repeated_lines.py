"""Drop lines that many documents share, found in sharded minimal perfect hash tables.

Every distinct line of a document is known by a 128-bit hash. Lines of enough
documents are dealt over shards; each shard packs its lines into a minimal perfect
hash table: a few bits a line lead to its place in plain arrays, which hold a
fingerprint, the number of documents and the last of them. Documents then look
their lines up in the arrays. A shard that many lines ask for answers in several
copies, so a line that most documents hold keeps no single task busy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from ledgerline.llm.common import append_columns, documents, stored
from ledgerline.llm.text_arrays import scramble

MIN_DOCUMENTS = 3
MIN_CHARS = 20
#: Repeated lines in a shard, about 2.5 MB of arrays, and look-ups that one copy of a shard answers.
SHARD_LINES = 100_000
COPY_LOOKUPS = 250_000
WHITE = " \t\n\x0b\x0c\r"
_NO_ID = -(1 << 63)
_U64 = np.uint64


def _places(level: int, low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    return (scramble(low ^ scramble(high + _U64(level))) % _U64(size)).astype(np.int64)


@dataclass
class LineTable:
    """A minimal perfect hash over 128-bit line hashes, with arrays in the order of their places.

    Each level is a bit array. A line sits on the first level where no other line
    wanted its bit, and its place is the number of set bits before it. Lines that
    are not in the table end at a place too; their fingerprint gives them away.
    """

    sizes: list[int]
    bits: np.ndarray  # 64-bit words, all levels in a row
    prints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineTable:
        """Index distinct hashes, given as their lower and upper 64 bits."""
        sizes, levels, order, left = [], [], [], np.arange(len(low))
        while len(left):
            sizes.append(-(-2 * len(left) // 64) * 64)
            at = _places(len(sizes), low[left], high[left], sizes[-1])
            alone = np.bincount(at, minlength=sizes[-1]) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            found = alone[at]
            order.append(left[found][np.argsort(at[found])])
            left = left[~found]
        order = np.concatenate([np.zeros(0, np.int64), *order])
        bits = np.concatenate([np.zeros(0, np.uint8), *levels]).view(np.uint64)
        return cls(sizes, bits, scramble(low[order] + scramble(high[order])), counts[order], last[order])

    def look_up(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of each line in the arrays, or -1."""
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])
        places, left, first = np.full(len(low), -1), np.arange(len(low)), 0
        for level, size in enumerate(self.sizes, 1):
            at = first + _places(level, low[left], high[left], size)
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & _U64(1) == 1
            below = np.bitwise_count(word & ((_U64(1) << bit) - _U64(1)))
            places[left[found]] = (before[at >> 6] + below)[found]
            left, first = left[~found], first + size
        known = places >= 0
        known[known] = self.prints[places[known]] == scramble(low[known] + scramble(high[known]))
        return np.where(known, places, -1)


def _line_hash(line: str, min_chars: int) -> bytes | None:
    """Hash of a line without white space at its ends and with A to Z in lower case; none for a short line."""
    line = line.strip(WHITE)
    return blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= min_chars else None


def _hashes_of(text: str, min_chars: int) -> list[bytes | None]:
    return [_line_hash(line, min_chars) for line in text.split("\n")]


def _id_or_lowest(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(_NO_ID))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc`` and both halves of the hash (``low``, ``high``) of every distinct long line of each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                ids, hashes = [], []
                for doc, text in zip(*batch.slice(first, 256).columns):
                    own = {h for h in _hashes_of(text.as_py() or "", min_chars) if h}
                    ids += [doc.as_py()] * len(own)
                    hashes += own
                halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, halves.T)], ["doc", "low", "high"])

    return docs.select(_id_or_lowest("doc_id").alias("doc"), "text").mapInArrow(run, "doc long, low long, high long")


_TABLE = "shard long, sizes array<long>, bits binary, prints binary, counts binary, last binary"


def index_lines(repeated: DataFrame, shards: int) -> DataFrame:
    """One row for each shard of repeated lines (``low``, ``high``, ``n``, ``last``): its hash table and arrays."""
    def build(key: tuple, rows: pa.Table) -> pa.Table:
        columns = [rows.column(c).to_numpy() for c in ("low", "high", "n", "last")]
        table = LineTable.build(columns[0].view(np.uint64), columns[1].view(np.uint64), *columns[2:])
        arrays = [pa.array([a.tobytes()]) for a in (table.bits, table.prints, table.counts, table.last)]
        return pa.Table.from_arrays([pa.array([key[0].as_py()]), pa.array([table.sizes], pa.list_(pa.int64())), *arrays], ["shard", "sizes", "bits", "prints", "counts", "last"])

    return repeated.withColumn("shard", F.pmod("low", F.lit(shards))).groupBy("shard").applyInArrow(build, _TABLE)


def _answers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a shard's table, then the lines that ask for it; give out those that their document loses."""
    table, shard = None, None
    for batch in batches:
        shards, docs, low, high = (batch.column(c).fill_null(0).to_numpy() for c in ("shard", "doc", "low", "high"))
        is_table = batch.column("bits").is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(is_table | np.append(True, shards[1:] != shards[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(shards))):
            if is_table[start]:
                sizes, *arrays = (batch.column(c)[start].as_py() for c in ("sizes", "bits", "prints", "counts", "last"))
                table, shard = LineTable(sizes, *map(np.frombuffer, arrays, (np.uint64, np.uint64, np.int64, np.int64))), shards[start]
                start += 1
            if start < end and shards[start] == shard:  # else no line of the shard repeats
                ids, hashes = docs[start:end], low[start:end]
                places = table.look_up(hashes.view(np.uint64), high[start:end].view(np.uint64))
                lost = (places >= 0) & (table.last[places] != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[lost]), pa.array(hashes[lost])], ["doc", "low"])


def lost_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc`` and ``lost``, the lower hash halves of the lines that it loses, for every document that loses any."""
    lines = stored(line_hashes(docs, min_chars), "line-hashes")
    counted = lines.groupBy("low", "high").agg(F.count("*").alias("n"), F.max("doc").alias("last"))
    repeated = stored(counted.filter(F.col("n") >= min_documents), "repeated-lines")
    shards = repeated.count() // SHARD_LINES + 1
    lines = lines.withColumn("shard", F.pmod("low", F.lit(shards)))
    # One small row for every 100,000 repeated lines of the corpus.
    copies = F.broadcast(lines.groupBy("shard").agg(F.ceil(F.count("*") / COPY_LOOKUPS).alias("copies")))
    tables = index_lines(repeated, shards).join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    asking = lines.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc"), "copies"))
    both = tables.unionByName(asking, allowMissingColumns=True).drop("copies")
    both = both.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("bits").isNull())
    return both.mapInArrow(_answers, "doc long, low long").groupBy("doc").agg(F.collect_list("low").alias("lost"))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop each line that at least ``min_documents`` documents hold from all of them but the one with the largest id.

    Lines count as equal without white space at their ends and without regard to
    the case of A to Z; shorter ones than ``min_chars`` stay. Adds ``n_lines``
    (before dropping) and ``n_dropped``; columns of these names are replaced. A
    null text is one empty line and comes back empty. Rows that repeat an id
    each count as a document and keep or lose a line together; a null id is
    smaller than all others.
    """
    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        made = []
        for text, lost in zip(rows.column("text"), rows.column("lost")):
            text, lost = text.as_py() or "", lost.as_py()
            lines = text.split("\n")
            if not lost:
                made.append((text, len(lines), 0))
                continue
            gone = {np.int64(h).tobytes() for h in lost}
            kept = [line for line, h in zip(lines, _hashes_of(text, min_chars)) if h is None or h[:8] not in gone]
            made.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return [pa.array([m[k] for m in made], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]

    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*[c for c in columns if c != "text"]).alias("row"), "text", _id_or_lowest("doc_id").alias("doc"))
    rows = rows.join(lost_lines(docs, min_documents, min_chars), "doc", "left").drop("doc")
    fields = [StructField("kept", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    made = append_columns(rows, fields, make)
    return made.select(*[F.col("kept").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns], "n_lines", "n_dropped")


def repeated_lines_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of lines, of dropped lines, and a digest of the remaining text for every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
