"""Align the tokens of two tokenizers over the same texts, and count which tokens stand for each other.

Both tokenizers cover the same bytes. For every token an as-of merge, keyed by
document, finds the other side's token that covers its first byte; the pairs of
both directions are all overlaps. Where a token of either side begins at the same
byte, earlier tokens of both sides end together: such places cut the tokens into
groups, and all tokens of a group are linked with those of the other side.

Counts over the corpus never travel with single documents: documents are handled
in blocks, and a block asks once for each pair of ids that it holds.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents
from ledgerline.session import new_run_dir

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level tokenizers split texts before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: tiktoken encodes several times as fast, but gives up on a million white characters in a row. Texts from this length on go another way.
QUICK_CHARS = 500_000
SLICE_BYTES = 1 << 19
BLOCK_BYTES = 16 << 20
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_SHIFT = 1 << 16  # an id pair is the first side's id times this, plus the second side's


def _byte_level_chars() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ids_are_ranks(content: bytes) -> bool:
    """Whether a tokenizer file splits texts by :data:`SPLIT` alone and numbers its merged tokens in the order of their merges."""
    file = json.loads(content)
    model, splitter = file["model"], file["pre_tokenizer"] or {}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    plain = not (file["normalizer"] or splitter.get("add_prefix_space") or model.get("ignore_merges") or model.get("dropout"))
    return plain and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and merged == sorted(set(merged))


class Side:
    """One tokenizer: how it encodes texts, and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.lengths = np.array([len(t) for t in token_bytes])

    @classmethod
    def byte_level(cls, content: bytes) -> Side:
        """A byte-level tokenizer from its JSON file; it reads a space and the text."""
        tokenizer = tokenizers.Tokenizer.from_str(content.decode())
        tokenizer.encode_special_tokens = True
        byte_of = _byte_level_chars()
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        table = [special.get(i) or bytes(map(byte_of.__getitem__, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]

        if not _ids_are_ranks(content):
            return cls(encode, table)
        ranks = {token: i for i, token in enumerate(table) if i not in special}
        quick = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        return cls(lambda texts: [quick.encode_ordinary(f" {t}") if len(t) < QUICK_CHARS else encode([t])[0] for t in texts], table)

    @classmethod
    def pieces(cls, content: bytes) -> Side:
        """A piece tokenizer with byte fallback from its model file; it puts a space before the text itself."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        table = []
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            table.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
        return cls(lambda texts: processor.encode(texts, num_threads=1), table)


class _Words(dict):
    """A token as part of a group's text, by four times its id, plus 2 on the second side, plus 1 at the end of its side."""

    def __missing__(self, code: int) -> str:
        self[code] = word = f"{code >> 2}{',|,;'[code & 3]}"
        return word


_WORDS = _Words()


@dataclass
class Alignment:
    """Tokens of both sides for some texts, each side as a table: ``doc`` (number of the text), ``id``, ``start``, ``other`` and ``group``.

    ``other`` is the row of the other side's token that covers the token's start.
    Groups are numbered through all texts. A text whose bytes the two sides do not
    give back equally has no tokens.
    """

    n_docs: int
    sides: tuple[pd.DataFrame, pd.DataFrame]

    def overlaps(self) -> np.ndarray:
        """Rows of all tokens that share a byte, as pairs of first and second side in text order."""
        a, b = self.sides
        pairs = np.concatenate([np.column_stack([a.index, a.other]), np.column_stack([b.other, b.index])])
        return np.unique(pairs, axis=0)

    def linked_ids(self) -> pd.DataFrame:
        """Number of links (``times``) of each ``pair`` of ids in each ``doc``: the product of how often a group holds both."""
        a, b = self.sides
        sizes = [np.bincount(side.group, minlength=1) for side in self.sides]
        plain = (sizes[0] == 1) & (sizes[1] == 1)  # most groups have one token on either side
        in_plain = [plain[side.group] for side in self.sides]
        rest = [side[~own].groupby(["group", "id"], sort=False).agg(doc=("doc", "first"), times=("doc", "size")).reset_index() for side, own in zip(self.sides, in_plain)]
        both = rest[0].merge(rest[1][["group", "id", "times"]], on="group")
        doc = np.concatenate([a.doc.values[in_plain[0]], both.doc])
        pair = np.concatenate([a.id.values[in_plain[0]] * _SHIFT + b.id.values[in_plain[1]], both.id_x * _SHIFT + both.id_y])
        times = np.concatenate([np.ones(len(doc) - len(both), np.int64), both.times_x * both.times_y])
        order = np.argsort(doc << 32 | pair)
        doc, pair, times = doc[order], pair[order], times[order]
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
        return pd.DataFrame({"doc": doc[new], "pair": pair[new], "times": np.add.reduceat(times, new) if len(new) else times})

    def group_texts(self) -> list[str]:
        """For each text its groups as ``a1,a2|b1;a3|b2``: ids of the first side, a bar, and ids of the second."""
        sizes = [np.bincount(side.group, minlength=1) for side in self.sides]
        before = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]  # tokens of the other side that come before a group's own
        words, docs = np.zeros((2, sum(map(len, self.sides))), np.int64)
        for which, side in enumerate(self.sides):
            is_last = np.diff(side.group.values, append=-1) != 0
            at = np.arange(len(side)) + before[which][side.group]
            words[at] = 4 * side.id.values + 2 * which + is_last
            docs[at] = side.doc.values
        ends = np.searchsorted(docs, np.arange(self.n_docs + 1))
        words = list(map(_WORDS.__getitem__, words.tolist()))
        return ["".join(words[i:j])[:-1] for i, j in zip(ends[:-1], ends[1:])]


def align(texts: list[str], first: Side, second: Side) -> Alignment:
    """Encode texts on both sides and find which tokens cover each other."""
    encoded = [side.encode(texts) for side in (first, second)]
    tables = []
    for doc, text in enumerate(texts):
        expected = f" {text}".encode()
        for side, ids in zip((first, second), encoded):
            if not text or b"".join(map(side.token_bytes.__getitem__, ids[doc])) != expected:
                encoded[0][doc] = encoded[1][doc] = []
                break
    for side, ids in zip((first, second), encoded):
        doc = np.repeat(np.arange(len(texts)), [len(i) for i in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, len(doc))
        ends = np.cumsum(side.lengths[flat])  # bytes of all texts in a row: equal on both sides where a text begins
        tables.append(pd.DataFrame({"doc": doc, "id": flat, "start": ends - side.lengths[flat]}))
    for side, other in (tables, tables[::-1]):
        covering = other[["doc", "start"]].assign(other=np.arange(len(other)), other_start=other.start)
        found = pd.merge_asof(side[["doc", "start"]], covering, on="start", by="doc")
        side["other"] = found.other
        side["group"] = (found.other_start == found.start).cumsum()
    return Alignment(len(texts), tuple(tables))


_ready: dict[str, tuple[Side, Side]] = {}


def _shared_sides(spark: SparkSession, tokenizer_dir: str | None) -> Callable[[], tuple[Side, Side]]:
    """A function that gives each Python worker both tokenizers; their files (about 2 MB) travel with the job."""
    contents = []
    for name in (BYTE_LEVEL_FILE, PIECE_FILE):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            contents.append(f.read())
    name, sent = sha256(b"".join(contents)).hexdigest(), spark.sparkContext.broadcast(contents)

    def get() -> tuple[Side, Side]:
        if name not in _ready:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
            _ready[name] = Side.byte_level(sent.value[0]), Side.pieces(sent.value[1])
        return _ready[name]

    return get


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str], int]]:
    """Ids, texts and bytes of a few megabytes of documents at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(*batch.columns):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= SLICE_BYTES:
            yield ids, texts, size
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts, size


def token_overlaps(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Both sides' token ids of every text, and which tokens overlap, by their position in the text.

    Returns ``doc_id``, ``first_ids``, ``second_ids`` and ``overlaps``, an array of
    positions ``first`` and ``second``. A text that is null, empty or changed by
    one of the tokenizers has empty arrays. Repeated rows are returned as often
    as they come; other columns are left out.
    """
    sides = _shared_sides(docs.sparkSession, tokenizer_dir)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts, _ in _slices(batch):
                found = align(texts, *sides())
                a, b = found.sides
                starts = [np.searchsorted(side.doc.values, np.arange(len(texts) + 1)) for side in (a, b)]
                pairs = found.overlaps()
                cuts = np.searchsorted(pairs[:, 0], starts[0])
                owner = a.doc.values[pairs[:, 0]]
                places = [pa.array((pairs[:, k] - starts[k][owner]).astype(np.int32)) for k in (0, 1)]
                lists = [pa.ListArray.from_arrays(pa.array(s.astype(np.int32)), pa.array(side.id.values.astype(np.int32))) for s, side in zip(starts, (a, b))]
                overlaps = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.StructArray.from_arrays(places, ["first", "second"]))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, batch.schema.field("doc_id").type), *lists, overlaps], ["doc_id", "first_ids", "second_ids", "overlaps"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, first_ids array<int>, second_ids array<int>, overlaps array<struct<first: int, second: int>>")


def aligned_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Numbers of tokens, groups and links, a digest of the groups, and the linked id pairs of every text.

    ``pairs`` holds the distinct pairs and ``times`` the links of each. ``block``
    numbers neighbouring documents of together about 16 MB of text; the numbers
    only hold for one run, so store the result before using them.
    """
    sides = _shared_sides(docs.sparkSession, tokenizer_dir)
    names = ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for doc_ids, texts, size in _slices(batch):
                if filled and filled + size > BLOCK_BYTES:
                    block, filled = block + 1, 0
                filled += size
                found = align(texts, *sides())
                a, b = (np.bincount(side.doc, minlength=len(texts)) for side in found.sides)
                side = found.sides[0]
                groups = np.bincount(side.doc[np.diff(side.group, prepend=0) != 0], minlength=len(texts))
                pairs = found.linked_ids()
                links = np.bincount(pairs.doc, pairs.times, len(texts)).astype(np.int64)
                digests = [sha256(g.encode()).hexdigest() if g else "" for g in found.group_texts()]
                ends = pa.array(np.searchsorted(pairs.doc.values, np.arange(len(texts) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(pairs[c].values.astype(np.int64))) for c in ("pair", "times")]
                counts = [pa.array(np.asarray(c, np.int64)) for c in (np.full(len(texts), block), a, b, groups, links)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, batch.schema.field("doc_id").type), *counts, pa.array(digests, pa.string()), *lists], names)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` of ids is linked (``n``), and whether its first id has no more frequent one (``is_best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return counts.withColumn("is_best", F.col("n") == F.max("n").over(Window.partitionBy(F.shiftright("pair", 16))))


def _stored_by_block(aligned: DataFrame) -> DataFrame:
    """Write the texts into one bucket of files for each shuffle partition, by their block, and read them back.

    A block lies in one task already, so nothing is shuffled, and what is joined by
    block later comes to the stored texts instead of moving them.
    """
    spark = aligned.sparkSession
    name, buckets = f"aligned_texts_{uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    # With a file open for each block of a task, Spark need not sort the task's texts by bucket in memory.
    open_files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, 100)
    try:
        aligned.write.bucketBy(buckets, "block").option("path", new_run_dir(spark, "aligned-texts")).saveAsTable(name, format="parquet")
    finally:
        spark.conf.set(OPEN_FILES, open_files)
    texts = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its entry in the catalog; the files stay
    return texts


def link_support(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How well the corpus supports the token links of each document.

    Adds up, over the links of a document, in how many documents the same two ids
    are linked (``count_sum``), and counts the links whose first id is linked with
    no other id in more documents (``n_best``). Texts that are null, empty or changed by
    a tokenizer have zeros and no digest. Each row counts as a document, also if
    it repeats another; columns other than ``doc_id`` and ``text`` are left out.
    """
    aligned = _stored_by_block(aligned_texts(docs, tokenizer_dir))
    asked = aligned.select(F.col("block").alias("asked_by"), F.explode("pairs").alias("pair")).distinct()
    known = asked.join(pair_counts(aligned), "pair")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("pair")
        pairs, n, is_best = (right.column(c).to_numpy() for c in ("pair", "n", "is_best"))
        lists = left.column("pairs").combine_chunks()
        at = np.searchsorted(pairs, lists.flatten().to_numpy())
        times = left.column("times").combine_chunks().flatten().to_numpy()
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        for name, values in (("n_best", times * is_best[at] if len(at) else times), ("count_sum", times * n[at] if len(at) else times)):
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            left = left.append_column(name, pa.array(np.diff(sums[ends])))
        return left.drop_columns(["block", "pairs", "times"])

    columns = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    kinds = dict(aligned.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ["doc_id", *columns]) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(known.groupBy("asked_by")).applyInArrow(run, schema)


def token_links_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token alignment of every document: counts, support by the corpus, and a digest of the groups."""
    return link_support(documents(spark, sf_dir)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
