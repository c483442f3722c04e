"""Byte-level BPE with a finite-state transducer, and streaming decoding.

The transducer reads a piece of text byte by byte and gives out tokens as soon
as no continuation can change them. It rests on one property of BPE: a row of
tokens is the encoding of its text if and only if every two neighbours encode to
themselves. So after each byte it is enough to know the places where the last
token may have begun and the one token before each of them. Such a set is a state;
states and steps between them are built when a text first needs them. Each step
names the token that would be last if the text ended there; once only one place is
left, the tokens before it are certain, and these names lead back through them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from ledgerline.llm.common import append_columns, documents

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text falls into pieces that are encoded one by one: English clitics, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 300_000
MOST_REMEMBERED = 1_200_000
LONGEST_REMEMBERED = 64
TOKENS = StructField("tokens", ArrayType(IntegerType()))


class Transducer:
    """BPE over bytes for a table of token ranks; a lower rank merges first and is the token's id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self._children: dict[int, int] = {}  # of a node of the prefix tree, by 256 * node + byte
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._children.setdefault(256 * node + byte, len(self._token_at))
                if node == len(self._token_at):
                    self._token_at.append(None)
            self._token_at[node] = rank
        self._open = {key // 256 for key in self._children}
        self._edges: dict[int, tuple[list, list]] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple[tuple[int, int | None], ...]] = [((0, None),)]
        self._numbers = {self.states[0]: 0}
        self._certain = {0}  # states with one place only
        self.steps: dict[int, tuple[int, int]] = {}  # by 256 * state + byte
        self._stable: dict[tuple[int | None, int], bool] = {}

    def _edges_of(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """The parts that stand first and last in a token while it is merged, each with the rank that ends it."""
        if token not in self._edges:
            parts = [bytes([b]) for b in self.tokens[token]]
            first, last = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks)), i) for i in range(len(parts) - 1))
                if at == 0:
                    first.append((parts[0], rank))
                if at == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = (parts[0], len(self.ranks))
            self._edges[token] = ([*first, whole], [*last, whole])
        return self._edges[token]

    def _are_stable(self, left: int | None, right: int) -> bool:
        """Whether two tokens side by side encode to themselves.

        Merges happen in the order of their ranks, so it is enough to ask, for
        the parts that meet between the tokens at any time, whether they would
        merge before one of them merges inside its own token.
        """
        if left is None:
            return True
        lasts, firsts = self._edges_of(left)[1], self._edges_of(right)[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lasts[i], firsts[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if i == len(lasts) - 1 and j == len(firsts) - 1:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Build the step from a state with a byte: the next state, and the token that ends with this byte.

        A state holds, for each place where the last token may have begun, the
        node of the prefix tree reached since and the token before the place.
        """
        child, token_at, has_more, stable = self._children.get, self._token_at, self._open, self._stable
        after, whole = [], None
        for node, before in self.states[state]:
            node = child(256 * node + byte)
            if node is None:
                continue
            if whole is None and (token := token_at[node]) is not None:
                fits = stable.get((before, token))
                if fits is None:
                    fits = stable[before, token] = self._are_stable(before, token)
                if fits:
                    whole = token
            if node in has_more:
                after.append((node, before))
        after.append((0, whole))
        key = tuple(after)
        number = self._numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            if len(key) == 1:
                self._certain.add(number)
        step = self.steps[256 * state + byte] = (number, whole)
        return step

    def _trace(self, lasts: list[int]) -> list[int]:
        """The tokens of a stretch of bytes, from the token that ends with each byte."""
        found, at = [], len(lasts)
        while at:
            found.append(lasts[at - 1])
            at -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text."""
        if len(self.states) > MOST_STATES:
            self._forget()
        state, ids, lasts, known, certain = 0, [], [], self.steps.get, self._certain
        for byte in piece:
            state, last = known(256 * state + byte) or self._step(state, byte)
            lasts.append(last)
            if state in certain:
                ids += self._trace(lasts)
                lasts = []
        return ids + self._trace(lasts)


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids, each worked out once."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), "<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) > MOST_REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Tokenizer:
    """Encodes whole texts and decodes ids, all at once or as a stream."""

    def __init__(self, ranks_file: bytes):
        lines = (line.split() for line in ranks_file.splitlines() if line)
        self.transducer = Transducer({base64.b64decode(token): int(rank) for token, rank in lines})
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces = _Pieces(self.transducer)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of special tokens are ordinary text."""
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split(text))), "<u4")

    def decode(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of ids, chunk by chunk.

        A character whose bytes are split between tokens or chunks comes with the
        chunk that completes it; bytes that are no UTF-8 become U+FFFD.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.transducer.tokens.__getitem__
        for ids in chunks:
            yield machine.decode(b"".join(map(token, ids)))
        yield machine.decode(b"", final=True)


_ready: dict[str, Tokenizer] = {}


def _shared_tokenizer(spark: SparkSession, tokenizer_dir: str | None) -> Callable[[], Tokenizer]:
    """A function that gives each Python worker its tokenizer; the rank file (under 1 MB) travels with the job."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        content = f.read()
    name, sent = hashlib.sha256(content).hexdigest(), spark.sparkContext.broadcast(content)

    def get() -> Tokenizer:
        if name not in _ready:
            _ready[name] = Tokenizer(sent.value)
            # The tokenizer's tables hold no cycles; searching them for some after every few pieces takes a sixth of the time.
            gc.freeze()
            gc.set_threshold(200_000, 50)
        return _ready[name]

    return get


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.zeros(0, "<u4")]).astype(np.int32)))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``tokens``, the token ids of each text; none for a null or empty text."""
    tokenizer = _shared_tokenizer(docs.sparkSession, tokenizer_dir)

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        return [_id_lists([tokenizer().encode(t or "") for t in rows.column("text").to_pylist()])]

    return append_columns(docs, [TOKENS], make)


def decode_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``tokens``; empty for null."""
    tokenizer = _shared_tokenizer(docs.sparkSession, tokenizer_dir)

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(["".join(tokenizer().decode([ids or []])) for ids in rows.column("tokens").to_pylist()], pa.string())]

    return append_columns(docs, [StructField("decoded", StringType())], make)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None, with_tokens: bool = False) -> DataFrame:
    """Encode and decode every text, and add the number of tokens and SHA-256 digests of both results.

    One pass, in which the ids only leave the worker if ``with_tokens`` asks for
    them as ``tokens``. A null text is empty.
    """
    tokenizer = _shared_tokenizer(docs.sparkSession, tokenizer_dir)

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        counts, ids_sha, decoded_sha, tokens = [], [], [], []
        for text in rows.column("text"):
            ids = tokenizer().encode(text.as_py() or "")
            decoded = hashlib.sha256()
            for part in tokenizer().decode(ids[i : i + 65_536].tolist() for i in range(0, len(ids), 65_536)):
                decoded.update(part.encode())
            counts.append(len(ids))
            if with_tokens:
                tokens.append(ids)
            ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
            decoded_sha.append(decoded.hexdigest())
        made = [pa.array(counts, pa.int32()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())]
        return [*made, _id_lists(tokens)] if with_tokens else made

    fields = [StructField("n_tokens", IntegerType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType()), *[TOKENS] * with_tokens]
    return append_columns(docs, fields, make).withColumn("n_tokens", F.col("n_tokens").cast("long"))


def tokens_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return token_digests(docs).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
