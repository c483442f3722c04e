"""Fill-in-the-middle training texts, cut from texts that are stored as seekable compressed frames.

A text is a row of independent zstandard frames. Each frame tells how many
characters and units the text has up to the frame's end, so a cut is found by
decompressing the one frame that holds it. Everything else reads or writes the
frames in order, one at a time: however long a text is, only a frame of it is
ever decompressed. A unit is a run of letters A to Z or any other character.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from ledgerline.llm.common import append_columns, documents, stored

FRAME_CHARS = 65_536
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAMES = ArrayType(StructType([StructField("chars", LongType()), StructField("units", LongType()), StructField("data", BinaryType())]))
_ARROW_FRAMES = pa.list_(pa.struct([("chars", pa.int64()), ("units", pa.int64()), ("data", pa.binary())]))
_UNIT = re.compile("[A-Za-z]+|[^A-Za-z]")
_MARK = re.compile("<[PSM]>")
_packer, _unpacker = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


class Frames:
    """A text in frames, each with the characters and units up to its end."""

    def __init__(self, frames: list[dict] | None):
        self.frames = frames or []
        self.chars = self.frames[-1]["chars"] if self.frames else 0
        self.units = self.frames[-1]["units"] if self.frames else 0

    @classmethod
    def of(cls, pieces: Iterable[str], frame_chars: int = FRAME_CHARS) -> Frames:
        """Store a stream of text."""
        made, held, in_word = cls(None), "", False

        def close(text: str) -> bool:
            goes_on = in_word and _is_letter(text[0])
            made.chars += len(text)
            made.units += len(_UNIT.findall(text)) - goes_on
            made.frames.append({"chars": made.chars, "units": made.units, "data": _packer.compress(text.encode())})
            return _is_letter(text[-1])

        for piece in pieces:
            for at in range(0, len(piece), frame_chars):
                held += piece[at : at + frame_chars]
                if len(held) >= frame_chars:
                    in_word = close(held[:frame_chars])
                    held = held[frame_chars:]
        if held:
            close(held)
        return made

    def read(self, start: int = 0, end: int | None = None) -> Iterator[str]:
        """The characters from ``start`` to ``end``, frame by frame."""
        end = self.chars if end is None else end
        at = bisect_right(self.frames, start, key=lambda f: f["chars"])
        while start < end:
            before = self.frames[at - 1]["chars"] if at else 0
            yield _text_of(self.frames[at])[start - before : end - before]
            start = self.frames[at]["chars"]
            at += 1

    def start_of(self, unit: int) -> int:
        """Number of characters before a unit; all of them for the unit after the last."""
        if unit == self.units:
            return self.chars
        at = bisect_right(self.frames, unit, key=lambda f: f["units"])
        chars, units = (self.frames[at - 1]["chars"], self.frames[at - 1]["units"]) if at else (0, 0)
        starts = [m.start() for m in _UNIT.finditer(_text_of(self.frames[at]))]
        goes_on = len(starts) - (self.frames[at]["units"] - units)  # 1 if the frame begins inside a run of letters
        return chars + starts[unit - units + goes_on]


def _is_letter(char: str) -> bool:
    return char.isascii() and char.isalpha()


def _text_of(frame: dict) -> str:
    return _unpacker.decompress(frame["data"]).decode()


def arranged(text: Frames, form: str, prefix_end: int, middle_end: int) -> Iterator[str]:
    """The text with its middle moved last: prefix and suffix first (``psm``), or suffix and prefix (``spm``)."""
    prefix, suffix = [(PREFIX, 0, prefix_end)], [(SUFFIX, middle_end, text.chars)]
    for mark, start, end in [*(suffix + prefix if form == "spm" else prefix + suffix), (MIDDLE, prefix_end, middle_end)]:
        yield mark
        yield from text.read(start, end)


def rebuilt(output: Frames, form: str) -> Iterator[str]:
    """The text that an output was made from, read from the output and its form alone."""
    if form == "plain":
        yield from output.read()
        return
    marks, tail, at = [], "", 0
    for part in output.read():
        marks += [(m.group(), at - len(tail) + m.start()) for m in _MARK.finditer(tail + part)]
        tail, at = (tail + part)[-2:], at + len(part)  # a mark has three characters, so none is found twice
    ends = [start for _, start in marks[1:]] + [output.chars]
    parts = {mark: (start + len(mark), end) for (mark, start), end in zip(marks, ends)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield from output.read(*parts[mark])


def store_frames(docs: DataFrame, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """Replace ``text`` by ``frames``, and say in ``has_marks`` whether it holds one of the marks; null counts as empty."""
    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([Frames.of([t.as_py() or ""], frame_chars).frames for t in rows.column("text")], _ARROW_FRAMES)]

    has_marks = F.coalesce(F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE)), F.lit(False))
    return append_columns(docs.withColumn("has_marks", has_marks), [StructField("frames", FRAMES)], make).drop("text")


def fill_in_middle(framed: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Cut stored texts at two places and move the middle to the end.

    Adds ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``,
    the new text in frames. Cuts and form depend on the seed and ``doc_id`` alone;
    rows that repeat an id are cut by the same numbers, and a null id counts as
    an empty one. A text stays ``plain``, without lengths, if it is empty or holds
    a mark, and for a share of ids.
    """
    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        made = []
        for doc_id, frames, has_marks in zip(*(rows.column(c) for c in ("doc_id", "frames", "has_marks"))):
            text = Frames(frames.as_py())
            digest = sha256(f"{seed}:{'' if doc_id.as_py() is None else doc_id}".encode()).hexdigest()
            first, second, third, fourth = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
            if not text.chars or has_marks.as_py() or third % 100 >= 100 - plain_percent:
                made.append((text.units, "plain", None, None, text.frames))
                continue
            form = "spm" if fourth % 100 < spm_percent else "psm"
            start, end = (text.start_of(u) for u in sorted((first % (text.units + 1), second % (text.units + 1))))
            made.append((text.units, form, start, end - start, Frames.of(arranged(text, form, start, end)).frames))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), _ARROW_FRAMES)
        return [pa.array([m[k] for m in made], kind) for k, kind in enumerate(kinds)]

    fields = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()), StructField("middle_chars", LongType())]
    return append_columns(framed, [*fields, StructField("output", FRAMES)], make)


def output_texts(made: DataFrame) -> DataFrame:
    """Replace ``output`` by its text, and add ``restored``, the text it was made from."""
    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        outputs = [(Frames(o.as_py()), f.as_py()) for o, f in zip(rows.column("output"), rows.column("form"))]
        return [pa.array(["".join(o.read()) for o, _ in outputs], pa.string()), pa.array(["".join(rebuilt(o, f)) for o, f in outputs], pa.string())]

    return append_columns(made, [StructField("output_text", StringType()), StructField("restored", StringType())], make).drop("output").withColumnRenamed("output_text", "output")


def output_digests(made: DataFrame) -> DataFrame:
    """Add SHA-256 digests of each output and of the text rebuilt from it, without holding either whole."""
    def digest(parts: Iterable[str]) -> str:
        total = sha256()
        for part in parts:
            total.update(part.encode())
        return total.hexdigest()

    def make(rows: pa.RecordBatch) -> list[pa.Array]:
        outputs = [(Frames(o.as_py()), f.as_py()) for o, f in zip(rows.column("output"), rows.column("form"))]
        return [pa.array([digest(o.read()) for o, _ in outputs], pa.string()), pa.array([digest(rebuilt(o, f)) for o, f in outputs], pa.string())]

    return append_columns(made, [StructField("output_sha256", StringType()), StructField("restored_sha256", StringType())], make)


def infill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut lengths and digests of the fill-in-the-middle form of every document."""
    framed = stored(store_frames(documents(spark, sf_dir).select("doc_id", "text")), "text-frames")
    return output_digests(fill_in_middle(framed)).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
