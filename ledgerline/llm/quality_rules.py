"""Quality filtering by weak supervision.

Each rule looks at one measure of a text and votes good, bad, or not at all. No
rule decides alone: expectation-maximisation over the votes of the whole corpus
estimates how often each rule votes which way on good and on bad texts, and a
text stays when its probability of being good is at least one half.

The votes of all rules make one of ``3 ** len(RULES)`` patterns. Spark counts the
patterns, so the estimate sees every document while the driver only holds one
count per pattern.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.common import documents
from ledgerline.llm.text_arrays import Block, blocks, owners, scramble, windows

REPEAT_WINDOW = 8
ABSTAIN, GOOD, BAD = 0, 1, 2


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` and bad from ``bad`` on, and abstains between the two."""

    measure: str
    good: float
    bad: float


RULES = (
    Rule("symbols_per_word", 0.02, 0.1),
    Rule("repeated_words", 0.1, 0.3),
    Rule("repeated_lines", 0.2, 0.5),
    Rule("same_word_again", 0.05, 0.2),
    Rule("capitals", 0.15, 0.4),
    Rule("double_marks", 0.02, 0.2),
    Rule("words_without_letters", 0.1, 0.35),
    Rule("odd_word_length", 3.0, 6.0),
)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL, _LETTER, _CAPITAL, _ASCII_LETTER, _MARK = (np.zeros(256, bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_ASCII_LETTER[ord("a") : ord("z") + 1] = True
_ASCII_LETTER |= _CAPITAL
_LETTER |= _ASCII_LETTER
_LETTER[0x80:] = True
_MARK[list(b"!?")] = True


def _repeats(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Which keys equal an earlier one, or any other one if ``first_too``."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    if first_too:
        found[order[:-1][same]] = True
    return found


def _within(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return scramble(hashes + owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def measure(block: Block) -> dict[str, np.ndarray]:
    """The counts and measures of every text of a block."""
    n, data = len(block), block.data
    starts, ends = block.words
    bounds = block.word_bounds
    owner = owners(bounds)
    words = np.diff(bounds)
    per_word = lambda x: x / np.maximum(words, 1)

    word_hashes = block.hashes(starts, ends)
    keys, first = windows(word_hashes, bounds, REPEAT_WINDOW)
    hit = first[_repeats(_within(owner[first], keys), True)]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + REPEAT_WINDOW, -1)
    repeat_words = np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=n)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate([block.starts[:-1][np.diff(block.starts) > 0], breaks + 1]))
    line_ends = np.append(line_starts[1:], len(data)) - np.isin(np.append(line_starts[1:], len(data) + 1) - 1, breaks)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(block.starts, line_starts, "right") - 1
    dup = _repeats(_within(line_owner, block.hashes(line_starts, line_ends)), False)
    lines, dup_lines = np.bincount(line_owner, minlength=n), np.bincount(line_owner[dup], minlength=n)

    chars = block.per_text(~block.white & ((data & 0xC0) != 0x80))
    symbols = block.per_text(_SYMBOL[data])
    letters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LETTER[data], out=letters[1:])
    bare = letters[ends] == letters[starts]
    again = np.zeros(len(starts), bool)
    again[1:] = (word_hashes[1:] == word_hashes[:-1]) & (owner[1:] == owner[:-1])
    marks = np.zeros(len(data), bool)
    marks[1:] = _MARK[data[1:]] & (data[1:] == data[:-1])
    mean = per_word(chars)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeat_words,
        "symbols_per_word": per_word(symbols),
        "repeated_words": per_word(repeat_words),
        "repeated_lines": dup_lines / np.maximum(lines, 1),
        "same_word_again": per_word(np.bincount(owner[again], minlength=n)),
        "capitals": block.per_text(_CAPITAL[data]) / np.maximum(block.per_text(_ASCII_LETTER[data]), 1),
        "double_marks": per_word(block.per_text(marks)),
        "words_without_letters": per_word(np.bincount(owner[bare], minlength=n)),
        "odd_word_length": np.where(words > 0, np.abs(mean - 5.5), 0),
    }


def votes_of(measures: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' votes as one number in base 3."""
    pattern = np.zeros(len(measures["n_words"]), np.int64)
    for k, rule in enumerate(RULES):
        x = measures[rule.measure]
        pattern += 3**k * np.where(x >= rule.bad, BAD, np.where(x <= rule.good, GOOD, ABSTAIN))
    return pattern


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed`` and ``votes`` to every row; input columns of these names are replaced.

    A null text has no words. Texts under 20 words, and texts with more than 30%
    of their words in repeated passages, fail without a vote.
    """
    added = [*COUNTS, "votes"]
    docs = docs.drop(*added, "base_failed")
    at, names = docs.columns.index("text"), [*docs.columns, *added]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                found = measure(block)
                found["votes"] = votes_of(found)
                rows = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(found[c].astype(np.int64)) for c in added)], [*rows.schema.names, *added])

    out = docs.mapInArrow(run, StructType([*docs.schema.fields, *(StructField(c, LongType()) for c in added)]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return out.withColumn("base_failed", failed)


def estimate(patterns: np.ndarray, counts: np.ndarray, most_wrong: float = 0.002, steps: int = 500) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation-maximisation over pattern counts.

    Every rule has its own chances of each vote on good and on bad texts. They
    start from, and are held near on small corpora by, the belief that a bad vote
    is very rare on good texts, while a bad text need not offend more than one or two rules.
    The rules' limits lie so far out that none is taken to vote bad on more than
    ``most_wrong`` of the good texts; without this, a common fault that only one
    rule sees could pass for a habit of good texts.
    """
    votes = np.stack([patterns // 3**k % 3 for k in range(len(RULES))], 1)
    belief = np.array([[0.1, 0.65, 0.25], [0.05, 0.945, 0.005]])  # bad texts, good texts: abstain, good, bad
    chances = np.repeat(belief[:, None, :], len(RULES), 1)
    share, rules, before = 0.7, np.arange(len(RULES)), None
    for _ in range(steps):
        bad, good = (np.log(chances[c][rules, votes]).sum(1) for c in (0, 1))
        posterior = 1 / (1 + np.exp(np.clip(bad - good + np.log((1 - share) / share), -500, 500)))
        if before is not None and np.abs(posterior - before).max(initial=0) < 1e-9:
            break
        before = posterior
        share = (counts @ posterior + 7) / (counts.sum() + 10)
        for c, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            for v in (ABSTAIN, GOOD, BAD):
                chances[c, :, v] = (weight @ (votes == v) + 20 * belief[c, v]) / (weight.sum() + 20)
        chances[1, :, BAD] = np.minimum(chances[1, :, BAD], most_wrong)
    return posterior


def judged(docs: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (probability of being good) and ``kept`` to every row.

    Works in two passes over the texts, so that no text is shuffled. An empty
    table gives an empty result.
    """
    seen = measured(docs.select("text")).filter("not base_failed").groupBy("votes").count().orderBy("votes").collect()
    patterns, counts = (np.array([r[k] for r in seen], np.int64) for k in ("votes", "count"))
    quality = estimate(patterns, counts.astype(float)) if seen else []
    known = docs.sparkSession.createDataFrame([(int(p), float(q)) for p, q in zip(patterns, quality)], "_votes long, quality double")
    rows = measured(docs.drop("quality", "kept"))
    # One row per vote pattern: 6561 at most.
    joined = rows.join(F.broadcast(known), F.col("votes") == F.col("_votes"), "left").drop("votes", "_votes")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("quality") >= 0.5, F.lit(False)))


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return judged(docs).select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def drop_poor(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    others = F.struct(F.lit(0), *[c for c in docs.columns if c != "text"])
    kept = judged(docs.select(others.alias("_row"), "text")).filter("kept")
    return kept.select(*["text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])
