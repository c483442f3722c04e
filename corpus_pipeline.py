"""Clean a corpus for training in five stages.

``STAGES`` lists each stage's name and function. A function takes the session,
the rows that the stage before it kept and the folder of the input tables, and
returns the rows that go on. Each result is written to the shared folder and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.bpe_transducer import token_digests
from ledgerline.llm.common import documents, stored
from ledgerline.llm.content_sort import drop_copies
from ledgerline.llm.mixing import mix
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.quality_rules import drop_poor


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return drop_poor(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word runs."""
    return drop_near_copies(docs, min_percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to reach the target weights."""
    return mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, with their number and digests of the ids and the decoded text."""
    return token_digests(docs, with_tokens=True).drop("text")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
