"""Shared pieces of the corpus operators: table access, stored tables, native text expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerline.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Later steps start from the stored rows, so a lost executor repeats little,
    and the optimiser knows the table's real size when it picks a join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(text, F.lit(""))


def single_spaced(text: Column) -> Column:
    """Replace every run of white space (space, tab to carriage return) by one space.

    Runs are rare in most corpora, so the regular expression only runs on texts that have one.
    """
    for white in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(white), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}+", " ")).otherwise(text)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def unit_hash(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def append_columns(df: DataFrame, fields: list[StructField], make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add columns that ``make`` works out in Python from 256 rows at a time; columns of their names are replaced."""
    df = df.drop(*[f.name for f in fields])
    names = [*df.columns, *(f.name for f in fields)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                yield pa.RecordBatch.from_arrays([*rows.columns, *make(rows)], names)

    return df.mapInArrow(run, StructType([*df.schema.fields, *fields]))
