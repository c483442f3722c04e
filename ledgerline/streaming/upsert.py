"""A keyed table that micro-batches upsert into, readable at any time.

Plain Parquet has no MERGE, so each micro-batch appends only the rows it
changed, in a folder named after its id. Readers take the newest row of each
key. Every few batches the table is written out whole, so a read never has
more than those few folders to merge. Spark marks a finished write with
``_SUCCESS``, and only finished folders are read. A micro-batch replayed
after a restart has the same id and finds its folder finished or writes it
again, so nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import list_children, path_exists


class VersionedTable:
    """One keyed table under ``path``: whole versions ``v…`` and the changes ``c…`` made since."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], whole_every: int = 16):
        self.spark, self.path, self.keys, self.whole_every = spark, path.rstrip("/"), list(keys), whole_every

    def _folder(self, kind: str, version: int) -> str:
        return f"{self.path}/{kind}{version:012d}"

    def _finished(self, kind: str) -> list[int]:
        names = [n for n in list_children(self.spark, self.path) if n[0] == kind and n[1:].isdigit()]
        return sorted(int(n[1:]) for n in names if path_exists(self.spark, f"{self.path}/{n}/_SUCCESS"))

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        """Write a folder unless an earlier attempt finished it."""
        if not path_exists(self.spark, f"{self._folder(kind, version)}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(self._folder(kind, version))

    def initialise(self, rows: DataFrame) -> None:
        """Write version 0 once; later calls leave it alone."""
        self._write(rows, "v", 0)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's rows, which replace those of the same keys."""
        version = batch_id + 1
        self._write(batch, "c", version)
        if version % self.whole_every == 0:
            self._write(self.read(), "v", version)

    def read(self) -> DataFrame:
        """The newest row of every key."""
        whole = self._finished("v")
        if not whole:
            raise RuntimeError(f"no finished version under {self.path}")
        rows = self.spark.read.parquet(self._folder("v", whole[-1]))
        changes = [v for v in self._finished("c") if v > whole[-1]]
        if not changes:
            return rows
        stored = self.spark.read.schema(rows.schema).parquet(*[self._folder("c", v) for v in changes])
        # Folder names of equal length, so the later batch has the greater name.
        batch = F.element_at(F.split("_metadata.file_path", "/"), -2)
        columns = F.struct(*rows.columns).alias("row")
        both = rows.select(columns, F.lit("").alias("batch")).union(stored.select(columns, batch.alias("batch")))
        newest = both.groupBy(*[F.col(f"row.{k}").alias(k) for k in self.keys]).agg(F.max_by("row", "batch").alias("row"))
        return newest.select("row.*")
