"""Named tables whose content is replaced as a whole, never in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import list_children, write_marker

PUBLISHED = "_PUBLISHED"


class VersionedTable:
    """A table at ``path``, stored as versions of which readers see the newest published one.

    A version is written beside the others and published by a marker of its own,
    so readers see the old rows and columns or the new ones, never a gap or a mix.
    Each version keeps its own schema. A write that stops half-way publishes nothing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def current_version(self) -> str | None:
        """The newest version with a marker; markers are only ever added."""
        return max(list_children(self.spark, f"{self.path}/{PUBLISHED}"), default=None)

    def read(self, version: str | None = None) -> DataFrame:
        """The last published version, or ``version``; raises before the first."""
        version = version or self.current_version()
        if version is None:
            raise RuntimeError(f"nothing has been published at {self.path} yet")
        return self.spark.read.parquet(f"{self.path}/{version}")

    def write(self, rows: DataFrame) -> str:
        """Store ``rows`` as the next version without publishing it, and return its name."""
        taken = [int(n[1:]) for n in list_children(self.spark, self.path) if n.startswith("v") and n[1:].isdigit()]
        name = f"v{max(taken, default=0) + 1:06d}"
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def publish(self, version: str) -> DataFrame:
        """Let readers see a stored version, and return it."""
        write_marker(self.spark, f"{self.path}/{PUBLISHED}/{version}")
        return self.read(version)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store and publish ``rows``, which may come from the version they replace."""
        return self.publish(self.write(rows))
