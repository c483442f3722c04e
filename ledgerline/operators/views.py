"""Writable single-table views: a named row and column subset of a base table.

Reads through a view are a filter and a projection that Catalyst pushes into
the scan. Changes through a view are changes to the base table restricted
by the view's condition; with a check option, inserted rows the view would
not show are rejected (a NULL condition counts as not shown).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.schema import TableSpec, assign, insert_rows, update_where


@dataclass(frozen=True)
class RestrictedView:
    """``CREATE VIEW name AS SELECT columns FROM base WHERE condition``; without a condition it shows all rows."""

    name: str
    condition: Column | None = None
    columns: Sequence[str] | None = None
    check_option: bool = False

    def _shows(self) -> Column:
        return F.lit(True) if self.condition is None else F.coalesce(self.condition, F.lit(False))

    def rows(self, base: DataFrame) -> DataFrame:
        """What the view shows."""
        shown = base.where(self._shows())
        return shown.select(*self.columns) if self.columns else shown

    def register(self, base: DataFrame) -> DataFrame:
        """Name the view in the session catalog (replacing an older definition)."""
        df = self.rows(base)
        df.createOrReplaceTempView(self.name)
        return df

    def insert(self, base: DataFrame, rows: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        """Insert through the view: (next base table, rejected rows). Without a
        check option nothing is rejected, even rows the view will not show."""
        if self.check_option:
            accepted, rejected = rows.where(self._shows()), rows.where(~self._shows())
        else:
            accepted, rejected = rows, rows.limit(0)
        return insert_rows(base, accepted, spec), rejected

    def update(self, base: DataFrame, spec: TableSpec, assignments: Mapping[str, Column],
               predicate: Column | None = None) -> tuple[DataFrame, DataFrame]:
        """Update base rows visible through the view (and matching ``predicate``)."""
        cond = self._shows() if predicate is None else (self._shows() & predicate)
        return update_where(base, spec, assignments, cond)

    def merge(self, base: DataFrame, sheet: DataFrame, spec: TableSpec, key: str) -> DataFrame:
        """The next base table after an edited copy of the view's rows went back through it.

        A sheet row whose ``key`` the view shows updates the view's columns and
        leaves the hidden ones as stored. A key that the base lacks is inserted,
        with defaults in the hidden columns. All other base rows stay, also those
        with a key of the sheet that the view does not show. ``change`` says
        updated, inserted or kept. Keys may not repeat in the sheet; a row without a key
        is inserted.
        """
        shown = [c for c in self.columns or base.columns if c in sheet.columns]
        old = base.select(F.col(key).alias("_key"), F.struct(*base.columns).alias("old"), self._shows().alias("_shown"))
        new = sheet.select(F.col(key).alias("_key"), F.struct(*shown).alias("new"))
        change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNotNull() & F.col("_shown"), "updated").otherwise("kept")
        merged = old.join(new, "_key", "full").select("old", "new", change.alias("change"))
        stored = lambda c: F.when(F.col("change") == "inserted", F.lit(c.default)).otherwise(F.col(f"old.{c.name}"))
        return merged.select(*[
            assign(F.when(F.col("change") != "kept", F.col(f"new.{c.name}")).otherwise(F.col(f"old.{c.name}")) if c.name in shown else stored(c), c.dtype).alias(c.name)
            for c in spec.columns], "change")
