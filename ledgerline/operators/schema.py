"""Table descriptions and the generic table changes built on them.

A :class:`TableSpec` lists a table's columns with their types, defaults,
length limits and whether a column takes generated keys. The functions
below express the schema changes and row changes of SQL as DataFrame
transformations that return the next table state (and, where SQL would say
``RETURNING``, the affected rows). Writing a state is the caller's choice;
nothing here overwrites the data it reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import sequence_numbers
from ledgerline.session import cut_lineage

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass(frozen=True)
class ColumnSpec:
    """One column: type, default for later inserts, text length limit, generated key."""

    name: str
    dtype: T.DataType
    default: Any = None
    max_length: int | None = None
    serial: bool = False
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """The declared shape of a table."""

    name: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_column(self, col: ColumnSpec) -> TableSpec:
        return replace(self, columns=(*self.columns, col))

    def without_column(self, name: str) -> TableSpec:
        return replace(self, columns=tuple(c for c in self.columns if c.name != name))

    def with_default(self, name: str, default: Any) -> TableSpec:
        """``ALTER COLUMN … SET DEFAULT``: only later inserts see the new default."""
        return replace(self, columns=tuple(replace(c, default=default) if c.name == name else c
                                           for c in self.columns))

    def with_type(self, name: str, dtype: T.DataType, max_length: int | None = None) -> TableSpec:
        return replace(self, columns=tuple(replace(c, dtype=dtype, max_length=max_length) if c.name == name else c
                                           for c in self.columns))


def assign(value: Column, dtype: T.DataType) -> Column:
    """Convert a value for storage in a column of ``dtype``.

    Storing a fractional number in an integer column rounds half away from
    zero (2.5 becomes 3) rather than truncating as a plain cast would.
    """
    if isinstance(dtype, _INTEGRAL):
        return F.round(value, 0).cast(dtype)
    return value.cast(dtype)


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose values do not fit their declared columns: text longer than
    the limit, or a non-NULL value the type cannot hold. One row per
    offending (row, column) with the column name."""
    frames = []
    for c in spec.columns:
        if c.name not in df.columns:
            continue
        bad = F.col(c.name).isNotNull() & F.col(c.name).try_cast(c.dtype).isNull()
        if c.max_length is not None:
            bad = bad | (F.length(F.col(c.name).cast("string")) > c.max_length)
        if c.required:
            bad = bad | F.col(c.name).isNull()
        frames.append(df.where(bad).withColumn("column_name", F.lit(c.name)))
    if not frames:
        return df.limit(0).withColumn("column_name", F.lit(None).cast("string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` cast to the declared schema, columns in declared order."""
    return df.select([assign(F.col(c.name), c.dtype).alias(c.name) for c in spec.columns])


def typed_write(df: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """``CREATE TABLE`` and fill: reject rows that do not fit, then store under
    the declared schema and return the stored table."""
    if type_violations(df, spec).limit(1).count():
        raise ValueError(f"rows do not fit the declared columns of {spec.name}")
    conform(df, spec).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(spec.schema).parquet(path)


def frozen_copy(df: DataFrame) -> DataFrame:
    """``CREATE TABLE … AS``: a copy that later changes to its sources do not reach."""
    return cut_lineage(df)


def add_column(df: DataFrame, name: str, dtype: T.DataType, default: Any = None) -> DataFrame:
    """``ADD COLUMN``: existing rows get the default, or NULL without one."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """``DROP COLUMN``."""
    return df.drop(name)


def change_column_type(df: DataFrame, name: str, dtype: T.DataType,
                       max_length: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``ALTER COLUMN … TYPE``: the converted table and the rows that would not
    fit (a change with any such row must be refused)."""
    spec = TableSpec("t", (ColumnSpec(name, dtype, max_length=max_length),))
    return df.withColumn(name, assign(F.col(name), dtype)), type_violations(df, spec)


def insert_rows(target: DataFrame, rows: DataFrame, spec: TableSpec, by_position: bool = False) -> DataFrame:
    """``INSERT INTO t [(cols)] VALUES …``: append ``rows`` to ``target``.

    By name, columns missing from ``rows`` take their default (an explicit
    NULL stays NULL); by position, ``rows`` supplies the leading columns.
    Values are converted to the column types.
    """
    if by_position:
        names = [c.name for c in spec.columns][: len(rows.columns)]
        rows = rows.toDF(*names)
    filled = rows
    for c in spec.columns:
        if c.name not in filled.columns:
            filled = filled.withColumn(c.name, F.lit(c.default))
    return target.unionByName(conform(filled, spec))


def insert_serial(target: DataFrame, rows: DataFrame, spec: TableSpec, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Append rows whose ``key`` is generated: consecutive numbers above the
    current maximum, in ascending ``order`` (a unique numeric column of
    ``rows``). Returns the new table and the inserted rows with their keys."""
    top = target.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = sequence_numbers(rows.drop(key), order, key, start=int(top) + 1)
    declared = {c.name for c in spec.columns}
    if order not in declared:
        numbered = numbered.drop(order)
    inserted = insert_rows(target.limit(0), numbered, spec)
    return target.unionByName(inserted), inserted


def absent_rows(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add ``is_new``: whether a row's key is neither in ``target`` nor in a row before it.

    Rows come in ascending ``order``, a unique column. A key with a NULL equals
    no other, so such a row is always new.
    """
    keys = list(keys)
    known = target.select(*keys).distinct().withColumn("_known", F.lit(True))
    first = rows.groupBy(*keys).agg(F.min(order).alias("_first"))
    marked = rows.join(first, keys, "left").join(known, keys, "left")
    # A key with a NULL joins nothing and has no first row.
    is_new = F.col("_first").isNull() | (F.col("_known").isNull() & (F.col(order) == F.col("_first")))
    return marked.select(*rows.columns, is_new.alias("is_new"))


def insert_if_absent(target: DataFrame, rows: DataFrame, spec: TableSpec, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """``INSERT … WHERE NOT EXISTS``, row by row: append the rows that :func:`absent_rows` finds new.

    Without an ``order``, any one of the rows that share a key goes in.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id()) if order is None else rows
    new = absent_rows(target, numbered, keys, order or "_row").where("is_new")
    return insert_rows(target, new.select(*rows.columns), spec)


def update_where(df: DataFrame, spec: TableSpec, assignments: Mapping[str, Column],
                 predicate: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``UPDATE t SET a = e, … [WHERE p] RETURNING *``.

    Every new value is computed from the old row in one ``select``, so no
    assignment sees another's result. Returns the next table and the changed
    rows with their new values. NULL in the predicate leaves the row alone.
    """
    hit = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    flagged = df.withColumn("_hit", hit)
    cols = [F.when(F.col("_hit"), assign(assignments[c], spec.column(c).dtype)).otherwise(F.col(c)).alias(c)
            if c in assignments else F.col(c) for c in df.columns]
    nxt = flagged.select(*cols, "_hit")
    return nxt.drop("_hit"), nxt.where("_hit").drop("_hit")


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """``DELETE FROM t WHERE p RETURNING *``: (kept rows, removed rows).
    A row whose predicate is NULL stays."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.where(~hit), df.where(hit)


def replace_where(target: DataFrame, rows: DataFrame, spec: TableSpec, predicate: Column) -> DataFrame:
    """Delete the slice matching ``predicate``, then insert ``rows`` in its place."""
    kept, _ = delete_where(target, predicate)
    return insert_rows(kept, rows, spec)
