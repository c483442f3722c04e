"""Typed loading of raw tables with rule checks and quarantine.

Each table is read under its declared schema, exact repeated rows collapse
to one, and every row is tagged with the names of the rules it breaks. The
tagged rows are written once, partitioned by a ``quarantined`` flag, so the
clean table and the quarantine come from a single pass; quarantined rows
keep a ``broken_rules`` column. References are checked against the parent
*as read*, before the parent's own quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.integrity import VALUE_RULES, key_column
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class TableRules:
    """The rules a table's rows must satisfy beyond its key."""

    table: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    values: Sequence[tuple[str, str, Sequence[str]]] = ()
    references: Sequence[tuple[str, str, str]] = field(default_factory=tuple)


def _values_for(table: str) -> tuple:
    return tuple((rule, col, allowed) for rule, t, col, allowed in VALUE_RULES if t == table)


BANK_RULES = (
    TableRules("bank_customers", not_null=("iin", "full_name"), unique=("iin",), values=_values_for("bank_customers")),
    TableRules("bank_accounts", not_null=("account_number",), unique=("account_number",),
               values=_values_for("bank_accounts"),
               references=(("customer_id", "bank_customers", "customer_id"),)),
    TableRules("fx_rates"),
    TableRules("ledger_txns", values=_values_for("ledger_txns"),
               references=(("from_account_id", "bank_accounts", "account_id"),
                           ("to_account_id", "bank_accounts", "account_id"))),
)

HR_RULES = (
    TableRules("departments"),
    TableRules("staff", references=(("dept_id", "departments", "dept_id"), ("manager_id", "staff", "emp_id"))),
    TableRules("projects", references=(("dept_id", "departments", "dept_id"),)),
    TableRules("assignments", references=(("employee_id", "staff", "emp_id"), ("project_id", "projects", "project_id"))),
)


def _with_match(df: DataFrame, column: str, values: DataFrame, match: str) -> DataFrame:
    """Add ``match``: the value of ``values`` that equals ``column``, or NULL.

    Rows without a value match nothing, so a second join key deals them out by their
    hash; by the first key alone they would all meet in one task.
    """
    apart = F.when(F.col(column).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0).cast("long"))
    # An aggregate, because a plain literal would be folded out of the join keys.
    once = values.groupBy(match).agg(F.min(F.lit(0).cast("long")).alias("_apart"))
    return df.join(once, (F.col(column) == F.col(match)) & (apart == F.col("_apart")), "left").drop("_apart")


def _repeated(df: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL ``column`` value is held by another distinct row."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v"))
           .agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("_v"))
    return _with_match(df, column, dup, "_v").withColumn(flag, F.col("_v").isNotNull()).drop("_v")


def tag_rows(rules: TableRules, raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``rules.table`` with ``broken_rules``: the names of the rules each breaks."""
    t = rules.table
    key = key_column(t)
    df = raw[t].distinct()
    checks: list[Column] = [F.when(F.col(key).isNull(), F.lit(f"{t}.{key}_not_null"))]
    df = _repeated(df, key, "_dup_key")
    checks.append(F.when(F.col("_dup_key"), F.lit(f"{t}.{key}_unique")))
    for i, col in enumerate(rules.unique):
        df = _repeated(df, col, f"_dup{i}")
        checks.append(F.when(F.col(f"_dup{i}"), F.lit(f"{t}.{col}_unique")))
    for col in rules.not_null:
        checks.append(F.when(F.col(col).isNull(), F.lit(f"{t}.{col}_not_null")))
    for rule, col, allowed in rules.values:
        checks.append(F.when(~F.col(col).isin(*allowed), F.lit(rule)))
    for i, (col, parent, pkey) in enumerate(rules.references):
        keys = raw[parent].where(F.col(pkey).isNotNull()).select(F.col(pkey).alias(f"_p{i}"))
        df = _with_match(df, col, keys, f"_p{i}")
        checks.append(F.when(F.col(col).isNotNull() & F.col(f"_p{i}").isNull(), F.lit(f"fk_{t}.{col}")))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(*SCHEMAS[t].fieldNames(), broken.alias("broken_rules"))


def load_tables(spark: SparkSession, root: str, out_dir: str, specs: Sequence[TableRules]) -> DataFrame:
    """Load, check and write every table of ``specs``; return per-table counts.

    Each table lands in ``<out_dir>/<table>/quarantined=false`` (clean) and
    ``quarantined=true`` (with ``broken_rules``); :func:`read_clean` reads the
    clean part under the declared schema.
    """
    names = {s.table for s in specs} | {p for s in specs for _, p, _ in s.references}
    raw = {n: read_table(spark, root, n) for n in names}
    counts = []
    for spec in specs:
        tagged = tag_rows(spec, raw).withColumn("quarantined", F.size("broken_rules") > 0)
        path = f"{out_dir}/{spec.table}"
        tagged.write.mode("overwrite").partitionBy("quarantined").parquet(path)
        stored = spark.read.parquet(path).select(
            F.lit(spec.table).alias("table_name"), F.lit(False).alias("raw"),
            F.col("quarantined").cast("boolean").alias("quarantined"))
        read = raw[spec.table].select(F.lit(spec.table).alias("table_name"), F.lit(True).alias("raw"),
                                      F.lit(None).cast("boolean").alias("quarantined"))
        counts += [read, stored]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("table_name").agg(
        F.count_if(F.col("raw")).alias("rows_read"),
        F.count_if(~F.col("raw")).alias("rows_distinct"),
        F.count_if(~F.col("raw") & ~F.col("quarantined")).alias("rows_clean"),
        F.count_if(~F.col("raw") & F.col("quarantined")).alias("rows_quarantined"))


def read_clean(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The clean rows of a loaded table, under its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{out_dir}/{table}/quarantined=false")


def bank_tables_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return load_tables(spark, root, out_dir or new_run_dir(spark, "bank_tables_load"), BANK_RULES)


def hr_tables_load_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return load_tables(spark, root, out_dir or new_run_dir(spark, "hr_tables_load"), HR_RULES)


def _load_sql(specs: Sequence[TableRules]) -> str:
    parts = []
    for s in specs:
        t, k = s.table, key_column(s.table)
        bad = [f"d.{k} IS NULL", f"d.{k} IN (SELECT {k} FROM d{t} GROUP BY {k} HAVING COUNT(*) > 1)"]
        bad += [f"d.{c} IS NULL" for c in s.not_null]
        bad += [f"d.{c} IN (SELECT {c} FROM d{t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
                for c in s.unique]
        bad += ["d.{} NOT IN ({})".format(c, ", ".join(f"'{v}'" for v in allowed)) for _, c, allowed in s.values]
        bad += [f"(d.{c} IS NOT NULL AND d.{c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL))"
                for c, p, pk in s.references]
        cond = " OR ".join(f"COALESCE({b}, FALSE)" for b in bad)
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, COUNT(*) AS rows_distinct, "
            f"COUNT(*) FILTER (WHERE NOT ({cond})) AS rows_clean, COUNT(*) FILTER (WHERE {cond}) AS rows_quarantined "
            f"FROM (SELECT DISTINCT * FROM {t}) d")
    ctes = ", ".join(f"d{s.table} AS (SELECT DISTINCT * FROM {s.table})" for s in specs)
    body = "\nUNION ALL\n".join(parts)
    return (f"WITH {ctes} SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, "
            f"CAST(rows_distinct AS BIGINT) AS rows_distinct, CAST(rows_clean AS BIGINT) AS rows_clean, "
            f"CAST(rows_quarantined AS BIGINT) AS rows_quarantined FROM ({body})")


BANK_TABLES_LOAD_SQL = _load_sql(BANK_RULES)
HR_TABLES_LOAD_SQL = _load_sql(HR_RULES)
