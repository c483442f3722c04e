"""Integrity rules evaluated as distributed queries.

Parquet tables enforce neither CHECK, UNIQUE nor foreign keys, so each rule
is a query returning the rows that break it: value-list and row rules are
filters in one scan, uniqueness is a grouped count, and references are
anti-joins against the parent's distinct keys. A NULL passes a column or row
rule and a NULL reference passes a foreign key, as in SQL.

The rule sets below describe the bank and staffing schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import ALL_TABLES, SCHEMAS, read_table

# Allowed values of the bank schema's value-list columns: (rule, table, column, values).
VALUE_RULES = (
    ("customers_status", "bank_customers", "status", ("active", "blocked", "frozen")),
    ("accounts_currency", "bank_accounts", "currency", ("KZT", "USD", "EUR", "RUB")),
    ("txns_type", "ledger_txns", "type", ("transfer", "deposit", "withdrawal")),
    ("txns_status", "ledger_txns", "status", ("pending", "completed", "failed", "reversed")),
)


@dataclass(frozen=True)
class RowRule:
    """A named rule relating columns of one row; ``broken`` is TRUE on a violation."""

    name: str
    table: str
    broken: Column


def row_rules() -> tuple[RowRule, ...]:
    """Rules that relate several columns of one row (a NULL operand passes)."""
    return (
        RowRule("accounts_closed_after_opened", "bank_accounts", F.col("closed_at") < F.col("opened_at")),
        RowRule("rates_window_order", "fx_rates", F.col("valid_to") <= F.col("valid_from")),
        RowRule("projects_end_after_start", "projects", F.col("end_date") < F.col("start_date")),
    )


# Columns the schema requires to be present: (table, column).
REQUIRED_COLUMNS = (
    ("bank_customers", "iin"), ("bank_customers", "full_name"),
    ("bank_accounts", "account_number"),
    ("staff", "first_name"), ("staff", "last_name"), ("staff", "email"),
    ("projects", "project_name"), ("projects", "budget"),
)

# Declared unique keys: (table, columns).
UNIQUE_KEYS = (
    ("bank_customers", ("iin",)),
    ("bank_accounts", ("account_number",)),
    ("staff", ("email",)),
    ("assignments", ("employee_id", "project_id")),
)

# References: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("bank_accounts", "customer_id", "bank_customers", "customer_id"),
    ("ledger_txns", "from_account_id", "bank_accounts", "account_id"),
    ("ledger_txns", "to_account_id", "bank_accounts", "account_id"),
    ("staff", "dept_id", "departments", "dept_id"),
    ("projects", "dept_id", "departments", "dept_id"),
    ("staff", "manager_id", "staff", "emp_id"),
    ("assignments", "employee_id", "staff", "emp_id"),
    ("assignments", "project_id", "projects", "project_id"),
)

# Declared text lengths in characters: (table, column, limit).
TEXT_LIMITS = (
    ("bank_customers", "full_name", 100), ("bank_customers", "phone", 20),
    ("bank_customers", "email", 100), ("bank_customers", "iin", 12),
    ("bank_customers", "status", 20),
    ("bank_accounts", "account_number", 20), ("bank_accounts", "currency", 3),
    ("ledger_txns", "currency", 3), ("ledger_txns", "type", 20), ("ledger_txns", "status", 20),
    ("staff", "first_name", 50), ("staff", "last_name", 50), ("staff", "email", 100),
)


def key_column(table: str) -> str:
    """A table's key: its first column."""
    return SCHEMAS[table].fields[0].name


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class Tables:
    """Lazily read tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str, frames: dict[str, DataFrame] | None = None):
        self.spark, self.root, self._frames = spark, root, dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def value_violations(tables: Tables) -> DataFrame:
    """Rows whose value falls outside its column's allowed list (NULL passes)."""
    frames = []
    for rule, table, column, allowed in VALUE_RULES:
        t = tables[table]
        frames.append(
            t.where(~F.col(column).isin(*allowed)).select(
                F.lit(table).alias("table_name"),
                F.col(key_column(table)).alias("row_id"),
                F.lit(rule).alias("rule_name"),
                F.col(column).cast("string").alias("bad_value"),
            )
        )
    return _union_all(frames).distinct()


def row_violations(tables: Tables) -> DataFrame:
    """Rows breaking one or more row rules, with the sorted names of the rules broken."""
    by_table: dict[str, list[RowRule]] = {}
    for r in row_rules():
        by_table.setdefault(r.table, []).append(r)
    frames = []
    for table, rules in by_table.items():
        broken = F.array_sort(F.filter(
            F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
        ))
        frames.append(
            tables[table].distinct().select(
                F.lit(table).alias("table_name"), F.col(key_column(table)).alias("row_id"), broken.alias("rules")
            ).where(F.size("rules") > 0)
        )
    return _union_all(frames)


def null_counts(tables: Tables) -> DataFrame:
    """Per required column, the number of rows where it is NULL (one scan per table)."""
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_COLUMNS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows")) for c in columns
        ])).alias("s")
        frames.append(counts.select(stacked).select(
            F.lit(table).alias("table_name"), "s.column_name", "s.null_rows"
        ))
    return _union_all(frames)


def unique_violations(tables: Tables) -> DataFrame:
    """Key values of declared unique keys held by two or more rows; NULL keys are exempt."""
    frames = []
    for table, columns in UNIQUE_KEYS:
        t = tables[table]
        keyed = t
        for c in columns:
            keyed = keyed.where(F.col(c).isNotNull())
        g = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        frames.append(g.select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(columns)).alias("key_columns"),
            F.array(*[F.col(c).cast("string") for c in columns]).alias("key_value"),
            F.col("row_count").cast("long").alias("row_count"),
        ))
    return _union_all(frames)


def primary_key_problems(tables: Tables, names: tuple[str, ...] = ALL_TABLES) -> DataFrame:
    """Per table, NULL keys (one row with their count) and repeated key values."""
    frames = []
    for table in names:
        k = key_column(table)
        g = tables[table].groupBy(F.col(k).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(
            g.where(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(table).alias("table_name"),
                F.col("key_value").cast("long").alias("key_value"),
                F.when(F.col("key_value").isNull(), "null").otherwise("duplicate").alias("problem"),
                F.col("row_count").cast("long").alias("row_count"),
            )
        )
    return _union_all(frames)


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Distinct child rows whose non-NULL reference names no parent row."""
    frames = []
    for child, column, parent, pkey in FOREIGN_KEYS:
        c = tables[child]
        parents = tables[parent].select(F.col(pkey).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = c.where(F.col(column).isNotNull()).join(parents, F.col(column) == F.col("_pk"), "left_anti")
        frames.append(orphans.select(
            F.lit(f"{child}.{column}").alias("fk_name"),
            F.col(key_column(child)).alias("child_id"),
            F.col(column).cast("long").alias("missing_key"),
        ).distinct())
    return _union_all(frames)


def length_violations(tables: Tables) -> DataFrame:
    """Text values longer than their declared length, counted in characters."""
    frames = []
    for table, column, limit in TEXT_LIMITS:
        t = tables[table]
        frames.append(t.where(F.length(column) > limit).select(
            F.lit(table).alias("table_name"),
            F.col(key_column(table)).alias("row_id"),
            F.lit(column).alias("column_name"),
            F.length(column).cast("int").alias("length"),
        ))
    return _union_all(frames).distinct()


def proposed_rule_counts(tables: Tables) -> DataFrame:
    """Per proposed constraint, the distinct stored rows that break it and
    whether the constraint could be added (no violating row)."""
    frames = []
    for rule, table, column, allowed in VALUE_RULES:
        n = tables[table].distinct().where(~F.col(column).isin(*allowed))
        frames.append(n.agg(F.count(F.lit(1)).alias("violating_rows")).select(F.lit(rule).alias("rule_name"), "*"))
    for r in row_rules():
        n = tables[r.table].distinct().where(r.broken)
        frames.append(n.agg(F.count(F.lit(1)).alias("violating_rows")).select(F.lit(r.name).alias("rule_name"), "*"))
    for table, columns in UNIQUE_KEYS:
        t = tables[table].distinct()
        keyed = t
        for c in columns:
            keyed = keyed.where(F.col(c).isNotNull())
        dups = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        name = f"unique_{table}.{','.join(columns)}"
        frames.append(dups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violating_rows"))
                      .select(F.lit(name).alias("rule_name"), "*"))
    for child, column, parent, pkey in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pkey).alias("_pk")).where(F.col("_pk").isNotNull())
        orphans = tables[child].distinct().where(F.col(column).isNotNull()).join(
            parents, F.col(column) == F.col("_pk"), "left_anti")
        frames.append(orphans.agg(F.count(F.lit(1)).alias("violating_rows"))
                      .select(F.lit(f"fk_{child}.{column}").alias("rule_name"), "*"))
    out = _union_all(frames)
    return out.select(
        "rule_name",
        F.col("violating_rows").cast("long").alias("violating_rows"),
        (F.col("violating_rows") == 0).alias("accepted"),
    )


# ---- jobs ----------------------------------------------------------------------------------

def check_column_job(spark: SparkSession, root: str) -> DataFrame:
    return value_violations(Tables(spark, root))


def check_row_job(spark: SparkSession, root: str) -> DataFrame:
    return row_violations(Tables(spark, root))


def check_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return null_counts(Tables(spark, root))


def check_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_violations(Tables(spark, root))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_problems(Tables(spark, root))


def check_foreign_key_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(Tables(spark, root))


def check_type_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return length_violations(Tables(spark, root))


def validate_existing_job(spark: SparkSession, root: str) -> DataFrame:
    return proposed_rule_counts(Tables(spark, root))


# ---- DuckDB statements of the same results ---------------------------------------------------

CHECK_COLUMN_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_customers' AS table_name, customer_id AS row_id, 'customers_status' AS rule_name, status AS bad_value
  FROM bank_customers WHERE status NOT IN ('active', 'blocked', 'frozen')
  UNION ALL
  SELECT 'bank_accounts', account_id, 'accounts_currency', currency
  FROM bank_accounts WHERE currency NOT IN ('KZT', 'USD', 'EUR', 'RUB')
  UNION ALL
  SELECT 'ledger_txns', transaction_id, 'txns_type', type
  FROM ledger_txns WHERE type NOT IN ('transfer', 'deposit', 'withdrawal')
  UNION ALL
  SELECT 'ledger_txns', transaction_id, 'txns_status', status
  FROM ledger_txns WHERE status NOT IN ('pending', 'completed', 'failed', 'reversed'))
"""

CHECK_ROW_SQL = """
SELECT 'bank_accounts' AS table_name, account_id AS row_id, ['accounts_closed_after_opened'] AS rules
FROM (SELECT DISTINCT * FROM bank_accounts) WHERE closed_at < opened_at
UNION ALL
SELECT 'fx_rates', rate_id, ['rates_window_order'] FROM (SELECT DISTINCT * FROM fx_rates) WHERE valid_to <= valid_from
UNION ALL
SELECT 'projects', project_id, ['projects_end_after_start'] FROM (SELECT DISTINCT * FROM projects)
WHERE end_date < start_date
"""

CHECK_NOT_NULL_SQL = """
SELECT 'bank_customers' AS table_name, 'iin' AS column_name, CAST(COUNT(*) - COUNT(iin) AS BIGINT) AS null_rows FROM bank_customers
UNION ALL SELECT 'bank_customers', 'full_name', COUNT(*) - COUNT(full_name) FROM bank_customers
UNION ALL SELECT 'bank_accounts', 'account_number', COUNT(*) - COUNT(account_number) FROM bank_accounts
UNION ALL SELECT 'staff', 'first_name', COUNT(*) - COUNT(first_name) FROM staff
UNION ALL SELECT 'staff', 'last_name', COUNT(*) - COUNT(last_name) FROM staff
UNION ALL SELECT 'staff', 'email', COUNT(*) - COUNT(email) FROM staff
UNION ALL SELECT 'projects', 'project_name', COUNT(*) - COUNT(project_name) FROM projects
UNION ALL SELECT 'projects', 'budget', COUNT(*) - COUNT(budget) FROM projects
"""

CHECK_UNIQUE_SQL = """
SELECT 'bank_customers' AS table_name, 'iin' AS key_columns, [iin] AS key_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM bank_customers WHERE iin IS NOT NULL GROUP BY iin HAVING COUNT(*) > 1
UNION ALL
SELECT 'bank_accounts', 'account_number', [account_number], COUNT(*)
FROM bank_accounts WHERE account_number IS NOT NULL GROUP BY account_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'staff', 'email', [email], COUNT(*) FROM staff WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'assignments', 'employee_id,project_id', [CAST(employee_id AS VARCHAR), CAST(project_id AS VARCHAR)], COUNT(*)
FROM assignments WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY employee_id, project_id HAVING COUNT(*) > 1
"""

_PK_TABLES = ", ".join(f"('{t}')" for t in ALL_TABLES)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(k AS BIGINT) AS key_value,
       CASE WHEN k IS NULL THEN 'null' ELSE 'duplicate' END AS problem, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT {key_column(t)} AS k FROM {t}) GROUP BY k HAVING k IS NULL OR COUNT(*) > 1"""
    for t in ALL_TABLES
)

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"""SELECT DISTINCT '{c}.{col}' AS fk_name, {key_column(c)} AS child_id, CAST({col} AS BIGINT) AS missing_key
FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"""
    for c, col, p, pk in FOREIGN_KEYS
)

CHECK_TYPE_BOUNDS_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {key_column(t)} AS row_id, '{c}' AS column_name,
       CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {n}"""
    for t, c, n in TEXT_LIMITS
) + ")"


def _validate_sql() -> str:
    parts = []
    for rule, t, c, allowed in VALUE_RULES:
        vals = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{rule}' AS rule_name, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {t}) "
                     f"WHERE {c} NOT IN ({vals})")
    parts += [
        "SELECT 'accounts_closed_after_opened', COUNT(*) FROM (SELECT DISTINCT * FROM bank_accounts) "
        "WHERE closed_at < opened_at",
        "SELECT 'rates_window_order', COUNT(*) FROM (SELECT DISTINCT * FROM fx_rates) WHERE valid_to <= valid_from",
        "SELECT 'projects_end_after_start', COUNT(*) FROM (SELECT DISTINCT * FROM projects) WHERE end_date < start_date",
    ]
    for t, cols in UNIQUE_KEYS:
        key = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"SELECT 'unique_{t}.{','.join(cols)}', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n "
                     f"FROM (SELECT DISTINCT * FROM {t}) WHERE {nn} GROUP BY {key} HAVING COUNT(*) > 1)")
    for c, col, p, pk in FOREIGN_KEYS:
        parts.append(f"SELECT 'fk_{c}.{col}', COUNT(*) FROM (SELECT DISTINCT * FROM {c}) WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT rule_name, CAST(n AS BIGINT) AS violating_rows, n = 0 AS accepted FROM ({body})")


VALIDATE_EXISTING_SQL = _validate_sql()
