"""Declared schemas of the bank and staffing tables, and typed readers.

Tables are stored as one Parquet dataset per table under a root folder,
``<root>/<name>.parquet``. Reading always applies the declared schema, so a
file whose types drift fails loudly instead of silently changing results.
Money stays decimal end to end; it never passes through a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(10, 6)
SALARY = T.DecimalType(10, 2)
BUDGET = T.DecimalType(12, 2)
HOURS = T.DecimalType(5, 1)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "bank_customers": _schema(
        ("customer_id", T.LongType()), ("iin", T.StringType()), ("full_name", T.StringType()),
        ("phone", T.StringType()), ("email", T.StringType()), ("status", T.StringType()),
        ("created_at", TS), ("daily_limit_kzt", MONEY),
    ),
    "bank_accounts": _schema(
        ("account_id", T.LongType()), ("customer_id", T.LongType()),
        ("account_number", T.StringType()), ("currency", T.StringType()), ("balance", MONEY),
        ("is_active", T.BooleanType()), ("opened_at", TS), ("closed_at", TS),
    ),
    "fx_rates": _schema(
        ("rate_id", T.LongType()), ("from_currency", T.StringType()),
        ("to_currency", T.StringType()), ("rate", RATE), ("valid_from", TS), ("valid_to", TS),
    ),
    "ledger_txns": _schema(
        ("transaction_id", T.LongType()), ("from_account_id", T.LongType()),
        ("to_account_id", T.LongType()), ("amount", MONEY), ("currency", T.StringType()),
        ("exchange_rate", RATE), ("amount_kzt", MONEY), ("type", T.StringType()),
        ("status", T.StringType()), ("created_at", TS), ("completed_at", TS),
        ("description", T.StringType()),
    ),
    "transfer_requests": _schema(
        ("request_seq", T.LongType()), ("from_account", T.StringType()),
        ("to_account", T.StringType()), ("amount", MONEY), ("currency", T.StringType()),
        ("description", T.StringType()), ("requested_at", TS),
    ),
    "payroll_batches": _schema(
        ("batch_id", T.LongType()), ("company_account", T.StringType()),
        ("items", T.StringType()), ("submitted_at", TS),
    ),
    "audit_log": _schema(
        ("log_id", T.LongType()), ("table_name", T.StringType()), ("record_id", T.LongType()),
        ("action", T.StringType()), ("old_values", T.StringType()),
        ("new_values", T.StringType()), ("changed_by", T.StringType()), ("changed_at", TS),
        ("ip_address", T.StringType()),
    ),
    "departments": _schema(
        ("dept_id", T.LongType()), ("dept_name", T.StringType()),
        ("location", T.StringType()), ("budget", BUDGET),
    ),
    "staff": _schema(
        ("emp_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("email", T.StringType()), ("dept_id", T.LongType()), ("manager_id", T.LongType()),
        ("salary", SALARY), ("hire_date", T.DateType()), ("status", T.StringType()),
    ),
    "projects": _schema(
        ("project_id", T.LongType()), ("project_name", T.StringType()), ("dept_id", T.LongType()),
        ("budget", BUDGET), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("status", T.StringType()),
    ),
    "assignments": _schema(
        ("assignment_id", T.LongType()), ("employee_id", T.LongType()),
        ("project_id", T.LongType()), ("hours_worked", HOURS),
        ("assignment_date", T.DateType()),
    ),
    "db_statements": _schema(
        ("stmt_id", T.LongType()), ("session_id", T.LongType()), ("issued_at", TS),
        ("username", T.StringType()), ("command", T.StringType()),
        ("object_name", T.StringType()), ("savepoint_name", T.StringType()),
        ("row_key", T.LongType()), ("amount", MONEY), ("privilege", T.StringType()),
        ("grantee", T.StringType()),
    ),
}

BANK_TABLES = ("bank_customers", "bank_accounts", "fx_rates", "ledger_txns")
HR_TABLES = ("departments", "staff", "projects", "assignments")
ALL_TABLES = (
    "bank_customers", "bank_accounts", "fx_rates", "ledger_txns", "transfer_requests",
    "payroll_batches", "audit_log", "departments", "staff", "projects", "assignments",
    "db_statements",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables; convenient for unpacking into a job's inputs."""
    return [read_table(spark, root, n) for n in names]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast and order ``df``'s columns to the declared schema of ``name``."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
