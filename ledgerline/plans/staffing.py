"""Yearly staff update, reporting lines and the staff table's next shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import sequence_numbers
from ledgerline.functions.text import full_name
from ledgerline.operators.schema import ColumnSpec, TableSpec, absent_rows, add_column, conform, drop_column, insert_rows
from ledgerline.operators.views import RestrictedView
from ledgerline.plans.history import role_closure
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import SCHEMAS, read_tables
from ledgerline.sources.versions import VersionedTable

#: The staff table after its migration; ``status`` has a default for later inserts.
STAFF_SHAPE = TableSpec("staff", (
    ColumnSpec("emp_id", T.LongType()), ColumnSpec("first_name", T.StringType()), ColumnSpec("last_name", T.StringType()),
    ColumnSpec("email", T.StringType()), ColumnSpec("dept_id", T.LongType()), ColumnSpec("salary", T.IntegerType()),
    ColumnSpec("hire_date", T.DateType()), ColumnSpec("status", T.StringType(), default="Active"),
    ColumnSpec("middle_name", T.StringType()), ColumnSpec("created_date", T.TimestampNTZType()),
))


#: The staff table as it is now.
STAFF = TableSpec("staff", tuple(
    ColumnSpec(f.name, f.dataType, default="Active" if f.name == "status" else None) for f in SCHEMAS["staff"]))

#: What an edited salary sheet shows of the staff table.
SALARY_SHEET = RestrictedView("salary_sheet", columns=("emp_id", "first_name", "last_name", "dept_id", "salary"))


def apply_salary_sheet(staff: DataFrame, sheet: DataFrame) -> DataFrame:
    """The staff table after an edited sheet went back through its view, with ``change`` for every row."""
    return SALARY_SHEET.merge(staff, sheet, STAFF.with_type("salary", T.DecimalType(11, 2)), "emp_id")


def take_in(staff: DataFrame, sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert the people of a sheet who are not in the staff table yet.

    Rows are taken in the order of ``sheet_no``. Somebody with the same first and
    last name in the table, or earlier in the sheet, is the same person; a missing
    name equals nothing. Returns the new table and, for every sheet row, ``outcome``,
    the new ``emp_id`` and ``full_name``.
    """
    judged = absent_rows(staff, sheet, ["first_name", "last_name"], "sheet_no")
    top = staff.agg(F.coalesce(F.max("emp_id"), F.lit(0))).first()[0]
    hired = sequence_numbers(judged.where("is_new"), "sheet_no", "emp_id", start=top + 1)
    table = insert_rows(staff, hired, STAFF)
    report = judged.join(hired.select("sheet_no", "emp_id"), "sheet_no", "left").select(
        "sheet_no", F.when(F.col("is_new"), "inserted").otherwise("present").alias("outcome"), "emp_id", full_name().alias("full_name"))
    return table, report


def yearly_update(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """Staff after the yearly changes, with ``removed`` for those who leave the table.

    In this order: a general raise, promotion of well-paid long-serving staff,
    inactive staff out of their departments, a raise in Sales, then the removal of
    leavers and of recent, low-paid staff without a department. Each change sees
    the result of the one before.
    """
    def raised(factor: str):
        return F.round(F.col("salary") * F.lit(Decimal(factor)), 2).cast("decimal(12,2)")

    sales = departments.where(F.col("dept_name") == "Sales").select(F.col("dept_id").alias("_sales")).distinct()
    promoted = (F.col("salary") > 60000) & (F.col("hire_date") < F.lit(dt.date(2020, 1, 1)))
    updated = (
        staff.withColumn("salary", raised("1.10"))
        .withColumn("status", F.when(promoted, "Senior").otherwise(F.col("status")))
        .withColumn("dept_id", F.when(F.col("status") == "Inactive", None).otherwise(F.col("dept_id")))
        .join(sales, F.col("dept_id") == F.col("_sales"), "left")
        .withColumn("salary", F.when(F.col("_sales").isNotNull(), raised("1.15")).otherwise(F.col("salary")))
        .withColumn("status", F.when(F.col("_sales").isNotNull(), "Promoted").otherwise(F.col("status")))
    )
    unplaced = (F.col("salary") < 40000) & (F.col("hire_date") > F.lit(dt.date(2023, 1, 1))) & F.col("dept_id").isNull()
    removed = F.coalesce(F.col("status") == "Terminated", F.lit(False)) | F.coalesce(unplaced, F.lit(False))
    return updated.select(*staff.columns, removed.alias("removed"))


def yearly_update_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the updated staff table, and the removed rows beside it."""
    out_dir = out_dir or new_run_dir(spark, "staff_yearly_update")
    updated = yearly_update(*read_tables(spark, root, "staff", "departments"))
    updated.where("removed").drop("removed").write.mode("overwrite").parquet(f"{out_dir}/removed_staff")
    updated.where("not removed").drop("removed").write.mode("overwrite").parquet(f"{out_dir}/staff")
    return spark.read.parquet(f"{out_dir}/staff").select("emp_id", "dept_id", "salary", "status")


def headcount(staff: DataFrame) -> DataFrame:
    """People below every manager, directly and through all levels, and what the latter earn.

    In a circle of managers each is below the others; nobody is below themselves.
    """
    people = staff.select("emp_id", "manager_id", "salary").distinct()
    managers = people.select(F.col("emp_id").alias("manager_id")).distinct()
    lines = people.where(F.col("emp_id") != F.col("manager_id")).join(managers, "manager_id", "left_semi")
    below = role_closure(lines.select(F.col("emp_id").alias("member"), F.col("manager_id").alias("role")))
    earns = people.groupBy("emp_id").agg(F.max("salary").alias("salary"))
    return below.where("member <> role").join(earns, F.col("member") == F.col("emp_id")).groupBy(F.col("role").alias("emp_id")).agg(
        F.count_if(F.col("depth") == 1).alias("direct_reports"),
        F.count("*").alias("all_reports"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast("decimal(20,2)").alias("reports_salary"))


def headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return headcount(*read_tables(spark, root, "staff"))


def migrated(staff: DataFrame) -> DataFrame:
    """All staff rows in :data:`STAFF_SHAPE`: whole salaries, no manager, and the time of the run."""
    wide = add_column(drop_column(staff, "manager_id"), "middle_name", T.StringType())
    return conform(wide.withColumn("created_date", F.localtimestamp()), STAFF_SHAPE)


def migrate_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace the staff table at ``out_dir`` by its new shape; readers of the table switch over when it is complete.

    A table that is not stored there yet is first taken over as it is. One that
    has its new shape already stays.
    """
    table = VersionedTable(spark, f"{out_dir or new_run_dir(spark, 'staff_table_migrate')}/staff")
    if table.current_version() is None:
        table.replace(*read_tables(spark, root, "staff"))
    stored = table.read()
    return stored if stored.columns == STAFF_SHAPE.schema.names else table.replace(migrated(stored))
