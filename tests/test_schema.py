"""Generic schema and row changes on small tables built here."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import schema as S

EMP = S.TableSpec("employees", (
    S.ColumnSpec("emp_id", T.LongType(), serial=True),
    S.ColumnSpec("first_name", T.StringType(), max_length=50),
    S.ColumnSpec("salary", T.IntegerType()),
    S.ColumnSpec("status", T.StringType(), default="Active"),
))


def _emps(spark):
    return spark.createDataFrame([(1, "Ann", 30, "Active"), (2, "Bob", None, "Inactive")], EMP.schema)


def test_update_rounds_into_integer_and_returns_changed(spark):
    nxt, changed = S.update_where(_emps(spark), EMP, {"salary": F.col("salary") * F.lit(Decimal("1.15"))},
                                  F.col("status") == "Active")
    assert sorted(nxt.collect()) == sorted([(1, "Ann", 35, "Active"), (2, "Bob", None, "Inactive")])
    assert [r.emp_id for r in changed.collect()] == [1]


def test_assignments_see_old_values(spark):
    nxt, _ = S.update_where(_emps(spark), EMP, {"salary": F.lit(1), "first_name": F.col("salary").cast("string")})
    assert sorted((r.emp_id, r.first_name) for r in nxt.collect()) == [(1, "30"), (2, None)]


def test_insert_defaults_and_explicit_null(spark):
    rows = spark.createDataFrame([(3, "Cy", 10, None)], EMP.schema).drop("status")
    nulls = spark.createDataFrame([(4, "Di", 10, None)], EMP.schema)
    out = S.insert_rows(S.insert_rows(_emps(spark), rows, EMP), nulls, EMP)
    got = {r.emp_id: r.status for r in out.collect()}
    assert got[3] == "Active" and got[4] is None


def test_default_set_later_reaches_only_later_inserts(spark):
    base = S.add_column(_emps(spark), "bonus", T.IntegerType(), 5)
    assert {r.bonus for r in base.collect()} == {5}
    spec = EMP.with_column(S.ColumnSpec("grade", T.StringType()))
    t = S.add_column(_emps(spark), "grade", T.StringType())
    spec = spec.with_default("grade", "B")
    t = S.insert_rows(t, spark.createDataFrame([(9, "Ed", 1)], "emp_id long, first_name string, salary int"), spec)
    assert {r.emp_id: r.grade for r in t.collect()} == {1: None, 2: None, 9: "B"}


def test_serial_keys_continue_above_maximum(spark):
    rows = spark.createDataFrame([(20, "Fay", 1), (10, "Gus", 2)], "ord long, first_name string, salary int")
    table, inserted = S.insert_serial(_emps(spark), rows, EMP, "emp_id", "ord")
    assert sorted((r.emp_id, r.first_name) for r in inserted.collect()) == [(3, "Gus"), (4, "Fay")]
    assert table.count() == 4


def test_insert_if_absent_and_replace_where(spark):
    rows = spark.createDataFrame([(2, "Bob2", 1, "Active"), (5, "Eve", 1, "Active")], EMP.schema)
    out = S.insert_if_absent(_emps(spark), rows, EMP, ["emp_id"])
    assert sorted(r.emp_id for r in out.collect()) == [1, 2, 5]
    swapped = S.replace_where(out, rows.limit(1), EMP, F.col("emp_id") == 2)
    assert sorted((r.emp_id, r.first_name) for r in swapped.collect()) == [(1, "Ann"), (2, "Bob2"), (5, "Eve")]


def test_type_change_reports_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(1, "x" * 60), (2, "ok")], "id long, name string")
    _, bad = S.change_column_type(df, "name", T.StringType(), max_length=50)
    assert [r.id for r in bad.collect()] == [1]
    pct = spark.createDataFrame([(1, Decimal("100.0")), (2, Decimal("99.5"))], "id long, pct decimal(5,1)")
    _, bad = S.change_column_type(pct, "pct", T.DecimalType(3, 1))
    assert [r.id for r in bad.collect()] == [1]


def test_delete_keeps_null_predicate_rows(spark):
    kept, removed = S.delete_where(_emps(spark), F.col("salary") < 100)
    assert [r.emp_id for r in kept.collect()] == [2]
    assert [r.emp_id for r in removed.collect()] == [1]


def test_typed_write_and_frozen_copy(spark, tmp_path):
    stored = S.typed_write(_emps(spark), EMP, str(tmp_path / "emp"))
    assert stored.count() == 2
    frozen = S.frozen_copy(stored)
    assert frozen.count() == 2


def test_rows_that_share_a_new_key_go_in_once(spark):
    rows = spark.createDataFrame([(5, "Eve", 2, "Active"), (5, "Eva", 1, "Active"), (None, "Di", 1, "Active"), (None, "Di", 1, "Active")], EMP.schema)
    out = S.insert_if_absent(_emps(spark), rows, EMP, ["emp_id"], order="salary")
    assert sorted((r.emp_id or 0, r.first_name) for r in out.collect()) == [(0, "Di"), (0, "Di"), (1, "Ann"), (2, "Bob"), (5, "Eva")]
    assert S.insert_if_absent(_emps(spark), rows, EMP, ["emp_id"]).count() == 5
