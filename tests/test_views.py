"""Views over a small made-up employee table."""

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.schema import ColumnSpec, TableSpec
from ledgerline.operators.views import RestrictedView

SPEC = TableSpec("employees", (
    ColumnSpec("emp_id", T.LongType()), ColumnSpec("dept_id", T.LongType()),
    ColumnSpec("salary", T.DecimalType(10, 2)),
))


def _base(spark):
    return spark.createDataFrame([(1, 101, Decimal("50000")), (2, 102, Decimal("60000")), (3, None, Decimal("1"))],
                                 SPEC.schema)


def test_check_option_rejects_hidden_rows_and_nulls(spark):
    view = RestrictedView("dept_101", F.col("dept_id") == 101, check_option=True)
    rows = spark.createDataFrame([(4, 101, Decimal("1")), (5, 103, Decimal("1")), (6, None, Decimal("1"))], SPEC.schema)
    base, rejected = view.insert(_base(spark), rows, SPEC)
    assert sorted(r.emp_id for r in rejected.collect()) == [5, 6]
    assert sorted(r.emp_id for r in base.collect()) == [1, 2, 3, 4]


def test_update_through_view_touches_only_visible_rows(spark):
    view = RestrictedView("dept_101", F.col("dept_id") == 101, columns=["emp_id", "salary"])
    base, changed = view.update(_base(spark), SPEC, {"salary": F.col("salary") + 1})
    assert [r.emp_id for r in changed.collect()] == [1]
    assert {r.emp_id: r.salary for r in base.collect()}[2] == Decimal("60000")
    assert view.register(base).columns == ["emp_id", "salary"]
    assert spark.table("dept_101").count() == 1
