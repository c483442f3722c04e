"""Yearly update, reporting lines, table migration and restated amounts on small hand-worked tables."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators.schema import insert_rows
from ledgerline.plans import staffing
from ledgerline.sources.versions import VersionedTable
from tests.test_statements import table


def person(i, salary, hired, status=None, dept=None, **more):
    return {"emp_id": i, "salary": None if salary is None else Decimal(salary), "hire_date": dt.date(hired, 6, 1), "status": status, "dept_id": dept} | more


def test_yearly_changes_build_on_each_other(spark):
    departments = table(spark, "departments", {"dept_id": 4, "dept_name": "Sales"}, {"dept_id": 5, "dept_name": "sales"})
    staff = table(
        spark, "staff", person(1, "54545.46", 2018, "Inactive", 5), person(2, "54545.45", 2018, "Inactive", 4), person(3, "100.05", 2024, "Terminated", 4),
        person(4, "100.05", 2024, "Terminated", 5), person(5, "30000", 2024, "Inactive", 5), person(6, None, 2024), person(7, "30000", 2022), person(8, "70000", 2024, None, 4))
    rows = {r.emp_id: (r.dept_id, r.salary and str(r.salary), r.status, r.removed) for r in staffing.yearly_update(staff, departments).collect()}
    assert rows == {
        1: (5, "60000.01", "Senior", False), 2: (None, "60000.00", "Inactive", False), 3: (4, "126.57", "Promoted", False),
        4: (5, "110.06", "Terminated", True), 5: (None, "33000.00", "Inactive", True), 6: (None, None, None, False),
        7: (None, "33000.00", None, False), 8: (4, "88550.00", "Promoted", False)}


def test_headcount_follows_all_levels_and_circles(spark):
    lines = {1: None, 2: 1, 3: 2, 4: 2, 5: 5, 6: 99, 7: 8, 8: 7, 9: 8}
    staff = table(spark, "staff", *(person(i, None if i == 3 else i * 10, 2020, manager_id=m) for i, m in lines.items()))
    got = {r[0]: (r[1], r[2], int(r[3])) for r in staffing.headcount(staff).collect()}
    assert got == {1: (1, 3, 60), 2: (2, 2, 40), 7: (1, 2, 170), 8: (2, 2, 160)}


def test_migration_keeps_rows_and_defaults_only_later_inserts(spark):
    staff = table(spark, "staff", person(1, "10.50", 2020), person(2, None, 2020, "On Leave", first_name=" Mia "))
    new = staffing.migrated(staff)
    assert new.dtypes == [(c.name, c.dtype.simpleString()) for c in staffing.STAFF_SHAPE.columns]
    later = insert_rows(new, spark.createDataFrame([(3,)], "emp_id long"), staffing.STAFF_SHAPE)
    rows = {r.emp_id: r for r in later.collect()}
    assert [(rows[i].salary, rows[i].status, rows[i].first_name) for i in (1, 2, 3)] == [(11, None, None), (None, "On Leave", " Mia "), (None, "Active", None)]
    assert rows[1].created_date == rows[2].created_date is not None


def test_readers_switch_from_the_old_shape_to_the_new(spark, data_dir, tmp_path):
    new = staffing.migrate_job(spark, f"{data_dir}/sf0.001", str(tmp_path))
    table = VersionedTable(spark, f"{tmp_path}/staff")
    old = table.read("v000001")
    assert "manager_id" in old.columns and table.read().columns == new.columns == staffing.STAFF_SHAPE.schema.names
    assert old.count() == new.count() > 0
    table.write(old)  # a write that stops before it is published
    assert table.current_version() == "v000002"
    staffing.migrate_job(spark, f"{data_dir}/sf0.001", str(tmp_path))
    assert table.current_version() == "v000002"


def test_a_salary_sheet_changes_only_what_it_shows(spark):
    staff = table(spark, "staff", person(1, "10", 2018, "On Leave", 4, email="a@x.test"), person(2, None, 2018), person(3, "7", 2018, "Active"))
    sheet = spark.createDataFrame([(1, "Ann", None, 5, Decimal("99999999.00")), (3, None, None, None, None), (9, "Cy", "Oak", 4, Decimal(1))],
                                  "emp_id long, first_name string, last_name string, dept_id long, salary decimal(11,2)")
    rows = {r.emp_id: (r.first_name, r.email, r.dept_id, r.salary and int(r.salary), r.hire_date and r.hire_date.year, r.status, r.change)
            for r in staffing.apply_salary_sheet(staff, sheet).collect()}
    assert rows == {1: ("Ann", "a@x.test", 5, 99999999, 2018, "On Leave", "updated"), 2: (None, None, None, None, 2018, None, "kept"),
                    3: (None, None, None, None, 2018, "Active", "updated"), 9: ("Cy", None, 4, 1, None, "Active", "inserted")}


def test_new_hires_come_in_once(spark):
    staff = table(spark, "staff", {"emp_id": 7, "first_name": "Ann", "last_name": "Oak"}, {"emp_id": 3, "first_name": "Bo"})
    names = [(5, "Ann", "Oak"), (6, "Cy", "Elm"), (2, "Cy", "Elm"), (8, "Bo", None), (9, "Bo", None), (1, "ann", "Oak")]
    sheet = spark.createDataFrame([(*n, 4, dt.date(2024, 1, 1)) for n in names], "sheet_no long, first_name string, last_name string, dept_id long, hire_date date")
    new, report = staffing.take_in(staff, sheet)
    assert {(r.sheet_no, r.outcome, r.emp_id, r.full_name) for r in report.collect()} == {
        (1, "inserted", 8, "ann Oak"), (2, "inserted", 9, "Cy Elm"), (5, "present", None, "Ann Oak"), (6, "present", None, "Cy Elm"),
        (8, "inserted", 10, None), (9, "inserted", 11, None)}
    assert {(r.emp_id, r.status) for r in new.collect()} == {(7, None), (3, None), *((i, "Active") for i in range(8, 12))}
