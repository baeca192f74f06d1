"""Student table operations, school summaries and referential checks."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir

from ledgerflow.plans import passengers, school, students
from ledgerflow.sources import catalog

CASES = [
    (students.signups_csv_roundtrip, students.SIGNUPS_SQL),
    (students.assign_surrogate_keys, students.ASSIGN_SURROGATE_KEYS_SQL),
    (students.repeated_signups, students.REPEATED_SIGNUPS_SQL),
    (students.insert_skip_conflicts, students.INSERT_SKIP_CONFLICTS_SQL),
    (students.add_columns, students.ADD_COLUMNS_SQL),
    (students.truncate_reload, students.SIGNUPS_SQL),
    (students.student_load, students.STUDENT_LOAD_SQL),
    (students.student_report, students.STUDENT_REPORT_SQL),
    (students.signup_constraint_violations, students.SIGNUP_CONSTRAINT_VIOLATIONS_SQL),
    (school.orphan_keys, school.ORPHAN_KEYS_SQL),
    (school.enrollment_summary, school.ENROLLMENT_SUMMARY_SQL),
    (school.course_grade_counts, school.COURSE_GRADE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    base = data_dir(which)
    assert_same_rows(fn(spark, base), base, sql)


def test_student_load_twice_doubles_and_ids_increase(spark):
    base = data_dir("odd")
    db = catalog.private_database(spark, "t")
    table = f"`{db}`.s"
    batch = students.signups(spark, base)
    n = batch.count()
    students.load_students(spark, table, batch)
    students.load_students(spark, table, batch)
    t = spark.table(table)
    assert t.count() == 2 * n
    ids = sorted(r.id for r in t.select("id").collect())
    assert ids == list(range(1, 2 * n + 1))
    assert t.where("created_at IS NULL").count() == 0


def test_mean_age_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 21), ("b", 20), ("c", None)] + [("d", 21)] * 0, "name string, age int")
    rows = {r.total: r.values for r in students.student_report_of(df).collect()}
    from decimal import Decimal

    assert rows == {"student_count": Decimal("3.00"), "mean_age": Decimal("20.50")}
    # 0.125 exactly: 1/8 rounds up to 0.13
    df2 = spark.createDataFrame([("a", 1)] + [("b", 0)] * 7, "name string, age int")
    assert {r.total: r.values for r in students.student_report_of(df2).collect()}["mean_age"] == Decimal("0.13")


def test_pivot_cells_null_and_zero(spark):
    df = spark.createDataFrame([("a", "f", 1), (None, "f", 2), ("b", "m", 1), ("c", None, 1)],
                               "name string, sex string, pclass int")
    got = {r.sex: (r["1"], r["2"]) for r in passengers.sex_class_counts(df).collect()}
    assert got == {"f": (1, 0), "m": (1, None)}


def test_keys_follow_order_on_many_partitions(spark):
    from ledgerflow.operators.keys import consecutive_numbers

    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS k")
    got = consecutive_numbers(df, ["k", "id"], "n", start=10).collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 11) for k in range(5000)]


def test_surrogate_keys_continue_after_start(spark):
    base = data_dir("odd")
    got = students.assign_surrogate_keys(spark, base, start=500).collect()
    rows = sorted(students.signups(spark, base).select("created_at", "id").collect())
    order = {r.id: k for k, r in enumerate(rows, start=501)}
    assert {r.id: r.new_id for r in got} == order
