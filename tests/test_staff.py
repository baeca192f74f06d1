"""Staff checks, bands, summary and cross-tab against SQL statements of the same results, plus band edge cases."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir

from ledgerflow.functions.bands import age_band, experience_band, first_token, salary_band
from ledgerflow.plans import staff

CASES = [
    (staff.validate_employees, staff.VALIDATE_EMPLOYEES_SQL),
    (staff.enrich_employees, staff.ENRICH_EMPLOYEES_SQL),
    (staff.employee_summary, staff.EMPLOYEE_SUMMARY_SQL),
    (staff.top_cities, staff.TOP_CITIES_SQL),
    (staff.department_band_pivot, staff.DEPARTMENT_BAND_PIVOT_SQL),
    (staff.column_profile, staff.COLUMN_PROFILE_SQL),
    (staff.employee_processing, staff.EMPLOYEE_PROCESSING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    base = data_dir(which)
    assert_same_rows(fn(spark, base), base, sql)


def test_band_edges(spark):
    # Made-up salaries, ages and addresses for the test.
    df = spark.createDataFrame(
        [(49999, 29, 2, "  New York 5"), (50000, 30, 3, "   "), (69999, 49, 6, None), (70000, 50, 7, "Тверь ул. 1"),
         (None, None, None, "\tOslo")],
        "salary bigint, age int, exp int, address string",
    )
    got = df.select(
        salary_band("salary").alias("s"), age_band("age").alias("a"), experience_band("exp").alias("e"),
        first_token("address").alias("c"),
    ).collect()
    assert [r.s for r in got] == ["Low", "Medium", "Medium", "High", "Low"]
    assert [r.a for r in got] == ["Young", "Middle-aged", "Middle-aged", "Senior", "Senior"]
    assert [r.e for r in got] == ["Junior", "Middle", "Middle", "Senior", "Senior"]
    assert [r.c for r in got] == ["New", None, None, "Тверь", "Oslo"]


def test_age_range_check_counts_nulls(spark):
    from ledgerflow.operators.quality import in_range, run_checks

    df = spark.createDataFrame([(15,), (16,), (100,), (101,), (None,)], "age int")
    got = {r.check: r.violations for r in run_checks(df, [in_range("age", 16, 100, "age_in_range")]).collect()}
    assert got == {"has_rows": 0, "age_in_range": 3}


def test_summary_bands_sum_to_rows(spark):
    s = staff.employee_summary(spark, data_dir("odd")).first()
    assert s.high_salary_count + s.medium_salary_count + s.low_salary_count == s.total_records
    assert s.young_count + s.middle_aged_count + s.senior_count == s.total_records
    assert len(s.top_cities) <= 5


def test_report_lines_are_numbered(spark):
    lines = staff.employee_report_lines(spark, data_dir("odd")).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    assert lines[0].line.startswith("Total records: ")
