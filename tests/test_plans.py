"""Plan checks: queries stay in the JVM (no Python UDF nodes) and filters reach the scans."""

from __future__ import annotations

import pytest
from support import data_dir

from ledgerflow.plans import feed, sales, school, staff, store, students

# Queries that only read, so explaining them runs no writes.
READ_ONLY = [
    feed.status_frequency, feed.batch_file_stats, feed.late_rows_report, feed.resent_rows_report,
    feed.duplicate_keys, feed.daily_order_stats, feed.customer_order_history, feed.top_feed_customers,
    feed.feed_revenue_by_name, feed.preview_batch, feed.timestamp_range, feed.strict_batch_load,
    feed.stage_feed_typed, feed.constraint_violations, feed.approx_distinct_customers_daily,
    feed.approx_amount_quantiles, feed.approx_top_customers, feed.approx_numeric_profile,
    feed.feed_unknown_customers, feed.status_variants,
    sales.sales_summary, sales.revenue_by_customer, sales.revenue_by_product, sales.customer_mean_order,
    sales.monthly_orders, sales.category_month_revenue, sales.top_orders, sales.validate_customers,
    sales.validate_orders, sales.quality_gate, sales.enriched_orders,
    staff.employee_summary, staff.top_cities, staff.department_band_pivot, staff.column_profile,
    store.bad_amounts, store.schema_diff, store.store_feed_mismatches, store.upsert_order_status,
    students.repeated_signups, students.signup_constraint_violations,
    school.orphan_keys, school.enrollment_summary, school.course_grade_counts,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("fn", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_no_python_in_plan(spark, capsys, fn):
    plan = _plan(fn(spark, data_dir("odd")), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_amount_filter_is_pushed_to_the_scan(spark, capsys):
    plan = _plan(store.bad_amounts(spark, data_dir("odd")), capsys)
    assert "PushedFilters: [IsNotNull(amount), LessThan(amount,0.01)]" in plan


def test_scans_read_only_needed_columns(spark, capsys):
    plan = _plan(feed.status_frequency(spark, data_dir("odd")), capsys)
    assert "ReadSchema: struct<status:string>" in plan
