"""Sales patterns, restated revenue and drifting files against SQL statements of the same results."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, data_dir

from ledgerflow.plans import feed, files, patterns

JOBS = [
    (patterns.products_bought_together, patterns.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (patterns.order_amount_outliers, patterns.ORDER_AMOUNT_OUTLIERS_SQL),
    (patterns.customer_cohort_retention, patterns.CUSTOMER_COHORT_RETENTION_SQL),
    (patterns.lapsed_customers, patterns.LAPSED_CUSTOMERS_SQL),
    (files.feed_drift_alerts, files.FEED_DRIFT_ALERTS_SQL),
    (feed.revenue_restatements, feed.REVENUE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_job(spark, job, sql, which):
    base = data_dir(which)
    assert_same_rows(job(spark, base), base, sql)


def orders(spark, path, rows):
    schema = "order_id long, customer_id long, product_id long, amount decimal(12,2), order_date date"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/shop_orders.parquet")
    return str(path)


def test_amounts_at_a_bound_are_usual(spark, tmp_path):
    from decimal import Decimal

    # Amounts made up for the test; only 10.01 among equal ones lies beyond its product's bounds.
    amounts = {1: ["1", "2", "3", "4"], 2: ["10", "10", "10", "10", "10.01"], 3: ["7"], 4: ["0", "4", "4", "8", "8", "14", "14.01"], 5: ["1", "2", "3", "4", "7", "7.01"]}
    rows = [(100 * p + k, 1, p, Decimal(a), None) for p, values in amounts.items() for k, a in enumerate(values)]
    got = patterns.order_amount_outliers(spark, orders(spark, tmp_path, rows + rows)).collect()
    assert [(r.order_id, r.low, r.high) for r in got] == [(204, Decimal("10.00000"), Decimal("10.00000"))]


def test_reporting_day_hides_later_orders(spark, tmp_path):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [(k, c, 1, None, day(n)) for k, (c, n) in enumerate([(1, 0), (1, 3), (1, 90), (2, 0), (2, 10), (3, 5), (4, 0), (4, 6), (4, 6)])]
    base = orders(spark, tmp_path, rows)
    got = {tuple(r) for r in patterns.lapsed_customers(spark, base, day(12)).collect()}
    assert got == {(1, 2, day(3), 3, 9)}  # customer 4 has been silent for 6 days, exactly as long as before
