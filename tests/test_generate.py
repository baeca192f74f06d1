"""Generated tables: same rows on any partition count, values within their domains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.order_lines import parse_order_lines
from ledgerflow.operators.quality import run_checks
from ledgerflow.plans import generate, staff

NOW = dt.datetime(2024, 3, 5, 10, 15, 7)


def test_orders_do_not_depend_on_partitions(spark):
    one = sorted(generate.generate_orders(spark, 500, NOW, seed=7, partitions=1).collect())
    five = sorted(generate.generate_orders(spark, 500, NOW, seed=7, partitions=5).collect())
    assert one == five


def test_orders_domains_and_parse_cleanly(spark):
    df = generate.generate_orders(spark, 1000, NOW, seed=3).withColumn("batch_file", F.lit("orders_20240305_101507.csv"))
    rows = df.orderBy("order_id").collect()
    base = int(NOW.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r.order_id for r in rows] == list(range(base, base + 1000))
    parsed = parse_order_lines(df)
    assert parsed.where("reason IS NOT NULL").count() == 0
    stats = parsed.agg(F.min("amount"), F.max("amount"), F.min("customer_id"), F.max("customer_id"),
                       F.max("order_ts"), F.min("order_ts")).first()
    assert stats[0] >= 10 and stats[1] <= 500 and stats[2] >= 1 and stats[3] <= 1000
    assert stats[4] == NOW and (stats[4] - stats[5]).total_seconds() == 999
    assert {r.status for r in rows} <= set(generate.ORDER_STATUSES)


def test_employees_pass_staff_checks(spark):
    df = generate.generate_employees(spark, 2000, seed=1)
    got = {r.check: r.status for r in run_checks(df, staff.staff_rules()).collect()}
    assert set(got.values()) == {"passed"}
    bad = df.where((F.col("experience_years") < 1) | (F.col("experience_years") > F.col("age") - 17)).count()
    assert bad == 0
    assert df.select("department").distinct().count() <= 7
    assert sorted(generate.generate_employees(spark, 300, 2, 1).collect()) == sorted(
        generate.generate_employees(spark, 300, 2, 4).collect()
    )


def test_batch_file_name():
    assert generate.batch_file_name(NOW) == "orders_20240305_101507.csv"
