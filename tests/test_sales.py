"""Sales queries against SQL statements of the same results, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from support import assert_same_rows

from ledgerflow.plans import sales

CASES = [
    (sales.enriched_orders, sales.ENRICHED_ORDERS_SQL),
    (sales.enrich_orders, sales.ENRICHED_ORDERS_SQL),
    (sales.revenue_by_customer, sales.REVENUE_BY_CUSTOMER_SQL),
    (sales.revenue_by_product, sales.REVENUE_BY_PRODUCT_SQL),
    (sales.customer_mean_order, sales.CUSTOMER_MEAN_ORDER_SQL),
    (sales.monthly_orders, sales.MONTHLY_ORDERS_SQL),
    (sales.category_month_revenue, sales.CATEGORY_MONTH_REVENUE_SQL),
    (sales.top_orders, sales.TOP_ORDERS_SQL),
    (sales.sales_summary, sales.SALES_SUMMARY_SQL),
    (sales.validate_customers, sales.VALIDATE_CUSTOMERS_SQL),
    (sales.validate_orders, sales.VALIDATE_ORDERS_SQL),
    (sales.extract_counts, sales.EXTRACT_COUNTS_SQL),
    (sales.quality_gate, sales.QUALITY_GATE_SQL),
    (sales.sales_etl, sales.CUSTOMER_ORDERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    from support import data_dir

    base = data_dir(which)
    assert_same_rows(fn(spark, base), base, sql)


def _tables(spark, tmp_path, orders, customers, products):
    base = tmp_path / "tables"
    spark.createDataFrame(
        orders, "order_id bigint, customer_id bigint, product_id bigint, amount decimal(12,2), order_date date"
    ).write.parquet(str(base / "shop_orders.parquet"))
    spark.createDataFrame(customers, "customer_id bigint, name string, email string, join_date date").write.parquet(
        str(base / "shop_customers.parquet")
    )
    spark.createDataFrame(
        products, "product_id bigint, product_name string, category string, base_price decimal(12,2)"
    ).write.parquet(str(base / "shop_products.parquet"))
    return str(base)


def test_summary_of_a_small_shop(spark, tmp_path):
    """Totals, best customer and product, a mean that ends in .125, a repeat customer and two months."""
    import datetime as d
    from decimal import Decimal as D

    # Made-up customers, products and orders for the test.
    customers = [(11, "Ines Okafor", None, None), (12, "Tomas Lindqvist", None, None), (13, "Yuki Farah", None, None)]
    products = [(71, "Kettle", "Kitchen", D("40")), (72, "Lamp", "Light", D("55")), (73, "Rug", None, D("210"))]
    spring, later = d.date(2024, 3, 30), d.date(2024, 4, 2)
    orders = [
        (1, 11, 71, D("40.50"), spring), (2, 11, 72, D("60"), later), (3, 12, 73, D("210"), later), (4, 13, 71, D("41"), later),
        (5, 11, 73, D("199.50"), later), (6, 13, 72, D("55"), spring), (7, 12, 71, D("39"), later), (8, 13, 71, D("44"), later),
    ]
    base = _tables(spark, tmp_path, orders, customers, products)
    s = sales.sales_summary(spark, base).first()
    assert (s.total_orders, s.total_revenue, s.avg_order_value) == (8, D("689.00"), 86.125)
    assert (s.unique_customers, s.unique_products, s.total_products) == (3, 3, 8)
    assert (s.top_customer, s.top_customer_spending) == ("Ines Okafor", D("300.00"))
    assert (s.top_product, s.top_product_spending) == ("Rug", D("409.50"))
    top = [(r.order_id, r.name, r.product_name) for r in sales.top_orders(spark, base).orderBy("rank").collect()]
    assert top == [(3, "Tomas Lindqvist", "Rug"), (5, "Ines Okafor", "Rug"), (2, "Ines Okafor", "Lamp")]
    assert {r.order_month: r.orders for r in sales.monthly_orders(spark, base).collect()} == {"2024-03": 2, "2024-04": 6}
    lines = [r.line for r in sales.sales_report_lines(spark, base).where("report = 'summary'").orderBy("line_no").collect()]
    assert "Average order value: 86.12" in lines
    assert sorted(r.route for r in sales.quality_gate(spark, base).collect()) == ["customers", "orders"]


def test_orders_too_large_for_the_table_are_quarantined(spark, tmp_path):
    from decimal import Decimal as D

    orders = [(1, 1, 10, D("250000000.00"), None), (2, 1, 10, D("99999999.99"), None), (3, None, 10, D("5"), None)]
    base = _tables(spark, tmp_path, orders, [(1, "n", None, None)], [(10, "p", None, D("1"))])
    loaded = sales.run_sales_etl(spark, base, str(tmp_path / "out"))
    assert [r.order_id for r in loaded.collect()] == [2]
    aside = spark.read.parquet(str(tmp_path / "out/quarantine")).collect()
    assert {r.order_id: r.broken_rules for r in aside} == {1: ["amount_fits_table"], 3: ["customer_id_not_null"]}


def test_ties_unknown_customers_and_gate(spark, tmp_path):
    import datetime as d
    from decimal import Decimal as D

    customers = [(1, "b", None, None), (2, "a", None, None), (2, "a", None, None)]
    products = [(10, "p", None, D("1"))]
    # Order 3 has an unknown customer: counted in revenue, absent from per-name groups.
    orders = [(1, 1, 10, D("1"), d.date(2024, 1, 1)), (2, 2, 10, D("1"), None), (3, 9, 11, D("7"), None),
              (2, 2, 10, D("1"), None)]
    base = _tables(spark, tmp_path, orders, customers, products)
    s = sales.sales_summary(spark, base).first()
    assert s.total_orders == 3 and s.total_revenue == D("9.00")
    assert s.top_customer == "a" and s.top_customer_spending == D("1.00")
    by_name = {r.name: (r.revenue, r.orders) for r in sales.revenue_by_customer(spark, base).collect()}
    assert by_name == {"a": (D("1.00"), 1), "b": (D("1.00"), 1)}


@pytest.mark.parametrize(
    "amounts,routes",
    [([1, 1], ["customers"]), ([0, 5], ["customers", "orders"]), ([1, None], ["customers"])],
)
def test_gate_amount_rules(spark, amounts, routes):
    from decimal import Decimal as D

    orders = spark.createDataFrame(
        [(i, None if a is None else D(a)) for i, a in enumerate(amounts)], "order_id bigint, amount decimal(12,2)"
    )
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    got = sorted(r.route for r in sales.quality_routes(customers, orders).collect())
    assert got == routes


def test_gate_fallback_when_both_empty(spark):
    orders = spark.createDataFrame([], "order_id bigint, amount decimal(12,2)")
    customers = spark.createDataFrame([], "customer_id bigint")
    assert [r.route for r in sales.quality_routes(customers, orders).collect()] == ["fallback"]


def test_order_checks_null_amount_fails(spark):
    from decimal import Decimal as D

    from ledgerflow.operators.quality import run_checks

    orders = spark.createDataFrame([(1, 1, 1, D("1")), (2, 1, 1, None)], "order_id bigint, customer_id bigint, product_id bigint, amount decimal(12,2)")
    got = {r.check: r.violations for r in run_checks(orders, sales.order_rules()).collect()}
    assert got["amount_at_least_one"] == 1
    assert got["has_rows"] == 0


def test_staged_copies_hold_the_input_rows(spark, tmp_path):
    from support import data_dir

    base = data_dir("odd")
    for name in ("shop_customers", "shop_orders"):
        source = spark.read.parquet(f"{base}/{name}.parquet")
        staged = sales.extract(source, str(tmp_path / name))
        assert sorted(staged.collect()) == sorted(source.collect())
