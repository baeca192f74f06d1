"""Sales ETL and reports over shop orders, customers and products.

Orders and customers may hold repeated rows; rows with an equal key are
copies, so they are dropped by key. Customers grow with the
data, so reports that only need a customer's name aggregate orders per
customer id *before* the join (a map-side combine that also absorbs a customer
holding a large share of orders) and join the much smaller per-customer
totals. Order-level enrichment joins every order and relies on adaptive
execution to split a skewed customer partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import month_number, month_text
from ledgerflow.operators.dedupe import distinct_by_key
from ledgerflow.operators.joins import skew_split_left_join
from ledgerflow.operators.quality import Rule, at_least, not_null, offending_rows, passing_rows, run_checks
from ledgerflow.session import checkpointed, run_dir
from ledgerflow.sources.csv import read_csv_typed, write_csv
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text import labelled_lines, two_decimals, write_report

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "amount", "order_date"]


def sales_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales orders."""
    return distinct_by_key(read_table(spark, base_dir, "shop_orders"), "order_id")


def sales_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer rows."""
    return distinct_by_key(read_table(spark, base_dir, "shop_customers"), "customer_id")


def sales_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shop_products")


def money_sum(c: str = "amount") -> F.Column:
    """Sum of non-null money values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")


HOT_CUSTOMER_SHARE = 0.01


def enrich(
    orders: DataFrame, customers: DataFrame, products: DataFrame, hot_from: DataFrame | None = None
) -> DataFrame:
    """Each order with its customer's and product's fields; unmatched ids give NULLs.

    Customers holding at least 1% of the orders are joined by broadcast of
    their (few) rows, the rest by a shuffle join (see ``skew_split_left_join``).
    """
    prod = products.select("product_id", "product_name", "category", "base_price")
    with_customer = skew_split_left_join(
        orders, customers, "customer_id", ["name", "email", "join_date"], HOT_CUSTOMER_SHARE, hot_from
    )
    joined = with_customer.join(prod, "product_id", "left")
    return joined.select(
        *ORDER_COLUMNS,
        "name",
        "email",
        "join_date",
        "product_name",
        "category",
        "base_price",
        F.col("amount").alias("total_spent"),
        month_text("order_date").alias("order_month"),
    )


def enriched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich(
        sales_orders(spark, base_dir),
        sales_customers(spark, base_dir),
        sales_products(spark, base_dir),
        hot_from=read_table(spark, base_dir, "shop_orders"),
    )


def enrich_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched orders, written as CSV with a header and read back with their schema."""
    result = enriched_orders(spark, base_dir)
    out = write_csv(result, f"{run_dir(spark, 'enriched_orders')}/csv")
    return read_csv_typed(spark, out, result.schema)


def order_totals(orders: DataFrame, *keys: str | F.Column) -> DataFrame:
    """Revenue, number of non-null amounts and orders for each combination of ``keys``."""
    return orders.groupBy(*keys).agg(
        F.sum("amount").alias("revenue"),
        F.count("amount").alias("amounts"),
        F.count(F.lit(1)).alias("orders"),
    )


def _merged(totals: DataFrame, key: str) -> DataFrame:
    """:func:`order_totals` summed up to the single key ``key``."""
    return totals.groupBy(key).agg(*[F.sum(c).alias(c) for c in ("revenue", "amounts", "orders")])


def _by_name(per_id: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Per-id totals joined to names and merged per non-null name."""
    joined = per_id.join(names.select(id_col, name_col), id_col, "inner").where(F.col(name_col).isNotNull())
    return joined.groupBy(name_col).agg(
        money_sum("revenue").alias("revenue"),
        F.sum("amounts").cast("bigint").alias("amounts"),
        F.sum("orders").cast("bigint").alias("orders"),
    )


def customer_totals_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer name: revenue, number of non-null amounts and orders."""
    return _by_name(order_totals(orders, "customer_id"), customers, "customer_id", "name")


def product_totals_of(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product name: revenue, number of non-null amounts and orders."""
    return _by_name(order_totals(orders, "product_id"), products, "product_id", "product_name")


def _means(totals: DataFrame) -> DataFrame:
    """Mean of the non-null amounts per customer name."""
    mean = F.when(F.col("amounts") > 0, F.col("revenue").cast("double") / F.col("amounts"))
    return totals.select("name", mean.alias("mean_amount"))


def monthly_of(orders: DataFrame) -> DataFrame:
    dated = orders.where(F.col("order_date").isNotNull())
    return dated.groupBy(month_text("order_date").alias("order_month")).agg(F.count(F.lit(1)).alias("orders"))


def top_orders_of(orders: DataFrame, customers: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest orders by amount (ties: smaller order id), with names.

    The top rows are chosen from the orders alone (a distributed top-k).
    Customers and products are first reduced to the few ids among them, so
    that neither table is shuffled.
    """
    with_amount = orders.where(F.col("amount").isNotNull())
    top = with_amount.orderBy(F.desc("amount"), F.asc("order_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("amount"), F.asc("order_id"))).cast("int")
    )
    ranked = checkpointed(ranked)  # n rows
    named = customers.select("customer_id", "name").join(F.broadcast(ranked), "customer_id", "left_semi")
    sold = products.select("product_id", "product_name").join(F.broadcast(ranked), "product_id", "left_semi")
    joined = ranked.join(named, "customer_id", "left").join(sold, "product_id", "left")
    return joined.select("rank", "order_id", "order_date", "name", "product_name", "amount")


def _top_by(totals: DataFrame, name_col: str, prefix: str) -> DataFrame:
    """The name with the largest revenue (ties: smallest name) and that revenue, as one row."""
    best = F.min(F.struct((-F.col("revenue")).alias("neg"), F.col(name_col).alias("name")))
    return totals.agg(best.alias("b")).select(
        F.col("b.name").alias(prefix), (-F.col("b.neg")).cast("decimal(22,2)").alias(f"{prefix}_spending")
    )


SUMMARY_COLUMNS = [
    "total_orders", "total_revenue", "avg_order_value", "unique_customers", "unique_products", "total_products",
    "top_customer", "top_customer_spending", "top_product", "top_product_spending",
]


def summary_of(totals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One-row sales summary with the best customer and best-selling product.

    ``totals`` are :func:`order_totals` by customer and product, or finer; every figure comes from them.
    """
    overall = totals.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
        (F.sum("revenue").cast("double") / F.sum("amounts")).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), F.col("orders"))), F.lit(0)).alias("total_products"),
    )
    by_customer = _by_name(_merged(totals, "customer_id"), customers, "customer_id", "name")
    by_product = _by_name(_merged(totals, "product_id"), products, "product_id", "product_name")
    top_c = _top_by(by_customer, "name", "top_customer")
    top_p = _top_by(by_product, "product_name", "top_product")
    # Three one-row tables side by side: stack them and take each column's only value.
    stacked = overall.unionByName(top_c, allowMissingColumns=True).unionByName(top_p, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS])


def report_lines_of(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines ``(report, line_no, line)`` of the summary and detail reports, computed once (checkpointed)."""
    month = month_text("order_date").alias("order_month")
    totals = checkpointed(order_totals(orders, "customer_id", "product_id", month))
    head = labelled_lines(
        summary_of(totals, customers, products),
        [
            ("Total orders", F.col("total_orders")),
            ("Total revenue", two_decimals(F.col("total_revenue"))),
            ("Average order value", two_decimals(F.col("avg_order_value"))),
            ("Unique customers", F.col("unique_customers")),
            ("Unique products", F.col("unique_products")),
            ("Product rows", F.col("total_products")),
            ("Top customer", F.col("top_customer")),
            ("Top customer spending", two_decimals(F.col("top_customer_spending"))),
            ("Top product by revenue", F.col("top_product")),
            ("Top product revenue", two_decimals(F.col("top_product_spending"))),
        ],
    )
    top = top_orders_of(orders, customers, products).select(
        F.col("rank").cast("bigint").alias("k"),
        F.format_string("Top order %d: id %d, %s, %s", "rank", "order_id", F.coalesce("name", F.lit("n/a")),
                        two_decimals(F.col("amount"))).alias("line"),
    )
    per_month = _merged(totals.where(F.col("order_month").isNotNull()), "order_month")
    months = per_month.select(
        F.col("order_month").alias("k"), F.format_string("Orders in %s: %d", "order_month", "orders").alias("line")
    )
    means = _means(_by_name(_merged(totals, "customer_id"), customers, "customer_id", "name")).select(
        F.col("name").alias("k"),
        F.concat(F.lit("Mean order of "), F.col("name"), F.lit(": "),
                 F.coalesce(two_decimals(F.col("mean_amount")), F.lit("n/a"))).alias("line"),
    )
    detail = (
        top.select(F.lit(1).alias("section"), F.col("k").cast("string").alias("k"), "line")
        .unionByName(months.select(F.lit(2).alias("section"), "k", "line"))
        .unionByName(means.select(F.lit(3).alias("section"), "k", "line"))
    )
    # Number the detail lines by (section, key) with a distributed sort: a
    # range-partitioned sort plus per-partition offsets, no single-task window.
    detail = number_lines(detail, ["section", "k"])
    return checkpointed(
        head.select(F.lit("summary").alias("report"), "line_no", "line")
        .unionByName(detail.select(F.lit("detail").alias("report"), "line_no", "line"))
    )


def write_sales_reports(lines: DataFrame, out_dir: str) -> None:
    for report in ("summary", "detail"):
        write_report(lines.where(F.col("report") == report), f"{out_dir}/{report}")


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return sales_orders(spark, base_dir), sales_customers(spark, base_dir), sales_products(spark, base_dir)


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_totals_of(sales_orders(spark, base_dir), sales_customers(spark, base_dir))


def product_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_totals_of(sales_orders(spark, base_dir), sales_products(spark, base_dir))


def revenue_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and order count per customer name (namesakes merge)."""
    return customer_totals(spark, base_dir).select("name", "revenue", "orders")


def revenue_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and order count per product name (products sharing a name merge)."""
    return product_totals(spark, base_dir).select("product_name", "revenue", "orders")


def customer_mean_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the non-null amounts per customer name."""
    return _means(customer_totals(spark, base_dir))


def monthly_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders per calendar month ``yyyy-MM``."""
    return monthly_of(sales_orders(spark, base_dir))


def category_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per product category and month."""
    orders = sales_orders(spark, base_dir).where(F.col("order_date").isNotNull())
    monthly = orders.groupBy("product_id", month_text("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    products = sales_products(spark, base_dir).select("product_id", "category")
    joined = monthly.join(products, "product_id", "left")
    return joined.groupBy("category", "order_month").agg(
        F.sum("orders").cast("bigint").alias("orders"), money_sum("revenue").alias("revenue")
    )


def top_orders(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` largest orders by amount (ties: smaller order id), with names."""
    return top_orders_of(*_inputs(spark, base_dir), n=n)


def sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row sales summary with the best customer and best-selling product."""
    orders, customers, products = _inputs(spark, base_dir)
    return summary_of(checkpointed(order_totals(orders, "customer_id", "product_id")), customers, products)


def sales_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales summary and detail sections, written as two text reports.

    Returns every line as ``(report, line_no, line)``.
    """
    lines = report_lines_of(*_inputs(spark, base_dir))
    write_sales_reports(lines, run_dir(spark, "sales_reports"))
    return lines


def number_lines(df: DataFrame, order: list[str]) -> DataFrame:
    """Add a 1-based ``line_no`` following ``order`` (a total order), without a global window."""
    from ledgerflow.operators.keys import consecutive_numbers

    return consecutive_numbers(df, order, "line_no", start=0)


# --- validation, extraction, gating and the whole ETL -------------------------------------------


def customer_rules() -> list[Rule]:
    return [not_null("customer_id"), not_null("name")]


def order_rules() -> list[Rule]:
    return [
        not_null("order_id"),
        not_null("customer_id"),
        not_null("product_id"),
        at_least("amount", 1, "amount_at_least_one"),
    ]


def validate_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the customer file, as stored: non-empty, no null ids or names."""
    return run_checks(read_table(spark, base_dir, "shop_customers"), customer_rules())


def validate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks of the order file, as stored: non-empty, no null ids, every amount at least 1."""
    return run_checks(read_table(spark, base_dir, "shop_orders"), order_rules())


def extract(df: DataFrame, path: str) -> DataFrame:
    """Copy ``df`` as CSV with a header to ``path``; returns the staged copy."""
    write_csv(df, path)
    return read_csv_typed(df.sparkSession, path, df.schema)


def extract_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage copies of the customer and order inputs and count the rows of each copy."""
    out = run_dir(spark, "extract")
    customers = extract(read_table(spark, base_dir, "shop_customers"), f"{out}/customers")
    orders = extract(read_table(spark, base_dir, "shop_orders"), f"{out}/orders")
    return customers.agg(F.lit("customers").alias("dataset"), F.count(F.lit(1)).alias("rows")).unionByName(
        orders.agg(F.lit("orders").alias("dataset"), F.count(F.lit(1)).alias("rows"))
    )


def quality_routes(customers: DataFrame, orders: DataFrame, fallback: str = "fallback") -> DataFrame:
    """Routes fit to process: customers when non-empty; orders when non-empty and
    some amount exceeds 1. A single fallback route when none passes."""
    c = customers.agg((F.count(F.lit(1)) > 0).alias("ok")).select(F.lit("customers").alias("route"), "ok")
    o = orders.agg(
        ((F.count(F.lit(1)) > 0) & (F.count_if(F.col("amount") > 1) > 0)).alias("ok")
    ).select(F.lit("orders").alias("route"), "ok")
    both = c.unionByName(o)
    passing = both.agg(F.collect_list(F.when(F.col("ok"), F.col("route"))).alias("routes"))
    chosen = F.when(F.size("routes") == 0, F.array(F.lit(fallback))).otherwise(F.col("routes"))
    return passing.select(F.explode(chosen).alias("route"))


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_routes(read_table(spark, base_dir, "shop_customers"), read_table(spark, base_dir, "shop_orders"))


CUSTOMER_ORDERS_COLUMNS = [
    "order_id", "customer_id", "product_id", "amount", "order_date", "name", "email", "join_date",
    "product", "total_spent", "order_month",
]


def customer_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, hot_from: DataFrame | None = None
) -> DataFrame:
    """Valid orders in the typed shape of the ``customer_orders`` table."""
    rich = enrich(orders, customers, products, hot_from)
    return rich.select(
        "order_id",
        "customer_id",
        "product_id",
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        "order_date",
        "name",
        "email",
        "join_date",
        F.col("product_name").alias("product"),
        F.col("amount").cast("decimal(10,2)").alias("total_spent"),
        month_number("order_date").alias("order_month"),
    )


def run_sales_etl(spark: SparkSession, base_dir: str, out_dir: str, strict: bool = True) -> DataFrame:
    """Validate, quarantine, extract, enrich, load and report.

    Writes under ``out_dir``: staged copies and their row counts
    (``extract/``), invalid orders and those too large for the table (``quarantine/``), the enriched CSV
    (``enriched/``), the typed ``customer_orders`` table
    (``customer_orders/``) and two text reports over the valid orders
    (``reports/``). Returns the loaded table.
    """
    from ledgerflow.operators.quality import ensure_passed

    raw_customers = read_table(spark, base_dir, "shop_customers")
    raw_orders = read_table(spark, base_dir, "shop_orders")
    if strict:
        ensure_passed(run_checks(raw_customers, []).unionByName(run_checks(raw_orders, [])))
    staged_customers = extract(raw_customers, f"{out_dir}/extract/customers")
    staged_orders = extract(raw_orders, f"{out_dir}/extract/orders")
    counts = staged_customers.agg(F.lit("customers").alias("dataset"), F.count(F.lit(1)).alias("rows")).unionByName(
        staged_orders.agg(F.lit("orders").alias("dataset"), F.count(F.lit(1)).alias("rows"))
    )
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/extract/counts")
    customers = raw_customers.dropDuplicates(["customer_id"])
    orders = raw_orders.dropDuplicates(["order_id"])
    products = sales_products(spark, base_dir)
    too_large = F.coalesce(F.abs("amount") >= 100_000_000, F.lit(False))
    rules = [*order_rules(), Rule("amount_fits_table", too_large)]
    offending_rows(orders, rules).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid = passing_rows(orders, rules)
    customer_orders(valid, customers, products, hot_from=raw_orders).write.mode("overwrite").parquet(
        f"{out_dir}/customer_orders"
    )
    stored = spark.read.parquet(f"{out_dir}/customer_orders")
    write_csv(stored, f"{out_dir}/enriched")
    reported = stored.select(*ORDER_COLUMNS)
    write_sales_reports(report_lines_of(reported, customers, products), f"{out_dir}/reports")
    return stored


def sales_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_sales_etl(spark, base_dir, run_dir(spark, "sales_etl"))


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

_DISTINCT_SALES = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM shop_customers)
"""

ENRICHED_ORDERS_SQL = _DISTINCT_SALES + """
SELECT o.order_id, o.customer_id, o.product_id, o.amount, o.order_date,
       c.name, c.email, c.join_date, p.product_name, p.category, p.base_price,
       o.amount AS total_spent, strftime(o.order_date, '%Y-%m') AS order_month
FROM o LEFT JOIN c USING (customer_id) LEFT JOIN shop_products p USING (product_id)
"""

REVENUE_BY_CUSTOMER_SQL = _DISTINCT_SALES + """
SELECT c.name, coalesce(sum(o.amount), 0)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
FROM o JOIN c USING (customer_id) WHERE c.name IS NOT NULL GROUP BY c.name
"""

REVENUE_BY_PRODUCT_SQL = _DISTINCT_SALES + """
SELECT p.product_name, coalesce(sum(o.amount), 0)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
FROM o JOIN shop_products p USING (product_id) WHERE p.product_name IS NOT NULL GROUP BY p.product_name
"""

CUSTOMER_MEAN_ORDER_SQL = _DISTINCT_SALES + """
SELECT c.name, avg(o.amount)::DOUBLE AS mean_amount
FROM o JOIN c USING (customer_id) WHERE c.name IS NOT NULL GROUP BY c.name
"""

MONTHLY_ORDERS_SQL = _DISTINCT_SALES + """
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS orders
FROM o WHERE order_date IS NOT NULL GROUP BY 1
"""

CATEGORY_MONTH_REVENUE_SQL = _DISTINCT_SALES + """
SELECT p.category, strftime(o.order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS orders,
       coalesce(sum(o.amount), 0)::DECIMAL(22,2) AS revenue
FROM o LEFT JOIN shop_products p USING (product_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""

TOP_ORDERS_SQL = _DISTINCT_SALES + """
SELECT (row_number() OVER (ORDER BY o.amount DESC, o.order_id))::INTEGER AS rank,
       o.order_id, o.order_date, c.name, p.product_name, o.amount
FROM o LEFT JOIN c USING (customer_id) LEFT JOIN shop_products p USING (product_id)
WHERE o.amount IS NOT NULL
ORDER BY o.amount DESC, o.order_id LIMIT 3
"""

SALES_SUMMARY_SQL = _DISTINCT_SALES + """,
t AS (SELECT count(*)::BIGINT AS total_orders, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total_revenue,
             avg(amount)::DOUBLE AS avg_order_value, count(DISTINCT customer_id)::BIGINT AS unique_customers,
             count(DISTINCT product_id)::BIGINT AS unique_products, count(product_id)::BIGINT AS total_products
      FROM o),
bc AS (SELECT c.name, coalesce(sum(o.amount), 0) AS s FROM o JOIN c USING (customer_id)
       WHERE c.name IS NOT NULL GROUP BY c.name ORDER BY s DESC, c.name LIMIT 1),
bp AS (SELECT p.product_name, coalesce(sum(o.amount), 0) AS s FROM o JOIN shop_products p USING (product_id)
       WHERE p.product_name IS NOT NULL GROUP BY p.product_name ORDER BY s DESC, p.product_name LIMIT 1)
SELECT t.*, (SELECT name FROM bc) AS top_customer, (SELECT s FROM bc)::DECIMAL(22,2) AS top_customer_spending,
       (SELECT product_name FROM bp) AS top_product, (SELECT s FROM bp)::DECIMAL(22,2) AS top_product_spending
FROM t
"""

VALIDATE_CUSTOMERS_SQL = """
WITH v AS (SELECT count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS id_null,
                  count(*) FILTER (WHERE name IS NULL) AS name_null FROM shop_customers)
SELECT k AS "check", CASE WHEN x = 0 THEN 'passed' ELSE 'failed' END AS status, x::BIGINT AS violations
FROM v, LATERAL (VALUES ('has_rows', CASE WHEN n = 0 THEN 1 ELSE 0 END),
                        ('customer_id_not_null', id_null), ('name_not_null', name_null)) AS t(k, x)
"""

VALIDATE_ORDERS_SQL = """
WITH v AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE order_id IS NULL) AS a,
                  count(*) FILTER (WHERE customer_id IS NULL) AS b,
                  count(*) FILTER (WHERE product_id IS NULL) AS c,
                  count(*) FILTER (WHERE amount IS NULL OR amount < 1) AS d FROM shop_orders)
SELECT k AS "check", CASE WHEN x = 0 THEN 'passed' ELSE 'failed' END AS status, x::BIGINT AS violations
FROM v, LATERAL (VALUES ('has_rows', CASE WHEN n = 0 THEN 1 ELSE 0 END), ('order_id_not_null', a),
                        ('customer_id_not_null', b), ('product_id_not_null', c), ('amount_at_least_one', d)) AS t(k, x)
"""

EXTRACT_COUNTS_SQL = """
SELECT 'customers' AS dataset, count(*)::BIGINT AS rows FROM shop_customers
UNION ALL SELECT 'orders', count(*)::BIGINT FROM shop_orders
"""

QUALITY_GATE_SQL = """
WITH r AS (
  SELECT 'customers' AS route WHERE (SELECT count(*) FROM shop_customers) > 0
  UNION ALL
  SELECT 'orders' WHERE (SELECT count(*) FILTER (WHERE amount > 1) FROM shop_orders) > 0)
SELECT route FROM r UNION ALL SELECT 'fallback' WHERE (SELECT count(*) FROM r) = 0
"""

CUSTOMER_ORDERS_SQL = _DISTINCT_SALES + """
SELECT o.order_id, o.customer_id, o.product_id, o.amount::DECIMAL(10,2) AS amount, o.order_date,
       c.name, c.email, c.join_date, p.product_name AS product, o.amount::DECIMAL(10,2) AS total_spent,
       (year(o.order_date) * 100 + month(o.order_date))::INTEGER AS order_month
FROM o LEFT JOIN c USING (customer_id) LEFT JOIN shop_products p USING (product_id)
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.product_id IS NOT NULL AND o.amount >= 1
"""
