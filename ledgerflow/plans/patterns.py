"""Patterns in the sales orders: products bought together, unusual amounts, returning and lapsed customers.

One customer holds a tenth of the orders. Orders are therefore counted per customer and product, day or month first, which
combines before the shuffle and leaves few rows for any customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import month_text
from ledgerflow.operators.keys import consecutive_numbers
from ledgerflow.session import checkpointed
from ledgerflow.sources.tables import read_table


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of catalogue products with the customers who bought both, and ``lift``: how far they exceed chance.

    A customer counts once for a product, so that nobody has more rows than the catalogue has products.
    """
    products = read_table(spark, base_dir, "shop_products").select("product_id")
    orders = read_table(spark, base_dir, "shop_orders").select("customer_id", "product_id").where("customer_id IS NOT NULL")
    # Written down, so that the join below starts from plain shuffles, which Spark can split for a customer with many products.
    bought = checkpointed(orders.join(products, "product_id", "left_semi").distinct())
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.select("customer_id").distinct().count()
    one, other = (bought.select("customer_id", F.col("product_id").alias(p)) for p in ("product_a", "product_b"))
    pairs = one.join(other, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    for p in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{p}"), F.col("buyers").alias(f"buyers_{p}")), f"product_{p}")
    lift = F.col("customers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "customers", lift.alias("lift"))


def order_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose amount lies more than 1.5 quartile distances outside the quartiles of their product.

    All orders are numbered by product and amount at once. A quartile is then what stands at one or two known
    numbers, whatever the product's share of the orders, and the bounds are exact decimals.
    """
    orders = read_table(spark, base_dir, "shop_orders").distinct().where("product_id IS NOT NULL AND amount IS NOT NULL")
    numbered = consecutive_numbers(orders.select("order_id", "product_id", "amount"), ["product_id", "amount", "order_id"], "number")
    products = numbered.groupBy("product_id").agg(F.min("number").alias("first"), F.max("number").alias("last"))

    def places(quartile: int) -> list[Column]:
        """The two orders around a quartile, with weights that add up to 4."""
        steps = (F.col("last") - F.col("first")) * quartile
        at, rest = F.col("first") + F.floor(steps / 4), steps % 4
        place = lambda number, weight: F.struct(F.lit(quartile).alias("quartile"), number.alias("number"), weight.alias("weight"))
        return [place(at, 4 - rest), place(at + 1, rest)]

    wanted = products.select("product_id", F.inline(F.array(*places(1), *places(3)))).where("weight > 0")
    found = wanted.join(numbered.select("number", "amount"), "number")
    fourfold = lambda q: F.sum(F.when(F.col("quartile") == q, F.col("amount") * F.col("weight").cast("int"))).cast("decimal(15,2)")
    quartiles = found.groupBy("product_id").agg(fourfold(1).alias("q1"), fourfold(3).alias("q3"))
    # low = q1 - 1.5 * (q3 - q1) and high = q3 + 1.5 * (q3 - q1), from four times the quartiles.
    near, far = F.lit("0.625").cast("decimal(4,3)"), F.lit("0.375").cast("decimal(4,3)")
    bounds = quartiles.select(
        "product_id", (F.col("q1") * near - F.col("q3") * far).cast("decimal(18,5)").alias("low"),
        (F.col("q3") * near - F.col("q1") * far).cast("decimal(18,5)").alias("high"),
    )
    return numbered.join(bounds, "product_id").where("amount < low OR amount > high").select("order_id", "product_id", "amount", "low", "high")


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and revenue by the month of the customers' first order and the months since."""
    orders = read_table(spark, base_dir, "shop_orders").distinct().where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    months = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    return (
        months.withColumn("first", first)
        .groupBy(month_text("first").alias("cohort"), since.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    )


def lapsed_customers(spark: SparkSession, base_dir: str, reporting_day: dt.date | None = None) -> DataFrame:
    """Customers without an order for longer than ever between two of their order days, by ``reporting_day``.

    The default day is that of the latest order. Later orders don't count.
    """
    orders = read_table(spark, base_dir, "shop_orders").where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    today = F.lit(reporting_day or orders.agg(F.max("order_date")).first()[0]).cast("date")
    days = orders.where(F.col("order_date") <= today).select("customer_id", "order_date").distinct()
    gap = F.date_diff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    customers = days.withColumn("gap", gap).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.max("order_date").alias("last_order"), F.max("gap").alias("longest_gap")
    )
    return customers.withColumn("silent_days", F.date_diff(today, "last_order")).where("silent_days > longest_gap")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM shop_orders
           WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM shop_products)),
n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT p.*, customers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM b) / (s.buyers::DOUBLE * t.buyers) AS lift
FROM p JOIN n s ON s.product_id = product_a JOIN n t ON t.product_id = product_b
"""

# In whole cents and quarters of them, so that nothing is rounded.
ORDER_AMOUNT_OUTLIERS_SQL = """
WITH o AS (SELECT *, (amount * 100)::BIGINT AS cents, row_number() OVER (PARTITION BY product_id ORDER BY amount) - 1 AS k,
                  count(*) OVER (PARTITION BY product_id) - 1 AS n
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE product_id IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT product_id,
        sum(CASE WHEN k = n // 4 THEN cents * (4 - n % 4) WHEN k = n // 4 + 1 THEN cents * (n % 4) END) AS q1,
        sum(CASE WHEN k = 3 * n // 4 THEN cents * (4 - 3 * n % 4) WHEN k = 3 * n // 4 + 1 THEN cents * (3 * n % 4) END) AS q3
      FROM o GROUP BY product_id),
b AS (SELECT product_id, 5 * q1 - 3 * q3 AS low, 5 * q3 - 3 * q1 AS high FROM q)
SELECT order_id, product_id, amount, (low / 800)::DECIMAL(18,5) AS low, (high / 800)::DECIMAL(18,5) AS high
FROM o JOIN b USING (product_id) WHERE cents * 8 < low OR cents * 8 > high
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM o GROUP BY customer_id)
SELECT strftime(first, '%Y-%m') AS cohort, date_diff('month', date_trunc('month', first), date_trunc('month', order_date))::INT AS months_after,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0) AS revenue
FROM o JOIN f USING (customer_id) GROUP BY ALL
"""

LAPSED_CUSTOMERS_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_date FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM o),
c AS (SELECT customer_id, count(*) AS order_days, max(order_date) AS last_order, max(gap)::INT AS longest_gap,
             ((SELECT max(order_date) FROM o) - max(order_date))::INT AS silent_days FROM g GROUP BY customer_id)
SELECT * FROM c WHERE silent_days > longest_gap
"""
