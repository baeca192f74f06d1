"""Reports, checks and staging over the landed order feed.

``order_feed`` holds every line of every landed CSV file, values still text,
with the file name in ``batch_file``. Lines are read once through
``parse_order_lines``; reports that count orders (not lines) take each order
once, from the smallest file where its time and amount read.

Grouping by file is free of skew (files hold a bounded number of lines).
Grouping by customer meets a customer that holds a large share of lines; all
such aggregations are algebraic and combine partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.parsing import landed_at
from ledgerflow.operators.aggregates import approx_numeric_profile as approx_profile
from ledgerflow.operators.aggregates import numeric_profile as exact_profile
from ledgerflow.operators.aggregates import top_k
from ledgerflow.operators.order_lines import counted_orders, invalid_lines, parse_order_lines, valid_lines
from ledgerflow.session import dealt_out, run_dir
from ledgerflow.sources.csv import read_csv_typed, write_csv
from ledgerflow.sources.tables import read_table

LATE_AFTER_SECONDS = 3600
MICROS = 1_000_000


def feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed")


def parsed_feed(spark: SparkSession, base_dir: str, filtered: bool = False) -> DataFrame:
    """Landed lines with typed values and, where a line is invalid, the reason (see :func:`parse_order_lines`)."""
    return parse_order_lines(feed(spark, base_dir), filtered)


def orders_of_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed order once (see :func:`counted_orders`)."""
    return counted_orders(parsed_feed(spark, base_dir))


# --- line-level reports -------------------------------------------------------------------------


def status_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per distinct non-null status, exactly as stored."""
    lines = feed(spark, base_dir).where(F.col("status").isNotNull())
    return lines.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def batch_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: landing time from its name, lines, distinct orders, missing statuses, id range."""
    stats = feed(spark, base_dir).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("null_status"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
    )
    return stats.select(
        "batch_file", landed_at("batch_file").alias("landed_at"), "lines", "orders", "null_status",
        "min_order_id", "max_order_id",
    )


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, lines stamped more than an hour before the file landed, and the worst lateness."""
    lines = parsed_feed(spark, base_dir).select("batch_file", "order_ts")
    late_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), landed_at("batch_file"))
    late = lines.select("batch_file", late_us.alias("late_us")).where(
        F.col("late_us") > LATE_AFTER_SECONDS * MICROS
    )
    agg = late.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("late_us").alias("max_us")
    )
    return agg.select(
        "batch_file", "late_lines", F.floor(F.col("max_us") / F.lit(MICROS)).cast("bigint").alias("max_late_seconds")
    )


def _repeated_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (order, file) of orders on two or more lines, all files of an order in one task.

    Most orders have a single line. They are dropped after one sort by order id, so that no table of all orders has to fit a task's memory.
    """
    lines = dealt_out(feed(spark, base_dir).select("order_id", "batch_file"), "order_id")
    counted = lines.withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    return counted.where(F.col("lines") >= 2).groupBy("order_id", "batch_file").agg(F.count(F.lit(1)).alias("n"))


def resent_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders landed in two or more files, with the first and last file by name."""
    per = _repeated_per_file(spark, base_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("files"), F.min("batch_file").alias("first_file"), F.max("batch_file").alias("last_file")
    )
    return per.where(F.col("files") >= 2)


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids on two or more landed lines, with line and distinct-file counts."""
    return _repeated_per_file(spark, base_dir).groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("files")
    )


def first_lines(lines: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` lines of every file by order id, with their position.

    A per-file top-k: the row-number filter lets Spark keep only ``rows`` lines
    per file in each task before the shuffle.
    """
    w = Window.partitionBy("batch_file").orderBy("order_id")
    numbered = lines.withColumn("pos", F.row_number().over(w).cast("int"))
    return numbered.where(F.col("pos") <= rows)


def preview_batch(spark: SparkSession, base_dir: str, rows: int = 5) -> DataFrame:
    """The first ``rows`` lines of every landed file by order id, values as stored."""
    return first_lines(feed(spark, base_dir), rows).select(
        "batch_file", "pos", "order_id", "order_ts", "customer_id", "amount", "status"
    )


def time_range(parsed: DataFrame) -> DataFrame:
    """Per file: lines, lines whose time reads, earliest and latest time."""
    return parsed.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_ts").alias("parsed"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    )


def timestamp_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: lines, lines whose time reads, earliest and latest time."""
    return time_range(parsed_feed(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of order_id, customer_id and amount over all lines."""
    return exact_profile(parsed_feed(spark, base_dir), ["order_id", "customer_id", "amount"])


def approx_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`numeric_profile` with sketch-based quartiles."""
    return approx_profile(parsed_feed(spark, base_dir), ["order_id", "customer_id", "amount"])


def file_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric profile of each landed file (the preview a load shows per file).

    Per file and column (order_id, customer_id, amount): count, mean, sample
    std, min, exact quartiles (linear interpolation) and max; one group is one
    file, so each exact-quartile state is bounded by a file's size.
    """
    from ledgerflow.operators.aggregates import grouped_numeric_profile

    return grouped_numeric_profile(parsed_feed(spark, base_dir), "batch_file", ["order_id", "customer_id", "amount"])


# --- validation and staging ---------------------------------------------------------------------


def strict_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, invalid lines, and whether the whole file can load."""
    per = parsed_feed(spark, base_dir).groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad_lines")
    )
    return per.withColumn("loadable", F.col("bad_lines") == 0)


def stage_feed_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid line in the order table's types, with its file."""
    return valid_lines(parsed_feed(spark, base_dir, filtered=True)).select(
        "order_id", "order_ts", "customer_id", "amount", "status", "batch_file"
    )


def quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return invalid_lines(parsed_feed(spark, base_dir, filtered=True)).select("order_id", "batch_file", "reason")


def quarantine_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid lines with the first rule they break, written to a quarantine table and read back."""
    path = f"{run_dir(spark, 'quarantine')}/order_lines"
    quarantined_lines(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CONSTRAINT_RULES = [
    "order_ts_not_null", "customer_id_not_null", "amount_not_null", "status_max_50", "order_id_unique_in_file",
]


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines breaking each constraint of the order table; every rule appears.

    One two-level aggregation: per (file, order) the line count and rule
    counts (map-side combined), then totals, where a repeated id in a file
    counts all of its lines.
    """
    p = parsed_feed(spark, base_dir)
    per_key = p.groupBy("batch_file", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_ts").isNull()).alias("a"),
        F.count_if(F.col("customer_id").isNull()).alias("b"),
        F.count_if(F.col("amount").isNull()).alias("c"),
        F.count_if(F.length("status") > 50).alias("d"),
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(r) for x, r in zip("abcd", CONSTRAINT_RULES)],
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias(CONSTRAINT_RULES[4]),
    )
    entries = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("lines")) for r in CONSTRAINT_RULES])
    return totals.select(F.inline(entries))


def csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed lines written as UTF-8 CSV with a header, then read back with their schema."""
    lines = feed(spark, base_dir)
    path = write_csv(lines, f"{run_dir(spark, 'feed_csv')}/csv")
    return read_csv_typed(spark, path, lines.schema)


# --- order-level reports ------------------------------------------------------------------------


def daily_order_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and distinct customers per calendar day of order time."""
    orders = orders_of_feed(spark, base_dir)
    return orders.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = orders_of_feed(spark, base_dir).where(F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.sum("amount").cast("decimal(22,2)").alias("revenue"),
    )


def customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, first and last order time, total amount."""
    return _per_customer(spark, base_dir)


def top_feed_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue over landed orders (ties: smaller id)."""
    per = _per_customer(spark, base_dir)
    top = top_k(per, k, [F.desc("revenue"), F.asc("customer_id")])
    return top.select("rank", "customer_id", "revenue", "orders")


def feed_revenue_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and orders of landed orders per customer name.

    Orders are summed per customer id before the join, so the join sees one
    row per customer instead of one per order.
    """
    per = _per_customer(spark, base_dir).select("customer_id", "orders", "revenue")
    names = (
        read_table(spark, base_dir, "shop_customers").dropDuplicates(["customer_id"]).select("customer_id", "name")
    )
    joined = per.join(names, "customer_id").where(F.col("name").isNotNull())
    return joined.groupBy("name").agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders")
    )


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each day of order time and each day on which files brought orders of it: what they added, and the revenue known by then.

    An order counts once, from the smallest file where it reads. Files whose name holds no landing time are left out.
    """
    named = parsed_feed(spark, base_dir).where(landed_at("batch_file").isNotNull())
    added = counted_orders(named).groupBy(
        F.to_date("order_ts").alias("day"), F.to_date(landed_at("batch_file")).alias("landed_day")
    ).agg(F.count(F.lit(1)).alias("orders_added"), F.sum("amount").cast("decimal(22,2)").alias("revenue_added"))
    known = F.sum("revenue_added").over(Window.partitionBy("day").orderBy("landed_day").rowsBetween(Window.unboundedPreceding, 0))
    return added.withColumn("revenue_known", known.cast("decimal(22,2)"))


def feed_unknown_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed orders whose customer is missing from the customer master, per customer id.

    Each order counts once (as in the other order-level reports). Orders are
    summed per customer id before the anti-join with the master's keys.
    """
    per = _per_customer(spark, base_dir).select("customer_id", "orders", "revenue")
    master = read_table(spark, base_dir, "shop_customers").select("customer_id")
    return per.join(master, "customer_id", "left_anti")


def status_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """How raw status spellings map onto clean statuses (trimmed, upper case).

    One row per clean status: the number of distinct raw spellings and of lines.
    """
    lines = feed(spark, base_dir).where(F.col("status").isNotNull())
    per_raw = lines.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy(F.upper(F.trim("status")).alias("clean_status")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").cast("bigint").alias("lines")
    )


# --- approximate reports ------------------------------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day of order time (HyperLogLog++, relative error ~``rsd``)."""
    lines = parsed_feed(spark, base_dir).where(
        F.col("order_ts").isNotNull() & F.col("customer_id").isNotNull()
    )
    return lines.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_est")
    )


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of order amounts from a bounded-size sketch (rank error about 1/accuracy)."""
    orders = orders_of_feed(spark, base_dir)
    probs = [0.25, 0.5, 0.75]
    q = orders.agg(F.percentile_approx("amount", probs, accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("qs").alias("amount"))
    return q.where(F.col("qs").isNotNull()).select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("amount").cast("decimal(12,2)").alias("amount")
    )


def approx_top_customers(spark: SparkSession, base_dir: str, share: float = 0.05) -> DataFrame:
    """Customers holding at least ``share`` of the lines with a customer.

    Line counts per customer combine map-side, so even a customer with a third
    of all lines costs one partial count per task; the threshold comes from the
    one-row total, joined by broadcast.
    """
    lines = feed(spark, base_dir).where(F.col("customer_id").isNotNull())
    per = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines_est"))
    total = lines.agg(F.count(F.lit(1)).alias("n"))
    hot = per.join(F.broadcast(total), F.col("lines_est") >= F.col("n") * F.lit(share))
    return hot.select("customer_id", "lines_est")


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

PARSED_FEED_SQL = r"""
WITH p AS (
  SELECT order_id, customer_id, status, batch_file,
         CASE WHEN regexp_matches(order_ts,
                '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?([+]00:00|Z)?$')
              THEN try_cast(regexp_replace(order_ts, '([+]00:00|Z)$', '') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN try_cast(round(try_cast(amount AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS amt
  FROM order_feed),
v AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'order_ts' WHEN customer_id IS NULL THEN 'customer_id'
                 WHEN amt IS NULL THEN 'amount' WHEN length(status) > 50 THEN 'status' END AS reason
  FROM p),
c AS (
  SELECT DISTINCT ON (order_id) order_id, ts, amt, customer_id, status, batch_file
  FROM p WHERE ts IS NOT NULL AND amt IS NOT NULL ORDER BY order_id, batch_file)
"""

_LANDED_AT_SQL = r"""CASE WHEN regexp_matches(batch_file, '^orders_[0-9]{8}_[0-9]{6}[.]csv$')
  THEN try_cast(regexp_replace(batch_file, '^orders_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})[.]csv$',
       '\1-\2-\3 \4:\5:\6') AS TIMESTAMP) END"""

STATUS_FREQUENCY_SQL = """
SELECT status, count(*)::BIGINT AS lines FROM order_feed WHERE status IS NOT NULL GROUP BY status
"""

BATCH_FILE_STATS_SQL = f"""
SELECT batch_file, {_LANDED_AT_SQL} AS landed_at, count(*)::BIGINT AS lines,
       count(DISTINCT order_id)::BIGINT AS orders, count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_status,
       min(order_id) AS min_order_id, max(order_id) AS max_order_id
FROM order_feed GROUP BY batch_file
"""

LATE_ROWS_REPORT_SQL = PARSED_FEED_SQL + f""",
l AS (SELECT batch_file, epoch_us({_LANDED_AT_SQL}) - epoch_us(ts) AS late_us FROM p)
SELECT batch_file, count(*)::BIGINT AS late_lines, (max(late_us) // 1000000)::BIGINT AS max_late_seconds
FROM l WHERE late_us > 3600000000 GROUP BY batch_file
"""

RESENT_ROWS_REPORT_SQL = """
SELECT order_id, count(DISTINCT batch_file)::BIGINT AS files, min(batch_file) AS first_file, max(batch_file) AS last_file
FROM order_feed GROUP BY order_id HAVING count(DISTINCT batch_file) >= 2
"""

DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*)::BIGINT AS lines, count(DISTINCT batch_file)::BIGINT AS files
FROM order_feed GROUP BY order_id HAVING count(*) >= 2
"""

PREVIEW_BATCH_SQL = """
SELECT batch_file, pos, order_id, order_ts, customer_id, amount, status FROM (
  SELECT *, (row_number() OVER (PARTITION BY batch_file ORDER BY order_id))::INTEGER AS pos FROM order_feed)
WHERE pos <= 5
"""

TIMESTAMP_RANGE_SQL = PARSED_FEED_SQL + """
SELECT batch_file, count(*)::BIGINT AS lines, count(ts)::BIGINT AS parsed, min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY batch_file
"""

NUMERIC_PROFILE_SQL = PARSED_FEED_SQL + """,
l AS (SELECT 'order_id' AS col, order_id::DOUBLE AS x FROM p UNION ALL
      SELECT 'customer_id', customer_id::DOUBLE FROM p UNION ALL
      SELECT 'amount', amt::DOUBLE FROM p)
SELECT col AS "column", count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM l GROUP BY col
"""

STRICT_BATCH_LOAD_SQL = PARSED_FEED_SQL + """
SELECT batch_file, count(*)::BIGINT AS lines, count(reason)::BIGINT AS bad_lines, count(reason) = 0 AS loadable
FROM v GROUP BY batch_file
"""

STAGE_FEED_TYPED_SQL = PARSED_FEED_SQL + """
SELECT order_id, ts AS order_ts, customer_id, amt AS amount, status, batch_file FROM v WHERE reason IS NULL
"""

QUARANTINE_FEED_ROWS_SQL = PARSED_FEED_SQL + """
SELECT order_id, batch_file, reason FROM v WHERE reason IS NOT NULL
"""

CONSTRAINT_VIOLATIONS_SQL = PARSED_FEED_SQL + """,
d AS (SELECT *, count(*) OVER (PARTITION BY batch_file, order_id) AS n FROM p)
SELECT rule, lines::BIGINT AS lines FROM (
  SELECT 'order_ts_not_null' AS rule, count(*) FILTER (WHERE ts IS NULL) AS lines FROM d UNION ALL
  SELECT 'customer_id_not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM d UNION ALL
  SELECT 'amount_not_null', count(*) FILTER (WHERE amt IS NULL) FROM d UNION ALL
  SELECT 'status_max_50', count(*) FILTER (WHERE length(status) > 50) FROM d UNION ALL
  SELECT 'order_id_unique_in_file', count(*) FILTER (WHERE n > 1) FROM d)
"""

CSV_ROUNDTRIP_SQL = "SELECT * FROM order_feed"

DAILY_ORDER_STATS_SQL = PARSED_FEED_SQL + """
SELECT ts::DATE AS day, count(*)::BIGINT AS orders, sum(amt)::DECIMAL(22,2) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM c GROUP BY 1
"""

CUSTOMER_ORDER_HISTORY_SQL = PARSED_FEED_SQL + """
SELECT customer_id, count(*)::BIGINT AS orders, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(amt)::DECIMAL(22,2) AS revenue
FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

TOP_FEED_CUSTOMERS_SQL = PARSED_FEED_SQL + """,
g AS (SELECT customer_id, sum(amt)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
      FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INTEGER AS rank, customer_id, revenue, orders
FROM g ORDER BY revenue DESC, customer_id LIMIT 10
"""

FEED_REVENUE_BY_NAME_SQL = PARSED_FEED_SQL + """,
k AS (SELECT DISTINCT * FROM shop_customers)
SELECT k.name, sum(c.amt)::DECIMAL(22,2) AS revenue, count(*)::BIGINT AS orders
FROM c JOIN k USING (customer_id) WHERE k.name IS NOT NULL GROUP BY k.name
"""

FEED_UNKNOWN_CUSTOMERS_SQL = PARSED_FEED_SQL + """
SELECT customer_id, count(*)::BIGINT AS orders, sum(amt)::DECIMAL(22,2) AS revenue
FROM c WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
"""

STATUS_VARIANTS_SQL = """
SELECT upper(trim(status)) AS clean_status, count(DISTINCT status)::BIGINT AS variants, count(*)::BIGINT AS lines
FROM order_feed WHERE status IS NOT NULL GROUP BY 1
"""

FILE_NUMERIC_PROFILE_SQL = PARSED_FEED_SQL + """,
l AS (SELECT batch_file, 'order_id' AS col, order_id::DOUBLE AS x FROM p UNION ALL
      SELECT batch_file, 'customer_id', customer_id::DOUBLE FROM p UNION ALL
      SELECT batch_file, 'amount', amt::DOUBLE FROM p)
SELECT batch_file, col AS "column", count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(d) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT *, x - min(x) OVER (PARTITION BY batch_file, col) AS d FROM l) GROUP BY batch_file, col
"""

REVENUE_RESTATEMENTS_SQL = PARSED_FEED_SQL + f""",
o AS (SELECT DISTINCT ON (order_id) ts::DATE AS day, ({_LANDED_AT_SQL})::DATE AS landed_day, amt FROM v
      WHERE ts IS NOT NULL AND amt IS NOT NULL AND ({_LANDED_AT_SQL}) IS NOT NULL ORDER BY order_id, batch_file),
g AS (SELECT day, landed_day, count(*) AS orders_added, sum(amt) AS revenue_added FROM o GROUP BY day, landed_day)
SELECT *, sum(revenue_added) OVER (PARTITION BY day ORDER BY landed_day) AS revenue_known FROM g
"""
