"""What landed files hold: the types their columns allow, and columns that suddenly went bad."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import lenient_timestamp
from ledgerflow.operators.keys import consecutive_numbers
from ledgerflow.operators.order_lines import parse_order_lines
from ledgerflow.plans import feed as feed_plans
from ledgerflow.sources.csv import read_landed_csv

# Texts that stand for a missing value in files from elsewhere.
MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Types in the order in which they are tried, each with its bit.
TYPE_BITS = {"integer": 1, "number": 2, "timestamp": 4}
CHECKED = ["order_ts", "customer_id", "amount", "status"]


def fitting_types(value: Column, missing: tuple[str, ...]) -> Column:
    """The types that a text fits, as bits; null where the value is missing.

    A whole number is a number too, and neither reads as a time, so the first pattern that fits settles a value.
    """
    integer, number, timestamp = TYPE_BITS.values()
    return (
        F.when(value.isin(*missing), None)
        .when(value.rlike(r"^[+-]?[0-9]+\z"), F.when(value.try_cast("bigint").isNotNull(), integer | number).otherwise(number))
        .when(value.rlike(r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"), number)
        .when(lenient_timestamp(value).isNotNull(), timestamp)
        .when(value.isNotNull(), 0)
    )


def file_column_types(spark: SparkSession, landing_dir: str, names: list[str], missing: tuple[str, ...] = MISSING) -> DataFrame:
    """The type that all values of a column allow, for each landed CSV file and column.

    Returns ``batch_file``, ``position`` (from 1), ``column``, ``present`` (values that aren't missing) and ``inferred_type``:
    integer, number, timestamp or text, or null where no value is present. Each value has the set of types it fits as bits,
    and the column's set is what all of them share, so one pass with partial aggregation reads every value.
    """
    lines = read_landed_csv(spark, landing_dir, names)
    # Both aggregates of a column read its bits, which are worked out once for each value before the grouping.
    bits = lines.select("batch_file", *[fitting_types(F.col(name), missing).alias(f"b{p}") for p, name in enumerate(names, 1)])
    shared = [c for p in range(1, len(names) + 1) for c in (F.count(f"b{p}").alias(f"n{p}"), F.bit_and(f"b{p}").alias(f"b{p}"))]
    rows = [
        F.struct(F.lit(p).alias("position"), F.lit(name).alias("column"), F.col(f"n{p}").alias("present"), F.col(f"b{p}").alias("bits"))
        for p, name in enumerate(names, 1)
    ]
    inferred = F.coalesce(*[F.when(F.col("bits").bitwiseAND(bit) > 0, t) for t, bit in TYPE_BITS.items()], F.when(F.col("present") > 0, "text"))
    return bits.groupBy("batch_file").agg(*shared).select("batch_file", F.inline(F.array(*rows))).select(
        "batch_file", "position", "column", "present", inferred.alias("inferred_type")
    )


def feed_drift_alerts(spark: SparkSession, base_dir: str, before: int = 20, factor: int = 2) -> DataFrame:
    """Files whose share of unusable values in a column is more than ``factor`` times that of the ``before`` files before them.

    A value is unusable if a time or an amount doesn't read, or a customer or a status is missing. Shares are compared as whole
    numbers. Each file hands its counts on to the files after it, so that no task has to see all files in a row.
    """
    bad = [F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in CHECKED]
    counts = parse_order_lines(feed_plans.feed(spark, base_dir)).groupBy("batch_file").agg(F.count(F.lit(1)).alias("lines"), *bad)
    files = consecutive_numbers(counts, ["batch_file"], "place")
    later = files.select(F.explode(F.sequence(F.col("place") + 1, F.col("place") + before)).alias("place"), "lines", *CHECKED)
    usual = later.groupBy("place").agg(*[F.sum(c).alias(f"usual_{c}") for c in ("lines", *CHECKED)])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("bad"), F.col(f"usual_{c}").alias("usual_bad")) for c in CHECKED]
    columns = files.join(usual, "place").select("batch_file", "lines", "usual_lines", F.inline(F.array(*rows)))
    return columns.where(F.col("bad") * F.col("usual_lines") > factor * F.col("usual_bad") * F.col("lines")).select(
        "batch_file", "column", "lines", "bad", (F.col("bad") / F.col("lines")).alias("share"),
        (F.col("usual_bad") / F.col("usual_lines")).alias("usual_share"),
    )


FEED_DRIFT_ALERTS_SQL = feed_plans.PARSED_FEED_SQL + """,
f AS (SELECT batch_file, count(*) AS lines, count(*) - count(ts) AS order_ts, count(*) - count(customer_id) AS customer_id,
             count(*) - count(amt) AS amount, count(*) - count(status) AS status FROM v GROUP BY batch_file),
u AS (UNPIVOT f ON order_ts, customer_id, amount, status INTO NAME "column" VALUE bad),
w AS (SELECT *, sum(lines) OVER p AS usual_lines, sum(bad) OVER p AS usual_bad FROM u
      WINDOW p AS (PARTITION BY "column" ORDER BY batch_file ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT batch_file, "column", lines, bad, bad / lines AS share, usual_bad / usual_lines AS usual_share
FROM w WHERE bad * usual_lines > 2 * usual_bad * lines
"""
