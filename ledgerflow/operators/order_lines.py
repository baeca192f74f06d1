"""Typing and validating order lines landed from CSV files.

A landed line carries text for its time and amount. The order table wants
``timestamp_ntz`` and ``decimal(12,2)``, a non-null customer and a status of at
most 50 characters. ``parse_order_lines`` reads every line once and records the
first rule it breaks, so staging, quarantine, strict loads and the audits all
share one narrow, code-generated projection of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import MAX_STATUS_LENGTH, lenient_timestamp, parse_amount
from ledgerflow.session import dealt_out

# Rules of the order table, in the order a line is checked against them.
RULE_ORDER = ("order_ts", "customer_id", "amount", "status")
ORDER_COLUMNS = ["order_id", "order_ts", "customer_id", "amount", "status"]


def parse_order_lines(feed: DataFrame, filtered: bool = False) -> DataFrame:
    """Typed order lines plus ``reason``, the first rule a line breaks (NULL when valid).

    Output: order_id, order_ts (timestamp_ntz), customer_id, amount (decimal(12,2)),
    status (as given), batch_file, reason.

    Spark moves a filter on the result below the parsing, which then happens twice. With ``filtered`` each line is
    parsed exactly once; without it, values that nobody reads are not parsed at all.
    """
    parsed = F.struct(lenient_timestamp("order_ts").alias("order_ts"), parse_amount("amount").alias("amount"))
    if filtered:
        # The rows of a generator have their values already when a filter sees them.
        typed = feed.select("order_id", "customer_id", "status", "batch_file", F.inline_outer(F.array(parsed)))
    else:
        typed = feed.withColumns({"order_ts": lenient_timestamp("order_ts"), "amount": parse_amount("amount")})
    return typed.select(*ORDER_COLUMNS, "batch_file").withColumn("reason", first_broken_rule())


def first_broken_rule() -> Column:
    """Name of the first rule a typed line breaks, or NULL."""
    return (
        F.when(F.col("order_ts").isNull(), F.lit("order_ts"))
        .when(F.col("customer_id").isNull(), F.lit("customer_id"))
        .when(F.col("amount").isNull(), F.lit("amount"))
        .when(F.length("status") > MAX_STATUS_LENGTH, F.lit("status"))
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that can enter the order table."""
    return parsed.where(F.col("reason").isNull())


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def counted_orders(parsed: DataFrame) -> DataFrame:
    """One row per order id, for reports over landed orders.

    An order counts once, with the values of its line in the smallest batch
    file where both the time and the amount read; orders without such a line
    are left out. The customer may be NULL.

    Readability leads the ordering inside the aggregate (unreadable lines sort
    last) and is filtered on the result, so the parse runs once per line
    instead of once in a pushed-down filter and again in the projection.
    """
    unreadable = (F.col("order_ts").isNull() | F.col("amount").isNull()).alias("_unreadable")
    pick = F.min(
        F.struct(unreadable, "batch_file", "order_ts", "amount", "customer_id", "status")
    ).alias("_pick")
    first = dealt_out(parsed, "order_id").groupBy("order_id").agg(pick).where(~F.col("_pick._unreadable"))
    return first.select(
        "order_id",
        *[F.col(f"_pick.{c}").alias(c) for c in ("batch_file", "order_ts", "amount", "customer_id", "status")],
    )
