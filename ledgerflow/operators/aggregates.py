"""Aggregations: numeric profiles, exact and approximate quantiles, ranked top-k.

Exact quantiles are computed without gathering a column on one task (which
the built-in ``percentile`` aggregate does for a global aggregation): the
values are first counted per distinct value (map-side combined, so a value
held by a third of the rows is one row), then range-partitioned and sorted;
a running count inside each partition plus the total of the partitions before
it gives each distinct value its rank interval, and the few values at the
wanted ranks are picked with a join against a tiny table of target ranks.
Quartiles interpolate linearly between order statistics, as ``describe`` does.

Approximate profiles use ``percentile_approx``, whose per-task sketch has a
fixed size set by its accuracy, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import dealt_out

PROFILE_COLUMNS = ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stack ``columns`` into ``(column, value)`` rows of doubles, NULLs dropped."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(entries)).where(F.col("value").isNotNull())


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min and max per column, from one scan."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def exact_quantiles(df: DataFrame, columns: list[str], probs=QUARTILES) -> DataFrame:
    """Linear-interpolation quantiles per column: one row ``(column, p, value)`` per probability."""
    spark = df.sparkSession
    from ledgerflow.session import run_dir

    run_dir(spark, "quantiles")
    counts = long_values(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = (
        counts.repartitionByRange("column", "value")
        .sortWithinPartitions("column", "value")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    # Per (partition, column) totals: at most partitions x columns rows.
    sizes = ranged.groupBy("_pid", "column").agg(F.sum("n").alias("_size"))
    before = Window.partitionBy("column").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "column", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    totals = sizes.groupBy("column").agg(F.sum("_size").alias("total"))
    running = Window.partitionBy("_pid", "column").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranks = (
        ranged.join(F.broadcast(offsets), ["_pid", "column"])
        .withColumn("hi", F.col("_offset") + F.sum("n").over(running))
        .withColumn("lo", F.col("hi") - F.col("n"))
        .select("column", "value", "lo", "hi")
    )
    # Target ranks (1-based) around h = p * (total - 1): at most 2 per column and probability.
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = (
        totals.select("column", "total", F.explode(probs_arr).alias("p"))
        .withColumn("h", F.col("p") * (F.col("total") - 1))
        .withColumn("k_lo", F.floor("h").cast("bigint") + 1)
        .withColumn("k_hi", F.ceil("h").cast("bigint") + 1)
        .withColumn("frac", F.col("h") - F.floor("h"))
    )
    wanted = targets.select("column", F.explode(F.array_distinct(F.array("k_lo", "k_hi"))).alias("k")).distinct()
    picked = ranks.join(
        F.broadcast(wanted),
        (ranks["column"] == wanted["column"]) & (wanted["k"] > ranks["lo"]) & (wanted["k"] <= ranks["hi"]),
    ).select(ranks["column"], wanted["k"], ranks["value"])
    lo = picked.select("column", F.col("k").alias("k_lo"), F.col("value").alias("v_lo"))
    hi = picked.select("column", F.col("k").alias("k_hi"), F.col("value").alias("v_hi"))
    joined = targets.join(lo, ["column", "k_lo"]).join(hi, ["column", "k_hi"])
    return joined.select(
        "column", "p", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("value")
    )


def _quartile_columns(quantiles: DataFrame) -> DataFrame:
    return quantiles.groupBy("column").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in zip(QUARTILES, ("q25", "q50", "q75"))]
    )


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, std, min, exact quartiles and max per column; NULLs skipped."""
    stats = moments(df, columns)
    quarts = _quartile_columns(exact_quantiles(df, columns))
    return stats.join(quarts, "column", "left").select(*PROFILE_COLUMNS)


def grouped_numeric_profile(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """The numeric profile per value of ``group`` (for example per landed file).

    Exact quartiles per group come from ``percentile``, whose state grows with
    the group's distinct values; use it where each group has a bounded size,
    such as the lines of one file. Output: ``group``, then the profile columns.
    """
    values = [f"_v{i}" for i in range(len(columns))]
    rows = dealt_out(df.select(group, *[F.col(c).cast("double").alias(v) for c, v in zip(columns, values)]), group)
    # Moments of large values with a small spread (ids near 1e12) lose digits in double precision;
    # they are taken on values shifted by the group's minimum, which the window computes in the
    # same partitioning and order that the aggregation then reuses.
    within = Window.partitionBy(group)
    shifted = rows.select("*", *[F.min(v).over(within).alias(f"{v}_min") for v in values])
    profiles = []
    for c, v in zip(columns, values):
        low, value = F.first(f"{v}_min"), F.col(v)
        shift = value - F.col(f"{v}_min")
        quartiles = F.percentile(value, list(QUARTILES))
        profiles.append(F.struct(
            F.lit(c).alias("column"), F.count(value).alias("count"), (low + F.avg(shift)).alias("mean"), F.stddev_samp(shift).alias("std"),
            low.alias("min"), *[quartiles[i].alias(q) for i, q in enumerate(("q25", "q50", "q75"))], F.max(value).alias("max"),
        ))
    return shifted.groupBy(group).agg(F.array(*profiles).alias("_profiles")).select(group, F.inline("_profiles"))


def approx_numeric_profile(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """As :func:`numeric_profile`, with quartiles from bounded-size sketches (rank error about 1/accuracy)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"{c}__q"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__count").alias("count"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__q")[0].alias("q25"),
                F.col(f"{c}__q")[1].alias("q50"),
                F.col(f"{c}__q")[2].alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def top_k(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order) with their 1-based rank.

    The limit runs as a distributed top-k (each task keeps ``k`` rows); the
    rank is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def frequency(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Count per non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
