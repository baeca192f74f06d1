"""Join helpers for keys that hold a large share of the rows.

How other joins run is left to Spark, which broadcasts a side below its own
size threshold and splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows of ``df`` (non-null keys only).

    At most ``1 / share`` keys can qualify, so the result is small by
    construction. Counting combines map-side, so a hot key costs one partial
    count per task.
    """
    keyed = df.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = keyed.agg(F.count(F.lit(1)).alias("_total"))
    return per_key.join(F.broadcast(total), F.col("_n") >= F.col("_total") * F.lit(share)).select(key)


def skew_split_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: list[str],
    share: float = 0.01,
    hot_from: DataFrame | None = None,
) -> DataFrame:
    """Left join of a dimension that has one row per key, safe for keys that hold a large
    share of ``left``.

    Rows of hot keys (see :func:`hot_keys`) are joined by broadcasting the
    matching right rows (at most ``1 / share`` of them); the remaining rows take
    an ordinary shuffle join, where no partition is dominated by one key. The
    column order of ``left`` is kept, followed by ``columns``.

    ``hot_from`` may name a cheaper table to find hot keys in (for example the
    raw rows before de-duplication); the result is exact for any choice of hot
    keys, only the balance of the work depends on it.
    """
    hot = F.broadcast(checkpointed(hot_keys(left if hot_from is None else hot_from, key, share)))
    side = right.select(key, *columns)
    hot_side = F.broadcast(side.join(hot, key, "left_semi"))
    hot_rows = left.join(hot, key, "left_semi").join(hot_side, key, "left")
    cold_rows = left.where(F.col(key).isNotNull()).join(hot, key, "left_anti").join(side, key, "left")
    out = [*left.columns, *columns]
    # A null key matches nothing; its rows stay out of the join, where they would all share one partition.
    unkeyed = left.where(F.col(key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in columns]
    )
    return hot_rows.select(*out).unionByName(cold_rows.select(*out)).unionByName(unkeyed)
