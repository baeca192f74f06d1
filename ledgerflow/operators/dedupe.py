"""Picking one row per key.

``earliest_per_key`` keeps, for each key, the values of the row with the
smallest ordering column. It is one aggregation over the key: a struct whose
first field is the ordering column compares lexicographically, so ``min`` of
the struct is the wanted row. Spark combines partial minima before the shuffle,
and a key that holds many rows never gathers them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_per_key(
    df: DataFrame, key: str | list[str], order_by: str, values: list[str]
) -> DataFrame:
    """One row per key: ``order_by`` and ``values`` taken from its smallest ``order_by`` row."""
    keys = [key] if isinstance(key, str) else list(key)
    picked = F.min(F.struct(F.col(order_by), *[F.col(v) for v in values])).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(
        *keys, F.col(f"_pick.{order_by}").alias(order_by), *[F.col(f"_pick.{v}").alias(v) for v in values]
    )


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Drop repeated rows of a table whose rows with an equal key are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
