"""Reproducible random draws as Column expressions.

A draw depends only on the row id, the column name and a seed: the first 8
hex digits of ``md5('<id>:<column>:<seed>')`` scaled to [0, 1). Unlike
``rand(seed)``, the value does not change with the number of partitions, so a
generated table is the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = float(1 << 32)


def unit(row_id: Column, column: str, seed: int) -> Column:
    """A uniform double in [0, 1)."""
    text = F.concat_ws(":", row_id.cast("string"), F.lit(column), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(SCALE)


def integer(row_id: Column, column: str, seed: int, low: int | Column, high: int | Column) -> Column:
    """A uniform integer in [low, high], bounds inclusive."""
    lo = low if isinstance(low, Column) else F.lit(low)
    hi = high if isinstance(high, Column) else F.lit(high)
    return (lo + F.floor(unit(row_id, column, seed) * (hi - lo + 1))).cast("bigint")


def real(row_id: Column, column: str, seed: int, low: float, high: float) -> Column:
    return F.lit(low) + unit(row_id, column, seed) * F.lit(high - low)


def choice(row_id: Column, column: str, seed: int, values: list[str]) -> Column:
    """One of ``values``, uniformly."""
    idx = integer(row_id, column, seed, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
