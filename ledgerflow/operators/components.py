"""Groups of rows that are linked, directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed


def shared_value_links(rows: DataFrame, row_id: str, values: list[str]) -> DataFrame:
    """Links ``(a, b)`` between each row and the smallest ``row_id`` with the same ``values``; null values link nothing.

    Many rows with one value get a link each, not one per pair. The smallest ids are combined before the
    shuffle and written down, so that the join starts from plain shuffles, which Spark can split for a common value.
    """
    keyed = rows.dropna(subset=values).select(row_id, *values)
    first = checkpointed(keyed.groupBy(*values).agg(F.min(row_id).alias("b")))
    return keyed.join(first, values).where(F.col(row_id) != F.col("b")).select(F.col(row_id).alias("a"), "b")


def linked_groups(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in ``links (a, b)``; ``group`` is the smallest id that links lead to.

    Each pass moves every link to the smallest neighbours of its ends, those of larger and then those of smaller ids,
    so that groups shrink to stars within a logarithmic number of passes. Nothing is gathered per group.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        for larger in (True, False):
            # Larger neighbours of an id, then smaller ones, are tied to the smallest id around it.
            around = edges.union(edges.select("b", "a")) if larger else edges
            nearest = checkpointed(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
            moved = around.join(nearest, "a")
            if larger:
                tied = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            else:
                tied = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(nearest.select("a", "least"))
            edges = checkpointed(tied.where("a <> b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("group")).union(roots)
        seen = state
