"""Places in a linked list that is spread over many machines, and running totals along an order.

A list is ranked by contraction: in each round an element drawn as head takes over a following
one drawn as tail, which leaves about three quarters of the list. When few are left, one task ranks them, and the
rounds are undone in turn. All rounds together move a few times the list, and every join is on unique keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

SMALL = 20_000  # elements that one task ranks
BLOCK_BITS = 14  # running totals are taken in blocks of 2 ** 14 numbers


def _rank_few(links: pd.DataFrame) -> pd.DataFrame:
    """Ranks of a whole list in one task, by doubling the reach of every link."""
    links = links.sort_values("id", ignore_index=True)
    end = len(links)
    after = np.where(links["next"].isna(), end, np.searchsorted(links["id"], links["next"].fillna(0)))
    after, rank = np.append(after, end), np.append(links["hops"], 0)
    while (after < end).any():
        rank, after = rank + rank[after], after[after]
    return pd.DataFrame({"id": links["id"], "rank": rank[:-1]})


def list_ranks(links: DataFrame, small: int = SMALL) -> DataFrame:
    """``id`` and ``rank``, the number of elements after it, for each element of the list ``links (id, next)``.

    Both are longs; ``id`` is unique, and ``next`` is null for the last element alone.
    """
    hops = F.col("next").isNotNull().cast("long").alias("hops")
    live, rounds = checkpointed(links.select("id", "next", hops)), []
    while live.count() > small:
        tail = lambda c: F.xxhash64(c, F.lit(len(rounds))) % 2 != 0
        takes = ~tail("id") & F.col("next").isNotNull() & tail("next")
        heads = live.where(takes).select(F.col("id").alias("before"), F.col("next").alias("id"), F.col("hops").alias("more"))
        joined = checkpointed(live.where(~takes).join(heads, "id", "left"))
        rounds.append(joined.where("before IS NOT NULL").select("id", "next", "hops"))
        live = joined.select(
            F.coalesce("before", "id").alias("id"), "next", (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")
        )
    ranks = checkpointed(live.groupBy().applyInPandas(_rank_few, "id long, rank long"))
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for taken in reversed(rounds):
        later = ranks.select(F.col("id").alias("next"), "rank")
        found = taken.join(later, "next", "left").select("id", (F.col("hops") + F.coalesce("rank", F.lit(0))).alias("rank"))
        ranks = checkpointed(ranks.union(found).coalesce(parts))
    return ranks


def running(rows: DataFrame, number: str, columns: list[str], groups: list[str] | None = None, xor: bool = False) -> DataFrame:
    """``rows`` with each of the long ``columns`` summed (or combined by ``xor``) over all rows of its group up to ``number``.

    ``number`` is unique and dense, so that blocks of numbers are alike in size and no group has to fit into one task.
    """
    groups, total = groups or [], F.bit_xor if xor else F.sum
    blocked = rows.withColumn("_block", F.shiftright(number, BLOCK_BITS))
    so_far = Window.partitionBy("_block", *groups).orderBy(number).rowsBetween(Window.unboundedPreceding, 0)
    # One row for each block and group: few, as a long group has one for thousands of its rows.
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("_block", *groups).agg(*[total(c).alias(c) for c in columns])
    before = blocks.select("_block", *groups, *[F.coalesce(total(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns])
    within = blocked.withColumns({c: total(c).over(so_far) for c in columns}).join(before, ["_block", *groups])
    both = {c: F.col(c).bitwiseXOR(F.col(f"_{c}")) if xor else F.col(c) + F.col(f"_{c}") for c in columns}
    return within.withColumns(both).select(*rows.columns)
