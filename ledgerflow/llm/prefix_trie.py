"""The tree of common beginnings of conversations, and what sharing them saves.

A node stands for a sequence of first turns, and every conversation that starts with it is a member. Turns are
told apart by hashes; a node's hash combines those of its turns, so that no conversation has to fit into one task.

Figures over subtrees come from an Euler tour: each node has an arc that enters it and one that leaves it, and the arcs
form a list that goes around the tree. Once the list is ranked, a subtree is what lies between a node's two arcs,
and its sum is a difference of running totals. The depth of the tree doesn't matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.list_ranking import list_ranks, running
from ledgerflow.operators.joins import skew_split_left_join
from ledgerflow.operators.keys import consecutive_numbers
from ledgerflow.session import checkpointed


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For each turn ``conv_id``, ``depth`` (from 1), ``bytes`` of its text, and the hashes ``p``, ``q`` of all turns up to it.

    ``parent_p`` and ``parent_q`` are the hashes up to the turn before.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    half = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"), half(1).alias("a"), half(16).alias("b")
    )
    numbered = consecutive_numbers(hashed, ["conv_id", "turn", "a", "b"], "number").withColumn("depth", F.lit(1).cast("long"))
    placed = running(numbered, "number", ["depth"], ["conv_id"])
    placed = placed.withColumn("own_p", F.xxhash64("depth", "a", "b")).withColumn("own_q", F.xxhash64("b", "a", "depth"))
    placed = placed.withColumn("p", F.col("own_p")).withColumn("q", F.col("own_q"))
    return running(placed, "number", ["p", "q"], ["conv_id"], xor=True).select(
        "conv_id", "depth", "bytes", "p", "q",
        F.col("p").bitwiseXOR(F.col("own_p")).alias("parent_p"), F.col("q").bitwiseXOR(F.col("own_q")).alias("parent_q"),
    )


def prefix_nodes(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each node: ``conv_id`` (its smallest member), ``depth``, ``n_convs``, ``bytes``, ``parent_conv_id`` and ``p``, ``q``."""
    one = F.count(F.lit(1)).alias("n_convs")
    parent = F.struct(F.min("parent_p").alias("p"), F.min("parent_q").alias("q")).alias("parent")
    deeper = prefixes.groupBy("depth", "p", "q").agg(F.min("conv_id").alias("conv_id"), one, F.max("bytes").alias("bytes"), parent)
    top = conversations.agg(F.min("conv_id").alias("conv_id"), one).where("n_convs > 0")
    nothing = F.lit(0).cast("long")
    root = top.select(
        nothing.alias("depth"), nothing.alias("p"), nothing.alias("q"), "conv_id", "n_convs", nothing.alias("bytes"),
        F.lit(None).cast("struct<p:long,q:long>").alias("parent"),
    )
    nodes = checkpointed(deeper.unionByName(root))
    parents = nodes.select(F.struct("p", "q").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return skew_split_left_join(nodes, parents, "parent", ["parent_conv_id"]).drop("parent")


def tour_links(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with ``number`` and ``n_children``, and the list ``(id, next)`` of their arcs.

    The arc that enters node k is 2 * k, and the one that leaves it 2 * k + 1. Siblings are numbered in a row.
    """
    numbered = consecutive_numbers(nodes, ["depth", "parent_conv_id", "conv_id"], "number")
    families = numbered.where("depth > 0").groupBy("parent_conv_id", "depth").agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count(F.lit(1)).alias("n_children")
    )
    families = families.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "first", "last", "n_children")
    numbered = checkpointed(numbered.join(families, ["conv_id", "depth"], "left").fillna(0, ["n_children"]))
    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    down = numbered.select(enter.alias("id"), F.coalesce(F.col("first") * 2, leave).alias("next"))
    up = numbered.where("n_children > 0").select((F.col("last") * 2 + 1).alias("id"), leave.alias("next"))
    siblings = numbered.where("depth > 0").join(numbered.select(F.col("last").alias("number")), "number", "left_anti")
    across = siblings.select(leave.alias("id"), (enter + 2).alias("next"))
    end = numbered.where("depth = 0").select(leave.alias("id"), F.lit(None).cast("long").alias("next"))
    return numbered, down.union(up).union(across).union(end)


def conversations_ending(prefixes: DataFrame, conversations: DataFrame) -> DataFrame:
    """``p``, ``q`` and ``ends_sha256`` of the nodes at which conversations end.

    The hash is that of their decimal ids in ascending order, joined by commas. It is fed id by id: sorted
    runs of at most 4096 ids are joined first, and the runs of a node stream through one task.
    """
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "p", "q")).alias("last"))
    hashes = [F.coalesce(F.col(f"last.{c}"), F.lit(0)).alias(c) for c in ("p", "q")]
    ends = conversations.join(last, "conv_id", "left").select(*hashes, "conv_id", F.shiftright("conv_id", 12).alias("run"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    runs = ends.groupBy("p", "q", "run").agg(ids.alias("ids")).repartition("p", "q").sortWithinPartitions("p", "q", "run")

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for p, q, ids in zip(batch["p"], batch["q"], batch["ids"]):
                if node == (p, q):
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (p, q), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["p", "q", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["p", "q", "ends_sha256"])

    return runs.select("p", "q", "ids").mapInPandas(digests, "p long, q long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of ``turns (conv_id, turn, role, text)``, the empty one included.

    ``conv_id`` and ``depth`` name a node: its smallest member and its number of turns. ``parent_conv_id`` is null for the root.
    ``n_convs`` are its members, ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes without children in its
    subtree, and ``saved_tokens`` the bytes of text that its subtree saves if each node's last turn is kept once
    and not for every member. ``ends_sha256`` is a fingerprint of the conversations that end there.

    Turns come by ``turn``, nulls first, and equal ones in an order that depends on their content alone. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without ``conv_id`` are left out. ``conversations`` may name
    all ``conv_id``, for those without turns, which are members of the root. Without conversations there are no nodes.
    """
    named = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL")
    members, prefixes = checkpointed(named.distinct()), checkpointed(turn_prefixes(turns))
    nodes, links = tour_links(prefix_nodes(prefixes, members))
    worth = nodes.select(
        (F.col("number") * 2).alias("id"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    sums = ["n_leaves", "saved_tokens"]
    # Ranks count from the end, so that a node is left before it is entered.
    arcs = running(list_ranks(links).join(worth, "id", "left").fillna(0, sums), "rank", sums)
    subtrees = arcs.groupBy(F.shiftright("id", 1).alias("number")).agg(*[(F.max(c) - F.min(c)).alias(c) for c in sums])
    none = F.lit(hashlib.sha256().hexdigest())
    return (
        nodes.join(subtrees, "number").join(conversations_ending(prefixes, members), ["p", "q"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *sums, F.coalesce("ends_sha256", none).alias("ends_sha256"))
    )
