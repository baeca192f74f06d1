"""The tree of conversation beginnings against a plain recursive one; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm import list_ranking
from ledgerflow.llm.list_ranking import list_ranks
from ledgerflow.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, p string"


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below)
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    )


@pytest.mark.parametrize("small", [200, 20_000])
def test_nodes_and_sums(spark, monkeypatch, small):
    monkeypatch.setattr(list_ranking, "BLOCK_BITS", 5)
    monkeypatch.setattr(list_ranking.list_ranks, "__defaults__", (small,))
    draw = random.Random(2)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "a", "ж", "b\nc"])) for _ in range(draw.randint(0, 6))] for c in range(40)}
    conversations |= {c: [("u", "same")] * 3 for c in range(5000, 5030)} | {70: [], 71: [("u", "x" * 99)] * 40, -4: [("u", "same")]}
    rows = [(c, k, r or None, t or None, "", "") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rows += [(None, 1, "u", "no conversation", "", "")]
    draw.shuffle(rows)
    names = spark.createDataFrame([(c,) for c in conversations] + [(None,), (71,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), names).collect()
    key = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got), key=key) == expected_nodes(conversations)


def test_empty_tables_and_equal_turns(spark):
    rows = [(1, None, "u", "first", "", ""), (1, 5, "u", "a", "", ""), (1, 5, "u", "a", "", ""), (2, 0, None, "first", "", "")]
    table = spark.createDataFrame(rows, TURNS)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in prefix_trie(table).collect()) == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 1, 1)]
    assert prefix_trie(table.limit(0)).collect() == []


def test_long_lists_are_ranked_in_rounds(spark):
    order = random.Random(1).sample(range(10**6), 300)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "id long, next long")
    ranks = {r.id: r["rank"] for r in list_ranks(links, small=100).collect()}
    assert [ranks[i] for i in order] == list(range(299, -1, -1))
