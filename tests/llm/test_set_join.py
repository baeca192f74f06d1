"""The shingle join against a comparison of all pairs, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from ledgerflow.operators.components import linked_groups
from ledgerflow.llm.set_join import jaccard_join


def word_sets(texts: dict[int, str | None], words: int) -> dict[int, set]:
    sets = {}
    for i, text in texts.items():
        tokens = (text or "").encode().lower().split()
        runs = max(1, len(tokens) - words + 1) if tokens else 0
        sets[i] = {tuple(tokens[k : k + words]) for k in range(runs)}
    return sets


def all_pairs(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int, int]]:
    """doc_id -> (n_shingles, component_id, n_links), by comparing every pair."""
    sets = word_sets(texts, words)
    near = {
        i: [j for j in sets if j != i and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        for i in sets
    }
    out = {}
    for i in sets:
        reached, queue = {i}, [i]
        while queue:
            fresh = set(near[queue.pop()]) - reached
            reached |= fresh
            queue += fresh
        out[i] = (len(sets[i]), min(reached), len(near[i]))
    return out


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(300)]
    texts: dict[int, str | None] = {}
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 5, 12, 40, 120]))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts) * 3 + 5] = " ".join(copy)
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "École a b c d", "école a b c d", "a b c d " * 500, "a b c d " * 400]
    return texts | {1000 + k: t for k, t in enumerate(odd)}


@pytest.mark.parametrize("words,percent,block", [(4, 85, 2_000_000), (5, 80, 60), (1, 50, 100)])
def test_same_links_as_all_pairs(spark, words, percent, block):
    texts = made_up_texts()
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r[0]: tuple(r[1:]) for r in jaccard_join(documents.repartition(3), words, percent, block).collect()}
    assert got == all_pairs(texts, words, percent)


def test_empty_table(spark):
    assert jaccard_join(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3)]
    found = dict(linked_groups(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 120)}
