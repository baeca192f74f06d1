"""Source targets against a plain loop, and the draw against a sorted list of keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerflow.llm.mixing import mix_sources, source_targets


def looped_targets(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Share the total by weight; cap, then share the excess again until none is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, left, capped = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set()
    while left > 1e-9 and len(capped) < len(order):
        level = left / sum(weight[s] for s in order if s not in capped)
        left = 0.0
        for s in order:
            if s not in capped:
                target[s] += level * weight[s]
                if target[s] >= 3 * sizes[s]:
                    left += target[s] - 3 * sizes[s]
                    target[s] = 3.0 * sizes[s]
                    capped.add(s)
    return target


def test_targets_follow_the_repeated_sharing(spark):
    rng = random.Random(3)
    for _ in range(4):
        sizes = {s: rng.choice([0, 1, 5, 40, 1000, 9000]) for s in ["b", "a", "é", "Z", "", None, "src10", "src9"]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in source_targets(table).collect()}
        want = looped_targets(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


def test_mix_meets_its_budgets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.choice([0, 1, 7, 30])) for k in range(3000)]
    rows += [(5000, "a", None), (5001, "empty", ""), (5002, "rare", "x y z")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("copies", F.lit("own"))
    mixed = mix_sources(documents.repartition(5)).collect()
    assert sorted(mixed) == sorted(mix_sources(documents.repartition(2)).collect())
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    source = {r[0]: r[1] for r in rows}
    for s in set(source.values()):
        own = [r for r in mixed if source[r.doc_id] == s]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1e-6
        whole = int(own[0].target // own[0].source_size) if own[0].source_size else 0
        assert {r.copies for r in own} <= {whole, whole + 1}
    assert max(r.copies for r in mixed) <= 3


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
