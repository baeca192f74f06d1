"""The pruned search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.inner_product import classes_needed, quantise, top_inner_products


def all_products(vectors: dict[int, np.ndarray], k: int) -> list[tuple]:
    out = []
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows,spread,block,queries", [(700, 1.0, 90, 40), (2500, 0.0, 50_000, 5_000), (7, 1.0, 3, 1)])
def test_same_as_all_products(spark, rows, spread, block, queries):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 24)) * np.exp(spread * rng.normal(size=(rows, 1))) * np.linspace(2, 0.1, 24)
    x[rows // 2 :: 3] = x[0]  # many equal vectors, so that scores tie
    table = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(90_001, None), (90_005, [1.0, None]), (90_010, [float("nan")] * 24), (90_015, [float("-inf")])]
    given = spark.createDataFrame(table + table[::5] + table[:3] + odd, "vec_id long, embedding array<float>")
    vectors = given.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    found = top_inner_products(vectors, F.col("vec_id") % 5 == 0, 20, block, queries)
    whole = {k: np.floor(64 * row.astype(np.float32).astype(np.float64)) for k, row in enumerate(x)}
    assert sorted(tuple(r) for r in found.collect()) == all_products(whole, 20)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert top_inner_products(none, F.lit(True)).collect() == []


def test_parts_get_no_class_that_cannot_hold_an_answer(spark):
    asked = spark.createDataFrame([(0, 2.0, 30.0), (0, 1.0, 30.0), (1, 1.0, 4.0), (2, 1.0, 99.0)], "part int, length double, reached double")
    classes = spark.createDataFrame([(1, 4.0), (2, 15.0), (3, 20.0)], "class int, longest double")
    assert sorted(map(tuple, classes_needed(asked, classes).collect())) == [(1, 1), (2, 0), (2, 1), (3, 0), (3, 1)]
