"""Whitened vectors against a full eigendecomposition, with exact sums in whole numbers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.whitening import leading_components, quantise, whiten


def matrices():
    draw = np.random.default_rng(3)
    turn = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    for values in [np.arange(40.0), np.repeat([9.0, 5.0, 5.0, 1.0], 10), np.r_[1 + 1e-9, 1, 1 - 1e-9, np.zeros(37)], np.logspace(6, -6, 40)]:
        yield turn @ np.diag(values) @ turn.T
    yield np.diag([3.0, 3, 2, 1])
    yield np.array([[2.5]])
    yield np.array([[2.0, 1], [1, 2]])


@pytest.mark.parametrize("matrix", list(matrices()))
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 6)
    expected = np.linalg.eigvalsh(matrix)[::-1][:6]
    np.testing.assert_allclose(values, expected[expected > 1e-12 * np.trace(matrix)], rtol=1e-9, atol=1e-11 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-11 * expected[0])


def test_rows_are_whitened_by_the_distinct_vectors(spark):
    draw = np.random.default_rng(1)
    rows = [(k, (draw.standard_normal(6) * [5, 4, 3, 1, 1, 0.1] + 7).tolist()) for k in range(80)]
    rows += [(100 + k, rows[3][1]) for k in range(40)] + [(200, rows[0][1]), (200, rows[0][1]), (201, None), (202, [1.0, None]), (203, [float("nan")] * 6), (204, [float("inf")]), (205, [2.0]), (206, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", quantise(F.col("embedding"))).withColumn("n", F.lit("other"))
    kept = [(i, tuple(int(np.floor(256 * np.float32(x).astype(float))) for x in v) + (0,) * (6 - len(v))) for i, v in rows if i not in (201, 202, 203, 204)]
    distinct = sorted({v for _, v in kept})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for v in distinct])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whiten(table.repartition(3)).toPandas()
    assert len(got) == 4 * len(kept) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    deviations = {i: sum((n * x - s) ** 2 for x, s in zip(v, sums)) for i, v in kept}
    assert (got.deviation == got.vec_id.map(deviations)).all()
    for c in range(1, 5):
        part = got[got.component == c].drop_duplicates("vec_id").set_index("vec_id")
        assert part.explained.iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        expected = {i: (np.array(v) - np.array(sums) / n) @ vectors[:, -c] / np.sqrt(values[-c]) for i, v in kept}
        sign = np.sign(expected[0] * part.whitened[0])
        np.testing.assert_allclose(part.whitened * sign, [expected[i] for i in part.index], atol=1e-8)


def test_tables_without_variance_and_sums_beyond_a_long(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], "vec_id long, vector array<long>")
    assert whiten(table).collect() == [] == whiten(table.where("vec_id = 3")).collect()
    (low, high) = whiten(spark.createDataFrame([(1, [0]), (2, [2**40])], "vec_id long, vector array<long>")).orderBy("vec_id").collect()
    assert low.deviation is None and high.component == 1 and abs(high.whitened) == pytest.approx(1)
