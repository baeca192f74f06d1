"""Whitening of embeddings: leading principal components scaled to unit variance.

Spark sums the centred covariance of the distinct vectors. The components come from that one matrix, whose size
depends on the vectors' width alone: Householder reflections make it tridiagonal, bisection with Sturm counts
finds the largest eigenvalues, and inverse iteration finds their vectors, kept orthogonal within clusters
of close values. The components are broadcast, and every vector is projected where it lies.

Vectors are whole numbers (see :func:`quantise`), so that copies are told apart exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues closer than this share of the matrix norm get vectors made orthogonal to each other
LEAST = 1e-12  # components with a smaller share of the variance are rounding errors and left out
PROJECTED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def quantise(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component as long; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``d``, off-diagonal ``e`` and orthogonal ``q`` with ``q.T @ matrix @ q`` tridiagonal."""
    a, size = matrix.astype(float), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(d: np.ndarray, e: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each ``x``: the negative terms of its Sturm sequence."""
    tiny = EPS * max(np.abs(d).max(), np.abs(e).max(initial=0), np.finfo(float).tiny / EPS)
    pivot, below = np.inf, np.zeros(len(x), int)
    for diagonal, beside in zip(d, np.append(0, e)):
        pivot = diagonal - x - beside**2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(d: np.ndarray, e: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection of an interval that holds all of them."""
    reach = np.abs(np.append(e, 0)) + np.abs(np.append(0, e))
    low, high = np.full(count, (d - reach).min()), np.full(count, (d + reach).max())
    wanted = len(d) - 1 - np.arange(count)
    for _ in range(120):
        middle = (low + high) / 2
        left = count_below(d, e, middle) > wanted
        low, high = np.where(left, low, middle), np.where(left, middle, high)
    return (low + high) / 2


def eigenvectors(d: np.ndarray, e: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector, as a column, for each of ``values``, which fall."""
    full = np.diag(d) + np.diag(e, 1) + np.diag(e, -1)
    norm = max(np.abs(full).sum(axis=1).max(), np.finfo(float).tiny)
    vectors, start = np.zeros((len(d), len(values))), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            start = k
        close = vectors[:, start:k]
        # Equal values are set apart by a little, or their systems would have the same solution.
        shifted = full - (value - (k - start + 1) * 4 * EPS * norm) * np.eye(len(d))
        v = np.random.default_rng(k).standard_normal(len(d))
        for _ in range(6):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v /= np.linalg.norm(v)
                v -= close @ (close.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, k] = v
    return vectors


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as columns."""
    d, e, q = tridiagonal(covariance)
    values = largest_eigenvalues(d, e, min(count, len(d)))
    values = values[values > LEAST * max(np.trace(covariance), 0)]
    return values, q @ eigenvectors(d, e, values)


def _rows(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of longs; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _sum_products(rows: DataFrame, width: int, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Sum over ``rows`` of the outer products of ``(vector - centre) @ turn`` with itself."""
    size = turn.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_rows(batch["vector"], width) - centre) @ turn
            total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(size * size), "v": total.ravel()})

    cells = rows.select("vector").mapInPandas(products, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    table, out = cells.toPandas(), np.zeros(size * size)
    out[table["cell"]] = table["v"]
    return out.reshape(size, size)


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Each row of ``vectors (vec_id, vector)`` on the ``count`` leading components of all distinct vectors.

    Returns a row for each vector and component: ``vec_id``, ``component`` (from 1), ``n`` distinct vectors, ``deviation``
    (the exact sum over dimensions of ``(n * x - sum) ** 2``; null where a long can't hold it), ``whitened``
    (mean 0 and variance 1 over the distinct vectors), ``explained`` (the component's share of the variance) and ``identity_error``
    (the largest difference between the covariance of all ``whitened`` and the identity, measured on them).

    Null vectors take no part, and shorter ones count as ending in zeros. Repeated rows are all returned and count once in the statistics.
    There are fewer components where the vectors have fewer dimensions or vary in fewer; without any variance there are no rows.
    """
    given = vectors.where("vector IS NOT NULL").select("vec_id", "vector")
    width = given.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = given.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    distinct = checkpointed(padded.select("vector").distinct())
    # Whole numbers add up exactly; as decimals they can't overflow either.
    cells = distinct.select(F.posexplode("vector").alias("at", "x")).groupBy("at")
    sums = {r.at: (r.n, int(r.total)) for r in cells.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).collect()}
    if not sums:
        return vectors.sparkSession.createDataFrame([], PROJECTED + ", identity_error double")
    n, total = sums[0][0], [sums[at][1] for at in range(width)]
    centre = np.array([t / n for t in total])
    covariance = _sum_products(distinct, width, centre, np.eye(width)) / n
    values, components = leading_components(covariance, count)
    scaled, explained = components / np.sqrt(values), values / max(np.trace(covariance), np.finfo(float).tiny)
    measured = _sum_products(distinct, width, centre, scaled) / n
    error = float(np.abs(measured - np.eye(len(values))).max(initial=0))
    shared = vectors.sparkSession.sparkContext.broadcast((centre, scaled, explained))
    wrapped_sum = np.array([t % 2**64 for t in total], np.uint64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, scaled, explained = shared.value
        size = len(explained)
        for batch in batches:
            x = _rows(batch["vector"], width)
            away = x - centre
            # Modulo 2 ** 64 the sum is exact, and the rounded one tells whether it fits.
            apart = x.astype(np.uint64) * np.uint64(n) - wrapped_sum
            deviation = pd.Series((apart * apart).sum(axis=1, dtype=np.uint64).astype(np.int64), dtype="Int64")
            deviation[(away**2).sum(axis=1) * float(n) ** 2 >= 2.0**63] = pd.NA
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(size).to_numpy(), "component": np.tile(np.arange(1, size + 1), len(x)), "n": n,
                "deviation": deviation.repeat(size).array, "whitened": (away @ scaled).ravel(), "explained": np.tile(explained, len(x)),
            })

    return padded.mapInPandas(project, PROJECTED).withColumn("identity_error", F.lit(error))
