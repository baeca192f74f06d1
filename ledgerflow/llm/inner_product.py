"""Exact search for the largest inner products.

Vectors are dealt into blocks of similar length. The longest ones are searched
first and give each query a score that its answers reach at least. By the Cauchy-Schwarz
inequality a block whose longest vector, times the query's length, stays below
that score holds no answer and is never joined. In a block, vectors come by
descending length. Both sides are rotated so that the first coordinates carry
most of the variance; their partial sum plus the product of the remaining lengths
bounds a score, and only vectors whose bound reaches the query's k-th score are computed in full.

Scores are integers and computed without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

HEAD = 16  # rotated coordinates in the partial sums
LEADERS = 1000  # longest vectors, which every query is compared with first
CHUNK = 1024
#: Whether a class of vectors can hold an answer of a query.
HOPEFUL = "longest * length * (1 + 1e-9D) >= reached"


def quantise(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all ``vectors``, from the sum of their outer products."""

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch["vector"], width)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "v": total.ravel()})

    cells = vectors.select("vector").mapInPandas(outer, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    table, gram = cells.toPandas(), np.zeros(width * width)
    gram[table["cell"]] = table["v"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def best_in_block(
    queries: tuple[np.ndarray, np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], turn: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of a block for each query, as (query row, candidate id, score).

    ``queries`` are ids, vectors and scores known to be reached; ``rows`` are ids and vectors.
    Equal scores go to smaller ids. Candidates that cannot be among a query's best may be missing.
    """
    ids, asked, reached = queries
    order = np.lexsort((rows[0], -np.linalg.norm(rows[1], axis=1)))
    candidates, vectors = rows[0][order], rows[1][order]
    turned, asked_turned = vectors @ turn, asked @ turn
    rest, asked_rest = (np.linalg.norm(m[:, HEAD:], axis=1) for m in (turned, asked_turned))
    reached = reached.copy()
    row, name, score = (np.empty(0, np.int64) for _ in range(3))
    for start in range(0, len(candidates), CHUNK):
        part = slice(start, start + CHUNK)
        bound = asked_turned[:, :HEAD] @ turned[part, :HEAD].T + np.outer(asked_rest, rest[part])
        hopeful = bound * (1 + 1e-9) + 1e-3 >= reached[:, None]
        rows_left, columns_left = np.flatnonzero(hopeful.any(axis=1)), np.flatnonzero(hopeful.any(axis=0))
        if not len(rows_left):
            continue
        scores = asked[rows_left] @ vectors[part][columns_left].T
        q, c = np.nonzero(scores >= reached[rows_left, None])
        fresh = candidates[part][columns_left][c]
        other = fresh != ids[rows_left[q]]
        row = np.concatenate([row, rows_left[q][other]])
        name = np.concatenate([name, fresh[other]])
        score = np.concatenate([score, scores[q, c][other].astype(np.int64)])
        order = np.lexsort((name, -score, row))
        row, name, score = row[order], name[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        reached[row[place == k - 1]] = score[place == k - 1]
        row, name, score = (x[place < k] for x in (row, name, score))
    return row, name, score


def classes_needed(asked: DataFrame, classes: DataFrame) -> DataFrame:
    """``(class, part)``: the parts of the queries that have to see a class of vectors.

    ``asked`` has ``part, length, reached`` of each query, ``classes`` has ``class, longest``.
    Vectors of other classes are never sent to a part.
    """
    return asked.join(F.broadcast(classes), F.expr(HOPEFUL)).select("class", "part").distinct()


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 50_000, query_rows: int = 5_000
) -> DataFrame:
    """For each row of ``vectors (vec_id, vector)`` where ``is_query`` holds, the ``k`` other rows with
    the largest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components are whole numbers (see :func:`quantise`), small enough for scores below 2 ** 53.
    Equal scores rank by ``vec_id``. Null vectors and ids take no part, rows that repeat a ``vec_id`` are copies and count once; shorter vectors count as ending in zeros.
    A task holds ``block_rows`` vectors and ``query_rows`` queries, about.
    """
    result = "query_id long, vec_id long, score long"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = checkpointed(vectors.where("vector IS NOT NULL AND vec_id IS NOT NULL").dropDuplicates(["vec_id"]).select("vec_id", "vector", length.alias("length")))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(rows, width)
    leaders = rows.orderBy(F.col("length").desc(), "vec_id").limit(LEADERS).toPandas()
    leading = leaders["vec_id"].to_numpy(np.int64), _matrix(leaders["vector"], width)
    shared = rows.sparkSession.sparkContext.broadcast((leading, turn))

    def first_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (ids, long_ones), _ = shared.value
        for batch in batches:
            scores = _matrix(batch["vector"], width) @ long_ones.T
            scores[batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            reached = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(batch), -np.inf)
            yield batch.assign(reached=reached)

    asked = rows.where(is_query).mapInPandas(first_scores, "vec_id long, vector array<double>, length double, reached double")
    asked = checkpointed(asked)
    parts = max(1, -(-asked.count() // query_rows))
    # Lengths within a step of 2 ** (1 / 8) form a class; classes with many vectors are dealt into several blocks.
    classed = rows.withColumn("class", F.floor(F.log2(F.greatest("length", F.lit(1e-9))) * 8))
    blocks = classed.groupBy("class").agg(
        F.max("length").alias("longest"), F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks")
    )
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    left = (
        asked.withColumn("part", part)
        .join(F.broadcast(blocks), F.expr(HOPEFUL))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("class").alias("asked_class"), "block", "part", "vec_id", "vector", "reached")
    )
    needed = classes_needed(asked.withColumn("part", part), blocks)
    right = (
        classed.join(F.broadcast(blocks), "class")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .join(needed, "class")
        .select("class", "block", "part", "vec_id", "vector")
    )

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or found.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = queries["vec_id"].to_numpy(np.int64)
        sides = (ids, _matrix(queries["vector"], width), queries["reached"].to_numpy())
        inside = found["vec_id"].to_numpy(np.int64), _matrix(found["vector"], width)
        row, vec, score = best_in_block(sides, inside, shared.value[1], k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": vec, "score": score})

    both = left.groupBy("asked_class", "block", "part").cogroup(right.groupBy("class", "block", "part"))
    best = both.applyInPandas(search, result)
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
