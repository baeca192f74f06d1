"""The discriminant against a calculation with whole matrices, and on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm.quality import STATISTICS, fit_quality, score_quality, train_quality


def test_scores_are_those_of_the_two_gaussians(spark):
    rng, d = np.random.default_rng(3), len(STATISTICS)
    x = {1: rng.normal(size=(300, d)) @ rng.normal(size=(d, d)), 0: rng.normal(size=(90, d)) * 3 + 1}
    rows = [(k, [float(v) for v in row]) for k in x for row in x[k]]
    table = spark.createDataFrame(rows + [(None, rows[0][1]), (7, rows[0][1])], "quality int, statistics array<double>")
    model = fit_quality(table, shrinkage=0.2, diagonal=0.1)
    own = {k: np.cov(v.T, bias=True) for k, v in x.items()}
    pooled = (300 * own[1] + 90 * own[0]) / 390

    def density(k: int, at: np.ndarray) -> float:
        cov = 0.9 * (0.8 * own[k] + 0.2 * pooled) + 0.1 * np.diag(np.diag(pooled) + 1e-6)
        away = at - x[k].mean(axis=0)
        return np.log(len(x[k]) / 390) - 0.5 * (np.linalg.slogdet(cov)[1] + away @ np.linalg.inv(cov) @ away)

    for r in table.where("quality IN (0, 1)").select("statistics", model.score(F.col("statistics")).alias("s")).limit(200).collect():
        at = np.array(r.statistics)
        assert abs(r.s - 1 / (1 + np.exp(density(0, at) - density(1, at)))) < 1e-6


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    words = ["river", "stone", "Walks", "under", "a", "bridge,", "quiet", "evening."]
    texts = [(k, " ".join(rng.choices(words, k=rng.randint(30, 90)))) for k in range(300)]
    texts = [(k, t if k % 3 else "!! ".join(t.upper().split())) for k, t in texts] + [(900, None), (901, ""), (902, "x" * 300_000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("quality", F.lit("own"))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(5000, 1), (4, None)], "doc_id long, quality int")
    model = train_quality(documents, labels, F.col("doc_id") % 2 == 0)
    got = {r.doc_id: r for r in score_quality(documents, model).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[k].predicted == int(k % 3 > 0) for k in range(1, 300, 2))


def test_without_labels_every_score_is_a_half(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = train_quality(documents, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert not model.trained and score_quality(documents, model).first()[1:] == (0.5, 0)
