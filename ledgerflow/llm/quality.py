"""Quality scores for documents from a regularised quadratic discriminant.

Every text becomes a short vector of statistics (:data:`STATISTICS`), squashed
by logarithms and logits so that each class is roughly bell-shaped. Training
takes the mean and covariance of either class from one aggregation over all
labelled rows. The covariances shrink towards the pooled one and towards its
diagonal, and their inverse Cholesky factors are kept, so that a score is two sums of squares:
the logistic of the difference of the Mahalanobis log densities.

Everything but the factorisation of two small matrices runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
STATISTICS = [
    "length", "word_length", "distinct_words", "lower_case", "upper_case", "marks", "digits", "line_length",
]


def _share(part: Column, whole: Column) -> Column:
    """Logit of a share, kept finite by half a count on either side."""
    return F.log((part + F.lit(0.5)) / (whole - part + F.lit(0.5)))


def text_statistics(text: Column) -> Column:
    """The vector of :data:`STATISTICS` for a text, as an array of doubles; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, WORD_BREAK)

    def count(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, kind, ""))

    counts = F.array(
        F.length(text), count(r"\s+"), count(r"\p{Ll}+"), count(r"\p{Lu}+"), count("[0-9]+"),
        F.size(words), F.size(F.array_distinct(words)), F.size(F.split(text, "\n")),
    )

    def squash(c: Column) -> Column:
        length, space, lower, upper, digits, n_words, distinct, lines = (c[i] for i in range(8))
        visible = length - space
        return F.array(
            F.log1p(n_words),
            F.log((visible + 1.0) / (n_words + 1.0)),
            _share(distinct, n_words),
            _share(lower, visible),
            _share(upper, visible),
            _share(visible - lower - upper - digits, visible),
            _share(digits, visible),
            F.log((n_words + 1.0) / (lines + 1.0)),
        )

    # Inside a lambda the counts have a name, so that each is taken once.
    return F.transform(F.array(counts), squash)[0]


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian as ``whiten @ (x - mean)`` and the logarithm of its scale and prior."""

    mean: np.ndarray
    whiten: np.ndarray
    offset: float

    def log_density(self, x: list[Column]) -> Column:
        total = F.lit(self.offset)
        for row in self.whiten:
            z = F.lit(0.0)
            for value, centre, weight in zip(x, self.mean, row):
                if weight:
                    z = z + (value - float(centre)) * float(weight)
            total = total - z * z * 0.5
        return total


@dataclass(frozen=True)
class QualityModel:
    """Densities of the good and the bad class; without both, ``constant`` is every text's score."""

    good: ClassDensity | None
    bad: ClassDensity | None
    constant: float

    @property
    def trained(self) -> bool:
        return self.good is not None and self.bad is not None

    def score(self, statistics: Column) -> Column:
        """Probability, from 0 to 1, that a text with these statistics is of good quality."""
        if not self.trained:
            return F.lit(self.constant)

        def logistic(values: Column) -> Column:
            x = [values[i] for i in range(len(STATISTICS))]
            margin = self.good.log_density(x) - self.bad.log_density(x)
            return 1.0 / (1.0 + F.exp(-F.greatest(F.least(margin, F.lit(500.0)), F.lit(-500.0))))

        # Inside a lambda the statistics have a name; else the optimiser would copy their expression into every term.
        return F.transform(F.array(statistics), logistic)[0]


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, diagonal: float = 0.05) -> QualityModel:
    """Fit on rows of ``statistics`` (see :func:`text_statistics`) and ``quality`` (1 good, 0 bad).

    ``shrinkage`` is the share of the pooled covariance in either class's own,
    ``diagonal`` the share of its diagonal alone. Rows with another label are
    left out. If a class has fewer than two rows, no discriminant exists: every
    score is then the share of good rows, or 0.5 without any row.

    Only sums over each class reach the driver, 45 numbers for a class.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.col("statistics")[i] for i in range(d)]
    sums = (
        labelled.where(F.col("quality").isin(0, 1))
        .groupBy("quality")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*[F.sum(v) for v in x]).alias("first"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second"),
        )
        .collect()
    )
    n = {r.quality: r.n for r in sums}
    total = sum(n.values())
    if min(n.get(0, 0), n.get(1, 0)) < 2:
        return QualityModel(None, None, n.get(1, 0) / total if total else 0.5)
    means, covariances = {}, {}
    for r in sums:
        means[r.quality] = np.array(r.first) / r.n
        second = np.zeros((d, d))
        for (i, j), v in zip(pairs, r.second):
            second[i, j] = second[j, i] = v / r.n
        covariances[r.quality] = second - np.outer(means[r.quality], means[r.quality])
    pooled = sum(covariances[k] * n[k] for k in n) / total
    floor = np.diag(np.diag(pooled) + 1e-6)

    def density(k: int) -> ClassDensity:
        own = (1 - shrinkage) * covariances[k] + shrinkage * pooled
        factor = np.linalg.cholesky((1 - diagonal) * own + diagonal * floor)
        log_scale = float(np.log(np.diag(factor)).sum())
        return ClassDensity(means[k], np.linalg.inv(factor), float(np.log(n[k] / total)) - log_scale)

    return QualityModel(density(1), density(0), n[1] / total)


def train_quality(documents: DataFrame, labels: DataFrame, learn: Column) -> QualityModel:
    """Fit on the documents that ``learn`` (a condition on ``doc_id``) admits and that ``labels`` marks.

    Statistics are taken before the join, so that texts are not shuffled.
    """
    statistics = documents.where(learn).select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    return fit_quality(statistics.join(labels.select("doc_id", "quality"), "doc_id"))


def score_quality(documents: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for each document.

    Null and empty texts are scored like any other; repeated rows get equal scores.
    """
    scored = documents.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    return scored.select("doc_id", model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
