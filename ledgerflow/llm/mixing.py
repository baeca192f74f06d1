"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words from its weight. A budget above the size of
its source first takes complete epochs of it. The rest is filled with
documents in the order of Efraimidis and Spirakis: a document with weight
``w`` draws a uniform ``u`` from its id and comes at place ``u ** (1 / w)``, largest first, so
heavier documents tend to come earlier.

The running total over a source is never computed in one task. Keys fall into
fixed bins, the bins' sums tell which bin the budget ends in, and only that
bin's documents are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_weight(text: Column) -> Column:
    """A plain quality weight from 0.1 to 1: the share of letters and spaces in the text."""
    others = F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.lit(1.0) - F.lit(0.9) * others, F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``target`` to ``sizes (source, source_size)``: the words that each source contributes.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total of all sizes. None gets more than :data:`MAX_EPOCHS` times its
    size; the excess goes to the others by weight until none is above.

    One row per source is ranked here, never the documents.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sizes.withColumn("_weight", F.array(*[F.lit(float(w)) for w in weights])[place])
    limit = F.col("source_size") * float(MAX_EPOCHS)
    # Capped sources are those that reach their limit first as the common level rises.
    rising = Window.orderBy(limit / F.col("_weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    levelled = weighed.select(
        "*",
        F.sum("source_size").over(everything).cast("double").alias("_total"),
        F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing)).alias("_left"),
    ).withColumn("_capped", limit * F.col("_left") <= F.col("_weight") * (F.col("_total") - F.col("_before")))
    free = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_capped"), limit)).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything)
    target = F.when(F.col("_capped"), limit).otherwise(free * F.col("_weight") / open_weight)
    return levelled.withColumn("target", target).select(*sizes.columns, "target")


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``documents (doc_id, source, text)``.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` of the
    source, ``copies`` (0 to :data:`MAX_EPOCHS`) and ``taken`` = ``size * copies``.
    The last document taken is the one whose middle lies within the budget.
    Null is a source of its own. Documents without words are never drawn beyond
    complete epochs. The draw depends on ``doc_id`` and ``seed`` only.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / float(1 << 53)
    drawn = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.pow(uniform, F.lit(1.0) / letter_weight(F.col("text"))).alias("key"),
    )
    drawn = checkpointed(drawn.withColumn("bin", F.floor(F.col("key") * BINS).cast("int")))
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    sizes = bins.groupBy("source").agg(F.sum("words").alias("source_size"))
    budgets = source_targets(sizes, weights).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    above = Window.partitionBy("source").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(above), F.lit(0))
    plan = (
        bins.withColumn("before", before)
        .withColumnRenamed("source", "of")
        .join(budgets.withColumn("rest", rest), F.col("of").eqNullSafe(F.col("source")))
        .select(
            "of", F.col("bin").alias("of_bin"), "before", "source_size", "target", "epochs", "rest",
            F.when(F.col("before") + F.col("words") <= F.col("rest"), 1)
            .when(F.col("before") >= F.col("rest"), 0)
            .alias("whole"),
        )
    )
    placed = drawn.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
    upto = Window.partitionBy("source", "bin").orderBy(F.col("key").desc(), "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    middle = F.col("before") + F.coalesce(F.sum("size").over(upto), F.lit(0)) + F.col("size") / 2
    edge = placed.where("whole IS NULL").withColumn("extra", (middle < F.col("rest")).cast("int"))
    clear = placed.where("whole IS NOT NULL").withColumn("extra", F.col("whole"))
    copies = F.col("epochs") + F.when(F.col("size") > 0, F.col("extra")).otherwise(0)
    return clear.unionByName(edge).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )
