"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder with the tables ``labels`` and ``benchmark``. All but
the last return the columns of ``docs``. :func:`run` applies them in turn and
writes each result as Parquet, so that a lost executor never costs earlier stages.

Rows that repeat a ``doc_id`` are one document. Rows without one are documents of their
own, told apart by their values, and keep their null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_benchmark_items
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.quality import text_statistics, train_quality
from ledgerflow.llm.queries import surrogate_key
from ledgerflow.llm.set_join import jaccard_join
from ledgerflow.llm.surrogates import replace_distinctly
from ledgerflow.session import run_dir
from ledgerflow.sources.tables import read_table


def row_number(docs: DataFrame) -> Column:
    """A number from the values of a row. Maps, which have no order, count by their text."""
    mapped = {f.name for f in docs.schema if "map<" in f.dataType.simpleString()}
    return F.xxhash64(*[F.to_json(c) if c in mapped else F.col(c) for c in docs.columns])


def with_key(docs: DataFrame) -> DataFrame:
    """Each ``row`` with its ``key``: the ``doc_id`` or, where it is null, a number from the row's values that is above usual ids."""
    values = F.shiftrightunsigned(row_number(docs), 2) + F.lit(1 << 62)
    return docs.select(F.coalesce("doc_id", values).alias("key"), F.struct("*").alias("row"), row_number(docs).alias("number"))


def by_key(docs: DataFrame) -> DataFrame:
    """The ``text`` and ``source`` of each row, with its key as ``doc_id``."""
    return with_key(docs).select(F.col("key").alias("doc_id"), "row.text", "row.source")


def one_row_each(keyed: DataFrame) -> DataFrame:
    """One ``row`` per ``key``."""
    return keyed.groupBy("key").agg(F.min_by("row", "number").alias("row"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.7 or more; all, if there are no labels to learn from."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(model.score(text_statistics(F.col("text"))) >= 0.7) if model.trained else docs


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    groups = jaccard_join(by_key(docs), words=5, percent=80)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return one_row_each(with_key(docs).join(first, "key", "left_semi")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(by_key(docs), read_table(spark, sf_dir, "benchmark"))
    return with_key(docs).join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` counted anew."""
    replaced = replace_distinctly(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and in ``mix_copies`` how often. An older column of that name is replaced."""
    taken = mix_sources(by_key(docs)).where("copies > 0").groupBy(F.col("doc_id").alias("key"))
    copies = taken.agg(F.sum("copies").cast("int").alias("copies"))
    taken = with_key(docs).join(copies, "key").groupBy("key").agg(F.min_by("row", "number").alias("row"), F.max("copies").alias("mix_copies"))
    return taken.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "mix_copies"], "mix_copies")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII surrogates", replace_private_values),
    ("mixing sources", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
