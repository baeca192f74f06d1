"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes ``(spark, base_dir)`` and returns one row per document, conversation, match or answer.
Classifiers learn from a fixed part of the labelled rows and mark the rest as ``held_out``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import whitening
from ledgerflow.llm.decontamination import find_benchmark_items
from ledgerflow.llm.inner_product import quantise, top_inner_products
from ledgerflow.llm.language import identify_languages, read_vocabulary, train_languages
from ledgerflow.llm.mixing import mix_sources
from ledgerflow.llm.quality import score_quality, train_quality
from ledgerflow.llm.repeated_units import remove_repeated_units
from ledgerflow.llm.set_join import jaccard_join
from ledgerflow.llm.surrogates import replace_distinctly
from ledgerflow.llm.tokens import count_tokens, read_model
from ledgerflow.sources.tables import read_table

KEY_SETTING = "spark.ledgerflow.surrogateKey"


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on, from :data:`KEY_SETTING`.

    Where none is set, the session gets a random one. Its surrogates agree with each other, and nobody can turn them back.
    """
    if spark.conf.get(KEY_SETTING, None) is None:
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def _fold(parts: int, held: int) -> Column:
    """Whether a document belongs to the part that is held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == held


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``."""
    documents, held = read_table(spark, base_dir, "documents"), _fold(3, 1)
    model = train_languages(documents.where(~held), read_vocabulary())
    return identify_languages(documents, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    documents, held = read_table(spark, base_dir, "documents"), _fold(4, 2)
    model = train_quality(documents, read_table(spark, base_dir, "labels"), ~held)
    return score_quality(documents, model).select("doc_id", held.alias("held_out"), "score", "predicted")


def unrepeated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that occur before it: ``doc_id, text, removed``."""
    return remove_repeated_units(read_table(spark, base_dir, "documents"))


def linked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents alike by 85 % of their 4-word shingles: ``doc_id, n_shingles, component_id, n_links``."""
    return jaccard_join(read_table(spark, base_dir, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others: ``query_id, rank, vec_id, score``."""
    embeddings = read_table(spark, base_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    mixed = mix_sources(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data: ``doc_id, text, replaced``."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return replace_distinctly(documents, surrogate_key(spark), "replaced")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, share, changed_slots``."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_tokens(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens`` and ``over_limit``, whether it has more than ``limit`` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, base_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(text, read_model()).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector on the four leading components, with unit variance: see :func:`ledgerflow.llm.whitening.whiten`."""
    embeddings = read_table(spark, base_dir, "embeddings")
    return whitening.whiten(embeddings.select("vec_id", whitening.quantise(F.col("embedding")).alias("vector")), count=4)
