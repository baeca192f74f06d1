"""Exact Jaccard join of documents on their word shingles.

Two documents link when their shingle sets have at least ``percent`` % of their
union in common. The join never lists all pairs of a group of copies:

1. Documents with equal sets collapse into one set, by a digest.
2. Sets that may link meet in an index of min-wise hashes, several to a band. Sets that
   share a band, directly or through others, form a family. There are so many bands that two
   sets just alike enough share none with a probability of :data:`MISS`; that
   is of the order of a chance collision of the hashes themselves.
   (An index of the rarest shingles would never miss, but rare phrases that
   unlike texts share by chance tie most of a large corpus into one family.)
3. Inside a family, one set's overlaps with all others are counted from the index. Sets
   similar to it derive their overlaps from those counts, by adding and
   subtracting the lists of the few shingles in which they differ.
4. A family too large for one task is dealt into blocks, and each pair of
   blocks is joined by itself. Tasks return a link to the smallest member and a
   number of links for each set, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shingles import MULTIPLIER, shingle_set
from ledgerflow.operators.components import linked_groups
from ledgerflow.session import checkpointed

MISS = 1e-10


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def _family(digest: bytes) -> int:
    """Number of the family that a set starts in. Sets that share one by chance are merely compared in vain."""
    return int.from_bytes(digest[:8], "big", signed=True)


def _signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size, set digest and first family of each document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch["text"]]
            digests = [_digest(s) for s in sets]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "digest": digests,
                    "family": [_family(d) for d in digests],
                }
            )

    return documents.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, n_shingles long, digest binary, family long"
    )


def band_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, of which two sets alike by ``percent`` % share one with probability ``1 - MISS``."""
    alike = min(percent / 100, 0.99)
    width = max(1, round(np.log(0.45) / np.log(alike)))
    bands = int(np.ceil(np.log(MISS) / np.log1p(-(alike**width))))
    factors = np.random.default_rng(1).integers(1 << 63, size=(bands * width, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * width, np.iinfo(np.uint64).max)
    for start in range(0, len(tokens), 4096):
        least = np.minimum(least, (tokens[start : start + 4096] * factors).min(axis=1))
    keys = np.arange(bands, dtype=np.uint64)
    for part in least.reshape(bands, width).T:
        keys = (keys ^ part ^ (part >> np.uint64(31))) * MULTIPLIER
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _postings(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(band, family)``: the band keys of each set, which starts as a family of its own."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for s in (shingle_set(t, words) for t in batch["text"]) if len(s)]
            keys = [band_keys(s, percent) for s in sets]
            families = [np.full(len(k), _family(_digest(s))) for s, k in zip(sets, keys)]
            none = [np.empty(0, np.int64)]
            yield pd.DataFrame({"band": np.concatenate(none + keys), "family": np.concatenate(none + families)})

    return documents.select("text").mapInPandas(index, "band long, family long")


def _families(postings: DataFrame) -> DataFrame:
    """``(id, component)`` of the sets that share a band with another set."""
    shared = postings.groupBy("band").agg(F.min("family").alias("a"), F.max("family").alias("b")).where("a <> b")
    met = postings.join(shared.select("band", "a"), "band").select("a", F.col("family").alias("b"))
    return linked_groups(met).withColumnRenamed("group", "component")


def overlap_counts(sets: list[np.ndarray], related: float = 0.5) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, its position in ``sets`` and the size of its intersection with every set.

    A set whose Jaccard similarity to an answered one is at least ``related``
    takes over that one's counts, corrected by the lists of differing tokens.
    """
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")]
    ends = np.cumsum(np.bincount(flat))
    dense = np.split(flat, np.cumsum(sizes)[:-1])

    def listed(tokens: np.ndarray) -> np.ndarray:
        lists = [members[ends[t - 1] if t else 0 : ends[t]] for t in tokens]
        return np.bincount(np.concatenate(lists), minlength=len(sets)) if lists else np.zeros(len(sets), np.int64)

    open_ = np.ones(len(sets), bool)
    while open_.any():
        anchor = int(np.argmax(open_))
        counts = listed(dense[anchor])
        open_[anchor] = False
        yield anchor, counts
        near = open_ & (counts >= related * (sizes + sizes[anchor] - counts))
        for x in np.flatnonzero(near):
            gained = np.setdiff1d(dense[x], dense[anchor], assume_unique=True)
            lost = np.setdiff1d(dense[anchor], dense[x], assume_unique=True)
            yield int(x), counts + listed(gained) - listed(lost)
        open_ &= ~near


def _find(parent: np.ndarray, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _link_family(words: int, percent: int):
    """Join the sets of one block, or of two different blocks, of a family."""

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        sets = [shingle_set(t, words) for t in rows["text"]]
        sizes, copies, block = np.array([len(s) for s in sets]), rows["copies"].to_numpy(), rows["block"].to_numpy()
        parent, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for x, common in overlap_counts(sets):
            linked = 100 * common >= percent * (sizes + sizes[x] - common)
            linked[x] = False
            if key[1] != key[2]:
                linked &= block != block[x]
            links[x] = copies[linked].sum()
            for y in np.flatnonzero(linked):
                low, high = sorted((_find(parent, x), _find(parent, int(y))))
                parent[high] = low
        ids = rows["doc_id"].to_numpy()
        roots = [ids[_find(parent, x)] for x in range(len(sets))]
        return pd.DataFrame({"a": ids, "b": roots, "links": links})

    return link


def jaccard_join(
    documents: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = 2_000_000
) -> DataFrame:
    """Link the documents whose sets of ``words``-word shingles are alike by at least ``percent`` %.

    Returns, for each row of ``documents (doc_id, text)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links reach)
    and ``n_links`` (how many other documents it links to). Empty and null texts link to
    nothing. Repeated rows count as copies. ``block_shingles`` bounds the
    shingles of a family that one task holds, apart from single long texts.
    """
    signed = checkpointed(_signatures(documents, words))
    distinct = (
        signed.where("n_shingles > 0")
        .groupBy("digest", "family")
        .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("size"))
    )
    families = _families(checkpointed(_postings(documents, words, percent)))
    members = checkpointed(distinct.join(families.withColumnRenamed("id", "family"), "family").drop("digest", "family"))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("first").alias("doc_id"), "copies", "component", "block",
            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        )
    )
    texts = documents.select("doc_id", "text").join(dealt, "doc_id")
    linked = checkpointed(
        texts.groupBy("component", "i", "j").applyInPandas(_link_family(words, percent), "a long, b long, links long")
    )
    reached = linked_groups(linked).withColumnRenamed("group", "component")
    links = linked.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    sets = (
        distinct.join(links, "first", "left")
        .join(reached.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "digest",
            F.coalesce("component", "first").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.join(sets, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
