"""Removal of passages that occur before, in this or another document.

A text is cut into lines, and these at the ends of sentences, so that a passage is also found where it was
pasted into a line. Units are normalised (lower case, single spaces) and hashed. A stretch of neighbouring units
is a passage if it has enough words; so a list, a verse or a dialogue counts although each of its lines is short, and
a common short sentence alone does not. Over the whole corpus, each passage keeps its first occurrence, by ``doc_id`` and
position; all later ones are removed. Their places in the original text are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

# A run of marks is looked at once, from its first one, or long runs of dots would take quadratic time.
UNIT = re.compile(r"[^\n]*?(?:(?<![.!?])[.!?]++(?=\s)[^\S\n]*|\n|$)")
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")  # scripts without spaces between words


def units(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and normalised text of each line or sentence; together they cover the text."""
    for match in UNIT.finditer(text):
        if match.end() > match.start():
            yield match.start(), match.end(), " ".join(match[0].lower().split())


def length_in_words(plain: str) -> int:
    """Words of a normalised unit; in scripts without spaces two characters count as one."""
    words = plain.count(" ") + 1
    return words if plain.isascii() else words + len(UNSPACED.findall(plain)) // 2


def _digest(data: bytes) -> bytes:
    """96 bits, in which even 10 trillion passages are unlikely to collide once."""
    return hashlib.blake2b(data, digest_size=12).digest()


def passages(text: str, min_words: int) -> Iterator[tuple[bytes, int, int]]:
    """Digest, start and end of the shortest passages that begin or end at each unit of ``text``.

    Whatever longer stretch two texts have in common, these passages cover it in both. Blank lines belong to the unit before them.
    """
    parts = [(start, plain) for start, _, plain in units(text) if plain]
    edges = [start for start, _ in parts] + [len(text)]
    before = np.cumsum([0] + [length_in_words(plain) for _, plain in parts])
    ends = np.searchsorted(before, before + min_words)
    starts = np.searchsorted(before, before - min_words, side="right") - 1
    found = {(i, int(j)) for i, j in enumerate(ends) if j <= len(parts)} | {(int(i), j) for j, i in enumerate(starts) if i >= 0}
    marks = [_digest(plain.encode()) for _, plain in parts] if found else []
    for i, j in found:
        yield _digest(b"".join(marks[i:j])), edges[i], edges[j]


def find_passages(documents: DataFrame, min_words: int) -> DataFrame:
    """``digest``, ``doc_id``, ``version`` (of its text), ``start`` and ``end`` of the passages with at least ``min_words`` words."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.iloc[at : at + 200]
                found = [
                    (digest, doc, version, start, end)
                    for doc, version, text in zip(rows["doc_id"], rows["version"], rows["text"])
                    for digest, start, end in passages(text or "", min_words)
                ]
                yield pd.DataFrame(found, columns=["digest", "doc_id", "version", "start", "end"])

    return documents.select("doc_id", "version", "text").mapInPandas(cut, "digest binary, doc_id long, version long, start int, end int")


def _disjoint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join the passages of each text that overlap or touch."""
    for batch in batches:
        places = []
        for spans in batch["spans"]:
            joined: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if not joined or start > joined[-1]["start"] + joined[-1]["length"]:
                    joined.append({"start": start, "length": end - start})
                else:
                    joined[-1]["length"] = max(end - joined[-1]["start"], joined[-1]["length"])
            places.append(joined)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "version": batch["version"], "removed": places})


def remove_repeated_units(documents: DataFrame, min_words: int = 25) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the ``removed`` places of each document.

    A line or sentence goes if it lies in a stretch of whole ones, with at least ``min_words`` words together, that occurs
    before. The first occurrence of every line and sentence stays. The default finds passages of 50 words also where up
    to half of them stand in sentences that are cut off at the passage's ends.

    ``removed`` lists ``start`` (from 0, in characters of the original) and ``length``, in order.
    Null texts stay null. Equal rows are one document; rows with the same ``doc_id`` and different texts are
    documents of their own. Texts without ``doc_id`` stay as they are.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("version"))
    # Passages take more room than the texts. They are found twice, once to group and once to join them, rather than written down.
    found = find_passages(documents.where("doc_id IS NOT NULL"), min_words)
    # Written down, the first places are joined by plain shuffles, which Spark can split for a very common passage.
    first = checkpointed(
        found.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "version", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    later = (
        found.join(first, "digest")
        .where(F.struct("doc_id", "version", "start") > F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .mapInPandas(_disjoint, "doc_id long, version long, removed array<struct<start:long,length:long>>")
    )
    joined = documents.join(later, ["doc_id", "version"], "left")
    # Each removed span ends a piece of what stays; the last piece runs to the end of the text.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda r: r["start"] + r["length"]))
    ends = F.concat(F.col("removed.start"), F.array(F.length("text").cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a.cast("int") + 1, (b - a).cast("int")))
    return joined.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
        F.coalesce("removed", F.array().cast("array<struct<start:long,length:long>>")).alias("removed"),
    )
