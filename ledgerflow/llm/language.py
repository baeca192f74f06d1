"""Language identification by unigram pieces, summed over all segmentations.

Each language is a distribution over the pieces of a fixed public vocabulary. The
probability of a word is the sum over every way to cut it into pieces, found by
the forward algorithm, for many words at once. Training is expectation
maximisation on word counts of labelled texts: Spark sums the expected piece
counts, and only vocabulary times languages numbers reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tokens import read_model

WORD = re.compile(r"[^\W\d_]{1,32}")  # longer runs of letters are scored in parts, which keeps sums within range
GAP = re.compile(r"[\W\d_]")
PRIME = np.uint64(0x100000001B3)
FLOOR = 1e-7  # probability of a single letter that is no piece
SLICE = 1_000_000  # characters of a text that are split into words at a time


def read_vocabulary(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model; those that start a word begin with ``▁``.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, a vocabulary of 32,000
    pieces for many languages under the Apache License 2.0.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=read_model(path))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix("▁").isalpha())


@dataclass
class Pieces:
    """Vocabulary as sorted hashes, to look up many substrings at once."""

    hashes: np.ndarray
    longest: int

    @classmethod
    def of(cls, vocabulary: list[str]) -> Pieces:
        hashes = np.zeros(len(vocabulary), np.uint64)
        with np.errstate(over="ignore"):
            for k, piece in enumerate(vocabulary):
                for letter in piece:
                    hashes[k] = (hashes[k] + np.uint64(ord(letter) + 1)) * PRIME
        return cls(np.unique(hashes), max(map(len, vocabulary)))

    def edges(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Lengths of the marked words, and their lattice.

        The lattice is a list of (start, end, words with a piece there, the pieces). A piece number
        of ``len(hashes)`` stands for an unknown single letter.
        """
        marked = np.array(["▁" + w for w in words])
        lengths = np.char.str_len(marked)
        codes = marked.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        lattice = []
        for start in range(codes.shape[1]):
            rows = np.flatnonzero(lengths > start)
            hashed = np.zeros(len(rows), np.uint64)
            for end in range(start + 1, min(start + self.longest, codes.shape[1]) + 1):
                inside = lengths[rows] >= end
                rows, hashed = rows[inside], (hashed[inside] + codes[rows[inside], end - 1] + np.uint64(1)) * PRIME
                place = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
                known = self.hashes[place] == hashed
                if end == start + 1:
                    lattice.append((start, end, rows, np.where(known, place, len(self.hashes))))
                elif known.any():
                    lattice.append((start, end, rows[known], place[known]))
        return lengths, lattice


def forward(lengths: np.ndarray, lattice: list, probability: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each prefix: position x word x language."""
    sums = np.zeros((lengths.max() + 1, len(lengths), probability.shape[1]))
    sums[0] = 1.0
    for start, end, rows, pieces in lattice:
        sums[end, rows] += sums[start, rows] * probability[pieces]
    return sums


def expected_counts(lengths: np.ndarray, lattice: list, probability: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that were ``seen`` so often (word x language)."""
    before = forward(lengths, lattice, probability)
    every = np.arange(len(lengths))
    after = np.zeros_like(before)
    after[lengths, every] = seen / before[lengths, every]
    counts = np.zeros_like(probability)
    for start, end, rows, pieces in reversed(lattice):
        through = probability[pieces] * after[end, rows]
        np.add.at(counts, pieces, before[start, rows] * through)
        after[start, rows] += through
    return counts


def split_words(text: str) -> Iterator[str]:
    """The lower-case words of a text, which is read in slices that end with a word."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + SLICE)
        end = gap.start() if gap else len(text)
        for word in WORD.findall(text[start:end].lower()):
            # Signs such as a half or a small two are no digits to the pattern, but no letters either.
            yield from [word] if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split()
        start = end


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    probability: np.ndarray  # piece x language; the last row is for unknown letters

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for k in range(0, len(words), 20_000):
            lengths, lattice = self.pieces.edges(words[k : k + 20_000])
            sums = forward(lengths, lattice, self.probability)
            scores[k : k + 20_000] = np.log(sums[lengths, np.arange(len(lengths))])
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Best language and its posterior probability for each text."""
        totals, words, owners = np.zeros((len(texts), len(self.languages))), [], []

        def add() -> None:
            if words:
                codes, distinct = pd.factorize(np.array(words, dtype=object))
                np.add.at(totals, np.array(owners), self.word_scores(distinct)[codes])
                words.clear()
                owners.clear()

        spoken = np.zeros(len(texts), bool)
        for k, text in enumerate(texts):
            for word in split_words(text or ""):
                words.append(word)
                owners.append(k)
                spoken[k] = True
                if len(words) >= 500_000:
                    add()
        add()
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        best = totals.argmax(axis=1)
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if s else "und" for b, s in zip(best, spoken)]
        return names, np.where(spoken, posterior, 0.0)


def train_languages(
    labelled: DataFrame, vocabulary: list[str], sample: int = 2000, rounds: int = 3, smoothing: float = 0.01
) -> LanguageModel:
    """Fit one piece distribution for each ``lang`` of ``labelled (doc_id, text, lang)``.

    ``sample`` bounds the texts learned from, about so many for each language, drawn by a hash of ``doc_id``.
    Rows without language are left out. Without any rows the model knows no language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, pieces = sorted(sizes), Pieces.of(vocabulary)
    probability = np.full((len(pieces.hashes) + 1, len(languages)), 1 / len(pieces.hashes))
    probability[-1] = FLOOR
    if not languages:
        return LanguageModel([], pieces, probability)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    share: Column = F.create_map(*[F.lit(v) for k in languages for v in (k, sample / sizes[k])])[F.col("lang")]
    place = {name: k for k, name in enumerate(languages)}

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found, seen = np.unique(np.array(list(split_words(text)) or [""]), return_counts=True)
                yield pd.DataFrame({"word": found, "language": place[lang], "seen": seen}).query("word != ''")

    counted = (
        rows.where(draw < share)
        .mapInPandas(words, "word string, language int, seen long")
        .groupBy("word", "language")
        .agg(F.sum("seen").alias("seen"))
        .persist()
    )
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], p: np.ndarray = probability) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(p)
            for batch in batches:
                codes, distinct = pd.factorize(batch["word"].to_numpy(object))
                seen = np.zeros((len(distinct), p.shape[1]))
                seen[codes, batch["language"]] = batch["seen"]
                for k in range(0, len(distinct), 20_000):
                    total += expected_counts(*pieces.edges(distinct[k : k + 20_000]), p, seen[k : k + 20_000])
            piece, language = np.nonzero(total[:-1])
            yield pd.DataFrame({"piece": piece, "language": language, "n": total[piece, language]})

        sums = counted.mapInPandas(expect, "piece int, language int, n double").groupBy("piece", "language")
        table = sums.agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((len(pieces.hashes), len(languages)), smoothing)
        counts[table["piece"], table["language"]] += table["n"]
        probability = np.vstack([counts / counts.sum(axis=0), np.full(len(languages), FLOOR)])
    counted.unpersist()
    return LanguageModel(languages, pieces, probability)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its posterior, 0 to 1) for each whole text.

    Texts that are null or have no letter get ``und`` and 0. So does every text when the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = shared.value.predict(list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    return documents.select("doc_id", "text").mapInPandas(identify, "doc_id long, lang_pred string, score double")
