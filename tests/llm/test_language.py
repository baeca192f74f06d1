"""The forward sums against all segmentations, and predictions on made-up sentences."""

from __future__ import annotations

import itertools

import numpy as np

from ledgerflow.llm.language import FLOOR, LanguageModel, Pieces, identify_languages, read_vocabulary, train_languages

VOCABULARY = ["▁", "▁a", "▁ab", "a", "b", "ab", "ba", "aba"]


def all_segmentations(word: str, probability: dict[str, float]) -> float:
    marked, total = "▁" + word, 0.0
    for cuts in itertools.product([False, True], repeat=len(marked) - 1):
        ends = [k + 1 for k, cut in enumerate(cuts) if cut] + [len(marked)]
        parts = [marked[a:b] for a, b in zip([0, *ends], ends)]
        total += np.prod([probability.get(p, FLOOR if len(p) == 1 else 0.0) for p in parts])
    return total


def test_forward_sums_all_segmentations():
    pieces = Pieces.of(VOCABULARY)
    values = np.random.default_rng(1).random(len(VOCABULARY))
    place = {v: int(np.searchsorted(pieces.hashes, Pieces.of([v]).hashes[0])) for v in VOCABULARY}
    table = np.array([[*(values[list(place.values()).index(k)] for k in range(len(VOCABULARY))), FLOOR]]).T
    model = LanguageModel(["x"], pieces, table)
    words = np.array(["a", "ab", "abab", "bac", "ccc", "ababababab"], dtype=object)
    want = [np.log(all_segmentations(w, dict(zip(VOCABULARY, values)))) for w in words]
    assert np.allclose(model.word_scores(words)[:, 0], want)


TEXTS = {
    "en": ["the house stands on the hill and the children play with the dog", "she was reading what they had written"],
    "de": ["das Haus steht auf dem Berg und die Kinder spielen mit dem Hund", "sie hat gelesen was wir geschrieben haben"],
    "fr": ["la maison est sur la colline et les enfants jouent avec le chien", "elle lisait ce que nous avons écrit"],
}


def test_languages_of_other_sentences(spark):
    rows = [(k, t, lang) for lang, texts in TEXTS.items() for k, t in enumerate(texts)] + [(9, None, "en"), (10, "x", None)]
    model = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), read_vocabulary())
    asked = [(1, "THE DOG and the children"), (2, "die Kinder und das Haus"), (3, "les enfants sur la maison"), (4, None), (5, ""), (6, "12 34 !?"), (7, "und das " * 300_000), (8, "½ ² ① 7"), (9, "½und²das①Haus")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in range(1, 10)] == ["en", "de", "fr", "und", "und", "und", "de", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[4].score == 0


def test_without_labelled_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train_languages(empty, VOCABULARY)
    assert identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), model).first()[1:] == ("und", 0.0)
