"""Removal of repeated passages against a comparison of all stretches, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from ledgerflow.llm.repeated_units import remove_repeated_units, units


def looped(texts: dict[int, str | None], min_words: int) -> dict[int, tuple]:
    """Compare every stretch of lines and sentences with all stretches before it."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        parts = [u for u in units(text or "") if u[2]]
        edges = [start for start, _, _ in parts] + [len(text or "")]
        gone = [False] * edges[-1]
        for i in range(len(parts)):
            for j in range(i + 1, len(parts) + 1):
                if sum(len(plain.split()) for _, _, plain in parts[i:j]) >= min_words:
                    stretch = tuple(plain for _, _, plain in parts[i:j])
                    if stretch in seen:
                        start, end = edges[i], edges[j]
                        gone[start:end] = [True] * (end - start)
                    seen.add(stretch)
        removed = [(m.start(), m.end() - m.start()) for m in re.finditer("1+", "".join("01"[g] for g in gone))]
        out[doc] = (None if text is None else "".join(c for c, g in zip(text, gone) if not g), removed)
    return out


def test_units_cover_the_text():
    for text in ["", "\n", "a. b\nc", "one two.  three! \n\n four", "1.5 is a number. ok?yes", "x" * 100_000, "é.\r\n😀 z"]:
        found = list(units(text))
        assert "".join(text[a:b] for a, b, _ in found) == text


@pytest.mark.parametrize("min_words", [4, 15])
def test_same_as_a_comparison_of_all_stretches(spark, min_words):
    rng = random.Random(2)
    sentences = [" ".join(rng.choices(["the", "Of", "été", "😀", "w1", "w2"], k=rng.randint(1, 9))) + rng.choice([".", "!", ""]) for _ in range(60)]
    texts = {k: rng.choice([" ", "\n"]).join(rng.choices(sentences, k=rng.randint(0, 14))) for k in range(150)}
    texts |= {500: None, 501: "", 502: "A  b c\td.\nA b c D.", 503: "long line " * 30_000}
    table = spark.createDataFrame([(k, t) for k, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in remove_repeated_units(table.repartition(5), min_words).collect()}
    assert got == looped(texts, min_words)
    assert remove_repeated_units(table.limit(0)).collect() == []


def test_rows_with_one_id_and_different_texts_stay_apart(spark):
    passage = "one two three four five six seven eight."
    rows = [(1, passage + " and then"), (1, "Nothing of that kind stands in this other text at all. Short."), (2, passage), (2, passage), (None, passage)]
    got = remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(0, passage), (1, rows[0][1]), (1, rows[1][1]), (2, ""), (2, "")])


def test_text_without_spaces_and_long_runs_of_marks(spark):
    line = "人人生而自由在尊严和权利上一律平等"
    rows = [(1, line), (2, f"前言\n{line}"), (3, "." * 400_000 + "x"), (4, "?!" * 200_000 + " x")]
    got = {r.doc_id: r.text for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()}
    assert got == dict(rows) | {2: "前言\n"}


def test_passages_of_short_lines_go_and_common_short_sentences_stay(spark):
    verse = "\n".join(f"line {k} of it" for k in range(13))
    common = "All rights are reserved by the owner."
    rows = [(1, f"{verse}\n{common}"), (2, f"Before.\n{verse}\n\nAfter. {common}"), (3, common)]
    got = {r.doc_id: r.text for r in remove_repeated_units(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: f"Before.\nAfter. {common}", 3: common}
