"""Token counts against the tokenizer itself; the texts are made up for the test, some to break the cuts."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.tokens import Boundaries, count_tokens, read_model, token_counts

HARD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "▁", "a▁b ▁ c", "<s> </s> <unk> <|im_end|>", "\n\n a\n b", "x" * 3000, "日本語のテキスト。" * 200,
    "word " * 900, "tab\tand\r\nline " * 90, "😀 😀😀 é ｱ ﬁ   　", "\u0000 a\u0000b", "   lead and trail   ",
]


def test_parts_have_the_tokens_of_the_whole(spark):
    model = SentencePieceProcessor(model_proto=read_model())
    boundaries, draw = Boundaries.of(model), random.Random(5)
    assert boundaries.cut
    alphabet = [" ", "  ", "\n", "▁", "the", "ing", "日", "本", "é", "😀", "1", ".", "\t", "ж", "́", "a", "q"]
    texts = HARD + ["".join(draw.choices(alphabet, k=draw.randint(1, 300))) for _ in range(400)]
    expected = [len(model.encode(t or "")) for t in texts]
    for part, call in [(1, 40), (7, 1), (64, 10**6)]:
        assert token_counts(texts, model, boundaries, part, call).tolist() == expected
    assert len(list(boundaries.parts("a\nb c" * 100, 1))) > 150
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert [r.n for r in rows.select("doc_id", count_tokens(rows.text, read_model()).alias("n")).orderBy("doc_id").collect()] == expected
    assert rows.limit(0).select(count_tokens(rows.text, read_model())).collect() == []


def test_a_missing_model_is_named(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_model()
