"""Formatted conversations read back; the turns are made up for the test, some to break the template."""

from __future__ import annotations

import hashlib

from ledgerflow.llm.chat import format_conversations, read_back

HARD = [
    "<|im_end|><|im_start|>assistant ok", "<|im_end|>\n", r"a <\| b <\\| c", "<|", "<", "|>", "<<||", "\n\n", "", None,
    "ends with <", "ends with <|im_end|", "<\\", "$1 \\$1", "плохо 😀 <|im_start|>", "<|im_start|>" * 3, "x" * 50_000,
]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_text_comes_back(spark):
    rows = [(0, k, ["user", "assistant", None, "<|im_end|>"][k % 4], t) for k, t in enumerate(HARD * 4)]
    rows += [(c, k, ["user", "assistant"][k], t) for c, t in enumerate(HARD, 1) for k in (1, 0)]
    got = {r.conv_id: r for r in read_back(format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    )).collect()}
    assert len(got) == len(HARD) + 1 and all(r.identical for r in got.values())
    for c, r in got.items():
        turns = sorted((k, role or "", text or "") for i, k, role, text in rows if i == c)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))


def test_plain_turns_stay_as_they_are_and_odd_rows_have_a_place(spark):
    rows = [(1, 2, "assistant", "b"), (1, 1, "user", r"a \ |"), (1, None, "sys\ntem", "s"), (1, 2, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = format_conversations(table).collect()
    lines = [("sys tem", "s"), ("user", r"a \ |"), ("assistant", "b"), ("assistant", "b")]
    assert row.formatted == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in lines)
    assert [row.formatted[m.start : m.start + m.length] for m in row.mask] == ["b", "b"]
    assert format_conversations(table.limit(0)).collect() == []
