"""Conversations as training text that reads back to exactly the same turns.

A turn is written as ``<|im_start|>role``, a line feed, its text, ``<|im_end|>``
and a line feed. The grammar is deterministic: a text ends at the first ``<|``.
Every turn is rendered, parsed again and compared with its source. One
that doesn't come back the same is escaped, which puts a backslash into each
``<|`` (and one more where backslashes stand there already), and is compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != "")

    def read(turn: Column) -> Column:
        body = F.substring_index(turn, "<|", 1)
        role = F.substring_index(body, "\n", 1)
        text = body.substr(F.length(role) + 2, F.length(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, read)


def _safe(role: Column, text: Column) -> Column:
    """``role`` and ``text`` as they may stand in the template: plain if they come back, else escaped."""
    back = parse(render(role, text))
    same = (F.size(back) == 1) & (back[0]["role"] == role) & (back[0]["text"] == text)
    plain, escaped = F.struct(role.alias("role"), text.alias("text")), F.struct(escape(role).alias("role"), escape(text).alias("text"))
    return F.when(same, plain).otherwise(escaped)


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One formatted text for each conversation of ``conversations (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted``, ``mask`` (start, from 0, and length in characters of each text whose
    ``role`` is ``learn_from``; the template is never under the mask) and ``identical``: whether
    the parsed turns equal the source. Turns come by ``turn``, nulls first; equal ones by role and text. Null roles and
    texts are empty, a line feed in a role becomes a space, and repeated rows stay. A conversation is one row, so that its turns must
    fit into a task together.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    text = F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.select("conv_id", "turn", "role", "text", _safe(F.col("role"), F.col("text")).alias("safe"))
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "safe")))
    whole = rows.groupBy("conv_id").agg(turns.alias("turns"))
    rendered = whole.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
        F.transform("turns", lambda t: render(t["safe"]["role"], t["safe"]["text"])).alias("parts"),
        F.transform(
            "turns",
            lambda t: F.struct(
                (F.length(t["safe"]["role"]) + len(START) + 1).alias("before"),
                F.length(t["safe"]["text"]).alias("length"),
                (t["role"] == learn_from).alias("learn"),
            ),
        ).alias("spans"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def place(done: Column, span: Column) -> Column:
        text_at = done["at"] + span["before"]
        own = F.struct(text_at.alias("start"), span["length"].alias("length"))
        return F.struct(
            (text_at + span["length"] + len(END) + 1).alias("at"),
            F.when(span["learn"], F.concat(done["mask"], F.array(own))).otherwise(done["mask"]).alias("mask"),
        )

    formatted = rendered.select(
        "conv_id", "source", F.array_join("parts", "").alias("formatted"), F.aggregate("spans", start, place)["mask"].alias("mask")
    )
    return formatted.select("conv_id", "formatted", "mask", (parse(F.col("formatted")) == F.col("source")).alias("identical"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read from its text and mask alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed for each turn), ``loss_chars`` and
    ``loss_sha256`` (of all text under the mask, unescaped), ``formatted_chars`` and ``identical``.
    """
    masked = F.transform("mask", lambda m: unescape(F.substring(F.col("formatted"), m["start"] + 1, m["length"])))
    read = formatted.select(
        "*", parse(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss")
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "identical",
    )
