"""Surrogates for personal data; all names, numbers and addresses here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerflow.llm.surrogates import find_entities, replace_distinctly, replace_personal_data, shared_surrogates

SAMPLES = [
    "mara.12@mail7.example.com", "+1 (017) 555-7713", "97.51.17.173", "9807915762804490", "4111-1111-1111-1111",
    "9b0b3c6a43eb78aa99cbd7049c572391524f37a8", "Frau Anna Schmidt", "Mr. Бориса".replace("Бориса", "Борис"),
]


def replaced(spark, texts, key="k1"):
    table = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, entity string")
    return [(r.text, r.n) for r in replace_personal_data(table, key, "n").orderBy("doc_id").collect()]


def test_each_kind_keeps_its_form(spark):
    out = [t for t, _ in replaced(spark, SAMPLES)]
    for before, after in zip(SAMPLES, out):
        assert after != before
        shape = lambda s: re.sub(r"\d+", "9", re.sub(r"[^\W\d_]", "a", s))
        if "@" in before:
            assert after.endswith(".example") and len(after) == len(before) + 8
        else:
            assert shape(after) == shape(before)
    assert out[1].startswith("+1 (") and all(int(p) < 256 for p in out[2].split("."))
    assert re.fullmatch(r"Frau [A-Z][a-z]{3} [A-Z][a-z]{6}", out[6]) and out[6][8] == "a" or out[6].startswith("Frau ")
    assert re.fullmatch(r"Mr\. [А-Я][а-я]{4}", out[7])


def test_same_value_same_surrogate_and_nothing_else_changes(spark):
    texts = [f"Before {SAMPLES[0]}, between\n{SAMPLES[2]} {SAMPLES[0]}", f"({SAMPLES[0]})", "Version 1.2.3 of 2024-01-05: 12345 words", "", None]
    (first, n), (second, _), *plain = replaced(spark, texts)
    name = second[1:-1]
    assert n == 3 and first.startswith(f"Before {name}, between\n") and first.endswith(f" {name}")
    assert plain == [(texts[2], 0), ("", 0), (None, 0)]
    assert replaced(spark, texts, "k2")[1][0] != second


def test_names_without_title_and_their_later_mentions(spark):
    texts = ["Today Anna Schmidt came. Later Schmidt left, and Anna stayed.", "Frau Olga Schmidt wrote; Schmidt signed.", "The Schmidt family"]
    (first, n), (second, m), third = replaced(spark, texts)
    given, last = re.fullmatch(r"Today (\w+) (\w+) came\. Later \2 left, and \1 stayed\.", first).groups()
    assert n == 3 and given != "Anna" and last != "Schmidt"
    assert m == 2 and re.fullmatch(rf"Frau \w+ {last} wrote; {last} signed\.", second)
    assert third == (texts[2], 0)


def test_more_numbers_and_alphabets(spark):
    values = ["5551234567", "123-45-6789", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "Mr Νίκος", "Mr Łąćż", "Sr Ñuñ"]
    for before, (after, n) in zip(values, replaced(spark, values)):
        assert n == 1 and len(after) == len(before)
        assert all(a != b for a, b in zip(before.split()[-1:], after.split()[-1:]))


def test_no_surrogate_is_shared(spark):
    ips = F.concat_ws(".", F.lit("10"), F.lit("0"), F.floor(F.col("id") / 256), F.col("id") % 256)
    phones = F.format_string("+1 (212) 555-%04d", F.col("id") % 10_000)
    table = spark.range(4000).select(F.concat_ws(" ; ", ips, phones, F.format_string("a%d@b.org", "id")).alias("text"))
    assert table.select(F.sum(F.size(find_entities(F.col("text"))))).first()[0] == 12_000
    pairs = replace_personal_data(table, "k", pairs="pairs").select(F.inline("pairs"))
    assert pairs.count() == 12_000 and pairs.where("value = surrogate").isEmpty()
    assert shared_surrogates(pairs).collect() == []
    assert replace_distinctly(table, "k", "n").agg(F.sum("n")).first()[0] == 12_000


def test_shared_surrogates_are_reported(spark):
    pairs = spark.createDataFrame([("Ann", "Eva"), ("ANN", "EVA"), ("Bob", "Tim"), ("Rob", "Tim")], "value string, surrogate string")
    assert [r.surrogate for r in shared_surrogates(pairs).collect()] == ["tim"]


def test_short_names_never_stand_for_themselves(spark):
    names = ["Li", "Wu", "Ma", "Jo", "Ng", "Io"]
    for key in ["corpus", "a", "b", "c", "d", "e"]:
        for name, (after, n) in zip(names, replaced(spark, [f"Dr. {name}" for name in names], key)):
            assert n == 1 and len(after) == len(name) + 4 and after[4:] != name


def test_every_part_of_a_name_is_replaced(spark):
    names = [
        "Anna Maria Schmidt", "Mr McDonald", "John F. Kennedy", "Dr. O'Brien", "Frau Schmidt-Meier", "Sarah Jones-Brown", "ANNA SCHMIDT",
        "Peter van der Berg", "MR SMITH", "Jean-Luc Moreau",
    ]
    kept = {"Mr", "Dr", "Frau", "MR", "van", "der"}
    for name, (after, n) in zip(names, replaced(spark, [f"so {name}, then" for name in names])):
        before, now = (re.findall(r"\w+", t) for t in (name, after[3:-6]))
        assert n == 1 and len(before) == len(now)
        assert all((a == b) == (a in kept) for a, b in zip(before, now)), (name, after)
    (text, n), = replaced(spark, ["ANNA SCHMIDT spoke. Schmidt-Meier and Schmidt left Von Anna."])
    assert n == 4 and "schmidt" not in text.lower() and "Von" in text


def test_order_numbers_are_no_phone_numbers(spark):
    texts = ["Order 2345678901 came", "order number 2345678901", "Invoice no. 2345678901", "IBM and NASA Met Today"]
    assert replaced(spark, texts) == [(t, 0) for t in texts]


def test_extra_columns_with_any_name(spark):
    table = spark.createDataFrame([("x", "Dr. Li", 5, {"a": 1})], "_found string, text string, n int, _ map<string,int>")
    row, = replace_distinctly(table, "k", "n").collect()
    assert (row["_found"], row["n"], row["_"]) == ("x", 1, {"a": 1}) and row["text"] != "Dr. Li"
    assert replace_distinctly(table.limit(0), "k").collect() == []
