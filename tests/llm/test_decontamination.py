"""Benchmark items in made-up documents: verbatim, with new parameters, and with inconsistent ones."""

from __future__ import annotations

from ledgerflow.llm.decontamination import find_benchmark_items

ITEM = (
    "A train leaves the old station with Anna at 7 in the morning and travels 120 km before noon. "
    "How many km does Anna still have to travel if the whole way takes 300 km and she started at 7?"
)
FILLER = "the quiet river runs past green hills where nobody has counted sheep for a long while now"


def found(spark, texts: list[str | None], items: list[str | None]) -> dict:
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r for r in find_benchmark_items(documents, benchmark).collect()}


def test_verbatim_and_reparameterised_items(spark):
    renamed = ITEM.replace("Anna", "Boris").replace("120", "1,450").replace("300", "9000").replace("km", "miles")
    mixed = ITEM.replace("Anna at 7", "Carla at 8").replace("120 km", "5 miles").replace("300 km", "5 cm")
    rows = found(
        spark,
        [f"{FILLER} {ITEM} {FILLER}", f"{FILLER}. {renamed}", FILLER, None, "", mixed, ITEM.replace(' ', '*** '), ITEM + " " + ITEM],
        [ITEM, None, "too short", "something else altogether that no document in this small table ever says"],
    )
    assert sorted(rows) == [(0, 0), (1, 0), (6, 0), (7, 0)]
    assert rows[0, 0].changed_slots == 0 and rows[0, 0].share > 0.9
    # The name, the unit and 300 changed once each; "1,450" is two words, and 120 stands for either.
    assert rows[1, 0].changed_slots == 5


def test_each_occurrence_is_judged_by_itself(spark):
    variant = ITEM.replace("Anna", "Boris").replace("120", "450").replace("300", "900").replace("at 7", "at 9").replace("km", "miles")
    twice = "A train travels 60 km in 2 hours. A train travels 90 km in 3 hours."
    rows = found(spark, [f"{ITEM} {FILLER} {variant}", f"{FILLER} {twice} {FILLER}"], [ITEM, twice])
    assert sorted(rows) == [(0, 0), (1, 1)]
    assert rows[0, 0].changed_slots == 0 and rows[1, 1].changed_slots == 0


def test_copies_in_other_case(spark):
    item = "Anna Berg and Boris Falk meet Carla Dorn near Old Mill Road, then Anna Berg walks 12 km with Carla Dorn to New Hill Farm."
    rows = found(spark, [item.lower(), item.upper(), item.lower().replace("12", "31"), FILLER], [item])
    assert {k: r.changed_slots for k, r in rows.items()} == {(0, 0): 0, (1, 0): 0, (2, 0): 1}


def test_short_items_numbers_and_questions_without_their_passage(spark):
    passage = " ".join(f"{a}{b}" for a in ["lor", "mip", "tas", "ver", "nol", "qui", "dra", "sep"] for b in ["an", "em", "is", "ok", "ub", "yr", "ax", "el"])
    question = "which of the seven old bridges did the keeper of the lighthouse cross before the storm came"
    items = ["What is the capital of France?", "12 + 7 * 3 - 45 + 6 * 18 - 9 + 2 = ?", f"{passage}. {question}?"]
    texts = [f"{FILLER}. {items[0]} {FILLER}", f"{FILLER}: {items[1]}", f"{FILLER}. {question}? {FILLER}", "What is the capital of Spain? 12 + 8"]
    assert sorted(found(spark, texts, items)) == [(0, 0), (1, 1), (2, 2)]


def test_empty_tables(spark):
    assert found(spark, [], [ITEM]) == {}
    assert found(spark, [ITEM], []) == {}
