"""Benchmark questions in documents, also where their numbers, names or units were exchanged.

Texts become templates: numbers, units and capitalised words turn into typed placeholders,
and case and punctuation are dropped. Windows of a template are joined by hash
with those of the benchmark items. As a copy in other case shows no names, a second template keeps them as words. The values behind the placeholders must then
agree: each value of the item has to stand for the same value throughout one
occurrence, as it does in a question that was given new parameters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

UNITS = [
    "mm", "cm", "km", "mg", "kg", "ml", "min", "hours", "minutes", "seconds", "days", "meters", "metres", "kilometers",
    "miles", "feet", "inches", "grams", "kilograms", "pounds", "liters", "litres", "dollars", "euros", "cents",
    "percent", "degrees",
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _slot_type(word: Column) -> Column:
    """1 for a number, 2 for a unit, 3 for a capitalised word, null for a literal word."""
    first, second = F.substring(word, 1, 1), F.substring(word, 2, 1)
    return (
        F.when(first.between("0", "9"), 1)
        .when((first != F.lower(first)) & (second != F.upper(second)), 3)
        .when(word.isin(UNITS + [u.upper() for u in UNITS]), 2)
        .cast("long")
    )


def _templates(table: DataFrame, key: str, window: int) -> DataFrame:
    """``key`` and the hashes of each run of ``window`` words (a power of two) in ``text``, in order.

    ``named`` has placeholders for capitalised words, and ``plain`` has them as lower-case words.
    """
    named = F.transform("words", lambda w: F.coalesce(_slot_type(w), F.xxhash64(F.lower(w))))
    lowered = lambda w: F.when(F.lower(w).isin(UNITS), 2).otherwise(F.xxhash64(F.lower(w)))
    plain = F.zip_with("words", "named", lambda w, h: F.when(h == 3, lowered(w)).otherwise(h))
    runs = table.select(key, _words(F.col("text")).alias("words")).withColumn("named", named)
    runs = runs.select(key, "named", plain.alias("plain"))
    length = 1
    while length < window:
        # A run's hash comes from two runs of half its length; runs that reach past the end stay null.
        def doubled(hashes: str) -> Column:
            later = F.slice(hashes, length + 1, F.greatest(F.size(hashes) - length, F.lit(0)))
            return F.zip_with(hashes, later, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b))).alias(hashes)

        runs = runs.select(key, doubled("named"), doubled("plain"))
        length *= 2
    return runs


def document_windows(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``position`` (from 0) and ``hash`` of each window, twice where it holds a capitalised word."""
    others = F.zip_with("named", "plain", lambda a, b: F.when(a != b, b))
    runs = _templates(documents, "doc_id", window).select("doc_id", F.size("named").alias("n"), F.concat("named", others).alias("hashes"))
    # Not posexplode: the optimiser would add a check for empty arrays and work out all of the above once more for it.
    exploded = runs.select("doc_id", "n", F.posexplode_outer("hashes").alias("at", "hash")).where("hash IS NOT NULL")
    return exploded.select("doc_id", (F.col("at") % F.col("n")).alias("position"), "hash")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id``, ``item_at``, ``hash``, ``named`` and ``rich`` of the windows that say enough.

    ``named`` is the same for windows of one template. ``rich`` windows have enough literal words besides their names.
    """
    words = F.slice(_words(F.col("item_text")), F.col("item_at") + 1, window)
    slots = lambda *types: F.size(F.filter(words, lambda w: F.coalesce(_slot_type(w).isin(*types), F.lit(False))))
    units = F.size(F.filter(words, lambda w: (_slot_type(w) == 3) & F.lower(w).isin(UNITS)))
    return (
        _templates(items.withColumnRenamed("item_text", "text"), "item_id", window)
        .select("item_id", F.posexplode(F.arrays_zip("named", "plain")).alias("item_at", "both"))
        .select("item_id", "item_at", "both.*")
        .where("named IS NOT NULL")
        .join(items, "item_id")
        .withColumn("rich", slots(1, 2, 3) * 2 <= window)
        .where((slots(1, 2) + units) * 2 <= window)
        .withColumn("hash", F.explode(F.array_distinct(F.array(F.when(F.col("rich"), F.col("named")).otherwise(F.col("plain")), "plain"))))
        .select("item_id", "item_at", "hash", "named", "rich")
    )


def _occurrences(places: DataFrame, drift: int) -> DataFrame:
    """Add ``occurrence`` to the places of each document and item; a place belongs to three occurrences.

    Places whose ``position - item_at`` is alike, in steps of up to ``drift`` words, come from one copy of the item:
    a new value may have more words than the old one. All places together are the second, for an
    item that stands in the document in scattered parts. The third is the run of places that follow each other word by word.
    """
    offset = F.col("position") - F.col("item_at")
    pair = Window.partitionBy("doc_id", "item_id").orderBy("offset")
    placed = places.withColumn("offset", offset).withColumn("step", F.col("offset") - F.lag("offset").over(pair))
    copy = F.sum(F.when(F.col("step") > drift, 1).otherwise(0)).over(pair)
    before = F.row_number().over(Window.partitionBy("doc_id", "item_id", "offset").orderBy("item_at"))
    kinds = {"copy": F.col("copy"), "all": F.lit(0), "run": F.col("offset")}
    labels = [
        F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"), (F.col("start") if kind == "run" else F.lit(0)).cast("long").alias("start"))
        for kind, number in kinds.items()
    ]
    return placed.withColumn("copy", copy).withColumn("start", F.col("item_at") - before).withColumn("occurrence", F.explode(F.array(*labels)))


def find_exact_items(documents: DataFrame, items: DataFrame, window: int, min_share: float) -> list[DataFrame]:
    """Items found word by word but for case, by windows of ``window`` words or, where an item is shorter, as a whole.

    One DataFrame for each length of window that ``items`` need, so that the others cost nothing.
    """
    words = items.select("item_id", F.col("item_text").alias("text"), F.least(F.size(_words(F.col("item_text"))), F.lit(window)).alias("n"))
    words = words.where("n > 0")

    def phrases(table: DataFrame, key: str, n: int) -> DataFrame:
        single = F.transform(_words(F.col("text")), lambda w: F.xxhash64(F.lower(w)))
        runs = table.select(key, single.alias("single")).select(key, "single", F.col("single").alias("hashes"))
        for k in range(1, n):
            later = F.slice("single", k + 1, F.greatest(F.size("single") - k, F.lit(0)))
            longer = F.zip_with("hashes", later, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
            runs = runs.select(key, "single", longer.alias("hashes"))
        return runs.select(key, F.explode_outer("hashes").alias("hash")).where("hash IS NOT NULL").distinct()

    found = []
    for n in sorted(r.n for r in words.select("n").distinct().collect()):
        wanted = phrases(words.where(F.col("n") == n), "item_id", n)
        totals = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("windows"))
        same = phrases(documents, "doc_id", n).join(wanted, "hash").groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("found"))
        share = F.col("found") / F.col("windows")
        found.append(same.join(totals, "item_id").where(share >= min_share).select("doc_id", "item_id", share.alias("share"), F.lit(0).alias("changed_slots")))
    return found


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.3, max_conflicts: float = 0.2,
    min_run: int = 13,
) -> DataFrame:
    """The benchmark items that documents contain, one row per ``doc_id`` and ``item_id``.

    An item counts as contained when one occurrence in the document has at least ``min_share`` of
    its windows (column ``share``), or ``min_run`` words of it in a row, and at most a share of ``max_conflicts`` of its
    slot values stand for more than one value there. ``changed_slots`` counts the slot values that
    differ from the item's, in the most complete occurrence. Windows in which placeholders outnumber literal words say
    too little and don't count. Items with no other windows, and those of fewer than ``window`` words, are
    looked for word by word. Null and empty texts match nothing, and repeated rows of either table add nothing.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", F.col("text").alias("item_text")).dropDuplicates(["item_id"])
    windows = item_windows(items, window)
    totals = windows.groupBy("item_id").agg(
        F.count_distinct("named").alias("windows"), F.count_distinct(F.when(F.col("rich"), F.col("named"))).alias("rich_windows")
    )

    def share(places: Column) -> Column:
        """Names may be new in a copy, so that windows full of them can be missing: the rich ones count by themselves too."""
        rich = F.filter(places, lambda p: p["rich"])
        return F.greatest(
            F.size(F.array_distinct(places["named"])) / F.col("windows"),
            F.size(F.array_distinct(rich["named"])) / F.nullif(F.col("rich_windows"), F.lit(0)),
        )

    run_windows = min_run - window + 1
    place = F.struct("position", "item_at", "named", "rich")
    matched = (
        document_windows(documents, window)
        .join(windows, "hash")
        .groupBy("doc_id", "item_id")
        .agg(F.collect_set(place).alias("places"))
        .join(totals, "item_id")
        .where((share(F.col("places")) >= min_share) | (F.size(F.array_distinct("places.item_at")) >= run_windows))
        .select("doc_id", "item_id", "windows", "rich_windows", F.explode("places").alias("place"))
        .select("doc_id", "item_id", "windows", "rich_windows", "place.*")
    )
    occurrences = (
        _occurrences(matched, drift=2)
        .groupBy("doc_id", "item_id", "occurrence", "windows", "rich_windows")
        .agg(F.collect_set(place).alias("places"))
        .withColumn("share", share(F.col("places")))
        .where((F.col("share") >= min_share) | ((F.col("occurrence.kind") == "run") & (F.size("places") >= run_windows)))
        .groupBy("doc_id", "item_id")
        .agg(F.collect_list(F.struct("share", "places")).alias("occurrences"))
        .join(items, "item_id")
    )
    # Few documents are left here. Their words are written down, or each comparison below would split the text again.
    both = checkpointed(documents.select("doc_id", "text").join(occurrences, "doc_id").select(
        "doc_id", "item_id", "occurrences", _words(F.col("text")).alias("words"), _words(F.col("item_text")).alias("item_words")
    ))

    def slots(place: Column) -> Column:
        typed = F.filter(
            F.sequence(F.lit(0), F.lit(window - 1)), lambda k: _slot_type(F.get("item_words", place["item_at"] + k)).isNotNull()
        )
        return F.transform(
            typed,
            lambda k: F.struct(
                F.lower(F.get("item_words", place["item_at"] + k)).alias("item"),
                F.lower(F.get("words", place["position"] + k)).alias("document"),
            ),
        )

    def compared(found: Column) -> Column:
        return F.struct(found["share"].alias("share"), F.array_distinct(F.flatten(F.transform(found["places"], slots))).alias("pairs"))

    def judged(found: Column) -> Column:
        values = F.size(F.array_distinct(found["pairs"]["item"]))
        changed = F.size(F.filter(found["pairs"], lambda p: p["item"] != p["document"]))
        agree = F.size(found["pairs"]) - values <= max_conflicts * values
        return F.when(agree, F.struct(found["share"].alias("share"), (-changed).alias("same")))

    best = F.array_max(F.transform(F.transform("occurrences", compared), judged))
    found = (
        both.select("doc_id", "item_id", best.alias("best"))
        .where("best IS NOT NULL")
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", "best.share", (-F.col("best.same")).alias("changed_slots"))
    )
    exact = find_exact_items(documents, items.join(totals, "item_id", "left_anti"), window, min_share)
    return reduce(DataFrame.unionByName, exact, found)
