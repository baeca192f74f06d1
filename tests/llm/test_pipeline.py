"""The stages in turn on made-up documents with one case for each."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice(["en", "ora", "ist", "uma"]) * rng.randint(1, 3) for _ in range(n))
    item = prose(40)
    rows = [(k, prose(60), "xx", f"s{k % 2}", 0) for k in range(60)]
    rows += [(100 + k, "!! ".join(prose(50).upper().split()), "xx", "s1", 0) for k in range(30)]
    rows += [(200, rows[3][1], "xx", "s1", 0), (201, rows[4][1] + " more", "xx", "s0", 0), (202, f"{prose(20)} {item} {prose(20)}", "xx", "s1", 0)]
    rows += [(203, f"{prose(40)} mara.12@mail7.example.com {prose(20)}", "xx", "s1", 0)]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    labels = [(k, 1, 0) for k in range(60)] + [(100 + k, 0, 0) for k in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r for r in docs.collect()})
    good = set(range(60)) | {200, 201, 202, 203}
    assert [set(k) for k in kept] == [good, good - {200, 201}, good - {200, 201, 202}, good - {200, 201, 202}]
    assert "mara" not in kept[3][203].text and kept[3][203].n_chars == len(kept[3][203].text)
    mixed = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in mixed} <= set(kept[3]) and all(1 <= r.mix_copies <= 3 for r in mixed)


def test_repeated_rows_and_rows_without_id(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice(["en", "ora", "ist", "uma"]) * rng.randint(1, 3) for _ in range(n))
    item, clean, other = prose(40), prose(60), prose(60)
    rows = [(1, clean, "s0")] * 3 + [(None, other, "s0")] * 2 + [(None, f"{prose(20)} {item}", "s0"), (2, prose(60), "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    listed = lambda table: sorted((r.doc_id or 0, r.text) for r in table.collect())
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert listed(single) == sorted({(k or 0, t) for k, t, _ in rows})
    kept = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert listed(kept) == sorted({(k or 0, t) for k, t, _ in rows if item not in t})
    mixed = corpus_pipeline.mix(spark, kept, str(tmp_path))
    assert listed(mixed) == listed(kept) and {r.mix_copies for r in mixed.collect()} == {1}
    assert sum(r.mix_copies for r in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()) == len(rows)


def test_extra_columns_with_any_name_and_empty_tables(spark, tmp_path):
    row = (1, "some words that stay as they are", "s0", 7, 8, "x", {"a": 1})
    schema = "doc_id long, text string, source string, n_chars long, mix_copies int, _key string, key map<string,int>"
    spark.createDataFrame([(1, "what is the name of the river that runs here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    given = spark.createDataFrame([row, row, (None, None, None, None, None, None, None)], schema)
    for docs, left in [(given, 2), (given.limit(0), 0)]:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == given.columns
        assert docs.count() == left
        mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
        assert [(r["mix_copies"], r["_key"], r["key"]) for r in mixed] == [(1, "x", {"a": 1})][:left]
