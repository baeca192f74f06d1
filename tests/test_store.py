"""Order-table audits, comparisons and loads: SQL statements, brute force and edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from support import assert_same_rows, data_dir, duck_rows

from ledgerflow.operators.loading import AppendTable, load_pending_files
from ledgerflow.operators.order_lines import parse_order_lines
from ledgerflow.plans import feed, store

CASES = [
    (store.bad_amounts, store.BAD_AMOUNTS_SQL),
    (store.schema_diff, store.SCHEMA_DIFF_SQL),
    (store.order_audit, store.ORDER_AUDIT_SQL),
    (store.order_export, store.ORDER_EXPORT_SQL),
    (store.store_feed_mismatches, store.STORE_FEED_MISMATCHES_SQL),
    (store.ingest_valid_rows, store.INGEST_VALID_ROWS_SQL),
    (store.upsert_order_status, store.UPSERT_ORDER_STATUS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, fn, sql, which):
    base = data_dir(which)
    assert_same_rows(fn(spark, base), base, sql)


def sequential_file_load(base: str):
    """Brute force: load files one at a time in name order against a growing set of ids."""
    _, lines = duck_rows(base, feed.PARSED_FEED_SQL + """
        SELECT batch_file, order_id, ts, customer_id, amt, status, reason FROM v ORDER BY batch_file""")
    _, stored = duck_rows(base, "SELECT order_id FROM order_store")
    target = {r[0] for r in stored}
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r[0], []).append(r)
    report, inserted = {}, {}
    for f in sorted(by_file):
        rows = by_file[f]
        counts: dict[int, int] = {}
        for r in rows:
            if r[1] not in target:
                counts[r[1]] = counts.get(r[1], 0) + 1
        if any(r[6] is not None for r in rows) or any(n >= 2 for n in counts.values()):
            report[f] = (len(rows), 0, "rejected")
            continue
        new = 0
        for r in rows:
            if r[1] not in target:
                target.add(r[1])
                inserted[r[1]] = r
                new += 1
        report[f] = (len(rows), new, "loaded")
    return report, inserted


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_file_loads_match_sequential_brute_force(spark, which):
    base = data_dir(which)
    want_report, want_rows = sequential_file_load(base)
    got = {r.batch_file: (r.rows_read, r.rows_inserted, r.outcome) for r in store.incremental_load_counts(spark, base).collect()}
    assert got == want_report
    final = store.order_ingest(spark, base)
    _, stored = duck_rows(base, "SELECT count(*) FROM order_store")
    assert final.count() == stored[0][0] + len(want_rows)
    new = {r.order_id: r for r in final.join(spark.read.parquet(f"{base}/order_store.parquet").select("order_id"), "order_id", "left_anti").collect()}
    assert set(new) == set(want_rows)
    for k, r in new.items():
        w = want_rows[k]
        assert (r.order_ts, r.customer_id, r.amount, r.status) == (w[2], w[3], w[4], w[5])


def _lines(spark, ids):
    rows = [(i, "2024-01-01 00:00:00", 1, "1.00", "NEW", f) for f, i in ids]
    return parse_order_lines(spark.createDataFrame(
        rows, "order_id bigint, order_ts string, customer_id bigint, amount string, status string, batch_file string"))


def _target(spark, tmp_path, keys):
    base = tmp_path / "base"
    spark.createDataFrame(
        [(k, dt.datetime(2024, 1, 1), 1, D("1.00"), "NEW") for k in keys], store.ORDER_SCHEMA
    ).write.parquet(str(base))
    return AppendTable(loads=str(tmp_path / "loads"), schema=store.ORDER_SCHEMA, base=str(base))


def test_repeated_existing_key_is_filtered_and_rerun_inserts_nothing(spark, tmp_path):
    table = _target(spark, tmp_path, [1, 2])
    lines = _lines(spark, [("f1", 2), ("f1", 2), ("f1", 3)])
    r = load_pending_files(spark, table, lines).first()
    assert (r.rows_read, r.rows_inserted, r.outcome) == (3, 1, "loaded")
    assert sorted(x.order_id for x in table.read(spark).collect()) == [1, 2, 3]
    (again,) = load_pending_files(spark, table, lines).collect()
    assert (again.batch_file, again.rows_read, again.rows_inserted, again.outcome) == ("f1", 3, 0, "loaded")
    assert table.read(spark).count() == 3


def test_report_counts_the_rows_as_written(spark, tmp_path):
    table = _target(spark, tmp_path, [1])
    lines = _lines(spark, [("f1", 21), ("f1", 22), ("f2", 22), ("f2", 23)])
    report = {r.batch_file: r.rows_inserted for r in load_pending_files(spark, table, lines).collect()}
    written = spark.read.schema("order_id bigint, source_file string").parquet(table.loads).where("order_id IS NOT NULL")
    assert sorted(map(tuple, written.select("order_id", "source_file").collect())) == [(21, "f1"), (22, "f1"), (23, "f2")]
    assert report == {"f1": 2, "f2": 1} and "source_file" not in table.read(spark).columns


def test_repeated_new_key_rejects_the_file(spark, tmp_path):
    table = _target(spark, tmp_path, [1, 2])
    r = load_pending_files(spark, table, _lines(spark, [("f1", 3), ("f1", 3)])).first()
    assert (r.rows_read, r.rows_inserted, r.outcome) == (2, 0, "rejected")
    assert table.read(spark).count() == 2


def test_load_that_stopped_before_its_ledger_entry_does_not_count(spark, tmp_path, monkeypatch):
    """f1 repeats the new id 9 and must stay rejected, although a stopped run had inserted 9 from f2."""
    first = [("f1", 9), ("f1", 9), ("f2", 9), ("f2", 10)]
    table = _target(spark, tmp_path, [])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "record", stop)
        with pytest.raises(RuntimeError):
            load_pending_files(spark, table, _lines(spark, first))
    assert table.read(spark).count() == 0
    got = load_pending_files(spark, table, _lines(spark, [*first, ("f3", 11)])).collect()
    assert {r.batch_file: (r.rows_inserted, r.outcome) for r in got} == {
        "f1": (0, "rejected"), "f2": (2, "loaded"), "f3": (1, "loaded")
    }
    assert sorted(r.order_id for r in table.read(spark).collect()) == [9, 10, 11]


def test_earlier_load_unblocks_a_later_repeat(spark, tmp_path):
    """f2 repeats id 5, which f1 inserts first, so f2 loads; f3 repeats id 9, new, so it is rejected."""
    table = _target(spark, tmp_path, [])
    lines = _lines(spark, [("f1", 5), ("f2", 5), ("f2", 5), ("f2", 6), ("f3", 9), ("f3", 9), ("f4", 9)])
    got = {r.batch_file: (r.rows_inserted, r.outcome) for r in load_pending_files(spark, table, lines).collect()}
    assert got == {"f1": (1, "loaded"), "f2": (1, "loaded"), "f3": (0, "rejected"), "f4": (1, "loaded")}


def test_schema_diff_swapped_and_precision(spark):
    from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

    swapped = StructType([StructField("order_ts", TimestampNTZType()), StructField("order_id", LongType()),
                          StructField("customer_id", LongType()), StructField("amount", DecimalType(12, 2)),
                          StructField("status", StringType())])
    assert store.schema_diff_of(spark, swapped).where("NOT matches").count() == 2
    wider = StructType([StructField("order_id", LongType()), StructField("order_ts", TimestampNTZType()),
                        StructField("customer_id", LongType()), StructField("amount", DecimalType(20, 4)),
                        StructField("status", StringType())])
    assert store.schema_diff_of(spark, wider).where("NOT matches").count() == 0


def test_audit_of_empty_table(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], store.ORDER_SCHEMA).write.parquet(path)
    got = {r.check: (r.status, r.violations) for r in store.audit_order_table(spark, path, str(tmp_path / "out")).collect()}
    assert got == {
        "table_exists": ("passed", 0), "schema": ("passed", 0), "has_rows": ("failed", 1),
        "no_duplicate_ids": ("skipped", None), "amount_at_least_cent": ("skipped", None), "summary": ("failed", 3),
    }


def test_audit_finds_a_repeated_id(spark, tmp_path):
    rows = [(k, dt.datetime(2024, 1, 1), 1, D("5.00"), None) for k in (1, 2, 2, 3, 3, 3)]
    spark.createDataFrame(rows, store.ORDER_SCHEMA).write.parquet(str(tmp_path / "orders"))
    got = {r.check: (r.status, r.violations) for r in store.audit_order_table(spark, str(tmp_path / "orders"), str(tmp_path / "out")).collect()}
    assert got["no_duplicate_ids"] == ("failed", 2) and got["amount_at_least_cent"] == ("passed", 0) and got["summary"] == ("failed", 1)
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out" / "duplicate_ids")).collect())) == [(2, 2), (3, 3)]


def test_export_is_named_by_its_run(spark, tmp_path):
    run = dt.datetime(2024, 1, 3, 4, 5, 6)
    got = store.order_export(spark, data_dir("odd"), run, str(tmp_path))
    stored = store.order_store(spark, data_dir("odd")).where("date(order_ts) = date'2024-01-02'")
    assert (tmp_path / "orders_20240103_040506.csv").is_dir()
    assert sorted(map(str, got.drop("exported_file").collect())) == sorted(map(str, stored.collect()))


def test_audit_of_missing_table(spark, tmp_path):
    got = {r.check: r.status for r in store.audit_order_table(spark, str(tmp_path / "nope"), str(tmp_path / "o")).collect()}
    assert got["table_exists"] == "failed" and got["schema"] == "skipped" and got["summary"] == "failed"


def test_row_level_ingest_is_idempotent(spark, tmp_path):
    base = data_dir("odd")
    table = store.store_table(spark, base, str(tmp_path / "orders"))
    first = store.ingest_rows(spark, table, feed.feed(spark, base), str(tmp_path / "q")).count()
    second = store.ingest_rows(spark, table, feed.feed(spark, base), str(tmp_path / "q")).count()
    assert first == second


def land(folder, files):
    for name, text in files.items():
        (folder / f"batch_file={name}").mkdir(parents=True)
        (folder / f"batch_file={name}" / "part.csv").write_text(text)


def test_loaded_orders_name_their_file(spark, tmp_path):
    head = "order_id,order_ts,customer_id,amount,status\n"
    line = "{},2024-01-01T10:00:00Z,7,5.005,{}\n".format  # made up for the test
    land(tmp_path / "in", {"a": head + line(1, "") + line(2, '""'), "b": head + line(2, "NEW") + line(3, '"two\nlines"'), "c": head + line(4, "x") * 2})
    table = AppendTable(loads=str(tmp_path / "loads"), schema=store.SOURCED_SCHEMA)
    for _ in range(2):  # a second run changes nothing
        got = {r.order_id: (r.status, str(r.amount), r.source_file) for r in store.loaded_from_csv(spark, str(tmp_path / "in"), table).collect()}
        assert got == {1: (None, "5.01", "a"), 2: ("", "5.01", "a"), 3: ("two\nlines", "5.01", "b")}


def test_only_lines_with_a_wrong_number_of_values_are_malformed(spark, tmp_path):
    files = {  # made up for the test
        "fine": 'a,b,c\n1,"x, ""y"",\nz",\n,,\n"",\'q,"r"\n', "long": 'a,b,c\n1,2,3\n1,"2,2",3,\n1,2,3,4,5\n', "short": 'a,b,c\n1,"2,2,2"\n1\n1,2,3\n',
    }
    land(tmp_path / "in", files)
    got = store.load_well_formed_files(spark, str(tmp_path / "in"), ["a", "b", "c"], str(tmp_path / "out")).collect()
    assert {tuple(r) for r in got} == {("fine", 3, 0, 0, 3), ("long", 3, 2, 0, 0), ("short", 3, 0, 2, 0)}
    rows = {(r.a, r.b, r.c) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert rows == {("1", 'x, "y",\nz', None), (None, None, None), ("", "'q", "r")}


def test_csv_load_rejects_only_the_file_with_a_bad_value(spark, tmp_path):
    head = "order_id,order_ts,customer_id,amount,status\n"
    files = {  # made up for the test
        "a": '1,2024-01-01 10:00:00,7,5.00,NEW\n2,2024-01-01 11:00:00,7,6.00,"PAID, LATE"\n',
        "b": "3,2024-01-02 10:00:00,7,5.00,NEW\nx4,2024-01-02 11:00:00,7,6.00,NEW\n",
        "c": "5,2024-01-03 10:00:00\n",
        "d": "6,2024-01-04 10:00:00,8,1.50,NEW\n",
        "e": "7,2024-01-05 10:00:00,8,1,234.50,NEW\n",
    }
    land(tmp_path / "in", {name: head + lines for name, lines in files.items()})
    table = AppendTable(loads=str(tmp_path / "loads"), schema=store.ORDER_SCHEMA)
    got = {r.batch_file: (r.rows_inserted, r.outcome) for r in store.load_order_csv(spark, str(tmp_path / "in"), table).collect()}
    assert got == {"a": (2, "loaded"), "b": (0, "rejected"), "c": (0, "rejected"), "d": (1, "loaded"), "e": (0, "rejected")}
    assert {(r.order_id, r.status) for r in table.read(spark).collect()} == {(1, "NEW"), (2, "PAID, LATE"), (6, "NEW")}
