"""Merging small loads: readers see every row once at any moment; rows made up for the test."""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir

from ledgerflow.operators.loading import AppendTable
from ledgerflow.plans import feed, store
from ledgerflow.sources.paths import parquet_files


def lines(spark, files, start=0):
    rows = [(start + k // 2, None, k, "", None, f"f{k % files:03d}") for k in range(files * 4)]
    return spark.createDataFrame(rows, store.FEED_SCHEMA)


def content(df):
    return sorted(map(str, df.collect()))


def live_files(spark, table):
    return len(parquet_files(spark, *[f"{table.loads}/load_id={i}" for i in table.live_loads(spark)[0]]))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merged_lines_equal_the_feed(spark, which):
    assert_same_rows(store.compact_order_loads(spark, data_dir(which)), data_dir(which), feed.CSV_ROUNDTRIP_SQL)


def test_a_merge_that_stops_changes_nothing_and_is_finished_later(spark, tmp_path, monkeypatch):
    table = AppendTable(loads=str(tmp_path / "loads"), schema=store.FEED_SCHEMA)
    assert table.merge_small_loads(spark) is None and table.read(spark).count() == 0
    table.append_each(lines(spark, 40), "batch_file")
    before, started = content(table.read(spark)), table.read(spark)
    assert len(before) == 160 and live_files(spark, table) == 40

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "record", stop)  # the rows are written, the entry is not
        with pytest.raises(RuntimeError):
            table.merge_small_loads(spark)
    assert content(table.read(spark)) == before
    arriving, record = lines(spark, 3, start=10**6), AppendTable.record

    def arrive(self, entries, load_id):
        monkeypatch.undo()
        self.append_each(arriving.withColumn("batch_file", arriving.batch_file.substr(2, 9)), "batch_file")
        record(self, entries, load_id)

    monkeypatch.setattr(AppendTable, "record", arrive)  # loads arrive while the merge is under way
    assert table.merge_small_loads(spark)
    assert table.read(spark).count() == 172 and live_files(spark, table) == 4
    assert content(started) == before, "a reader that had started still finds its files"
    assert table.ledger(spark).count() == 43
    assert table.merge_small_loads(spark) and table.merge_small_loads(spark) is None
    assert live_files(spark, table) == 1 and table.read(spark).count() == 172 and table.ledger(spark).count() == 43


def test_large_files_are_left_alone(spark, tmp_path):
    table = AppendTable(loads=str(tmp_path / "loads"), schema=store.FEED_SCHEMA)
    table.append_each(lines(spark, 6), "batch_file")
    assert table.merge_small_loads(spark, file_bytes=1000) is None
    assert table.merge_small_loads(spark, file_bytes=6000) and 1 < live_files(spark, table) < 6
    assert table.read(spark).count() == 24


def test_loads_appended_at_once_share_one_ledger_entry(spark, tmp_path):
    table = AppendTable(loads=str(tmp_path / "loads"), schema=store.FEED_SCHEMA)
    rows = lines(spark, 30).replace({"f001": "a b%/*ж", "f002": "a b%2F*ж"}, subset=["batch_file"])
    table.append_each(rows, "batch_file")
    assert len(table.live_loads(spark)[0]) == live_files(spark, table) == table.ledger(spark).count() == 30
    assert len(parquet_files(spark, f"{table.loads}/_ledger")) < 10, "opening a ledger file for each load takes longer than the load"
    assert content(table.read(spark)) == content(rows)
    assert table.merge_small_loads(spark) and table.ledger(spark).count() == 30 and content(table.read(spark)) == content(rows)
