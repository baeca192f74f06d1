"""Streaming jobs on small landed files built here (made-up order lines)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow.operators.loading import AppendTable
from ledgerflow.plans.store import ORDER_SCHEMA
from ledgerflow.streaming.orders import (
    FEED_DDL,
    read_hourly_revenue,
    start_hourly_revenue,
    start_late_window_revenue,
    start_order_ingest,
)


def land(spark, landing, rows):
    spark.createDataFrame(rows, FEED_DDL).coalesce(1).write.mode("append").parquet(landing)


def line(order_id, ts, amount="1.00", file="f1", customer=1, status="NEW"):
    return (order_id, ts, customer, amount, status, file)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_late_window_drops_lines_beyond_allowance(spark, tmp_path, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _late_window_case(spark, tmp_path)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _late_window_case(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, landing, [line(1, "2024-01-01 10:05:00"), line(2, "2024-01-01 10:20:00"),
                          line(3, "2024-01-01 11:10:00"), line(4, "2024-01-01 13:30:00")])
    start_late_window_revenue(spark, landing, out, ck).awaitTermination()
    # Watermark is now 12:30: 10:30 is too late, 12:40 is within the allowance.
    land(spark, landing, [line(5, "2024-01-01 10:30:00", file="f2"), line(6, "2024-01-01 12:40:00", file="f2"),
                          line(7, "2024-01-01 15:00:00", file="f2")])
    start_late_window_revenue(spark, landing, out, ck).awaitTermination()
    land(spark, landing, [line(8, "2024-01-01 18:00:00", file="f3")])
    start_late_window_revenue(spark, landing, out, ck).awaitTermination()
    got = {r.hour_start.hour: r.orders for r in spark.read.parquet(out).collect()}
    assert got[10] == 2 and got[11] == 1 and got[12] == 1
    assert 18 not in got
    assert all(r.hour_start.minute == 0 for r in spark.read.parquet(out).collect())


def test_ingest_survives_restarts_without_duplicates(spark, tmp_path):
    landing = str(tmp_path / "in")
    base = str(tmp_path / "base")
    spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, D("1.00"), "NEW")], ORDER_SCHEMA).write.parquet(base)
    table = AppendTable(loads=str(tmp_path / "loads"), schema=ORDER_SCHEMA, base=base)

    def run():
        start_order_ingest(spark, landing, table, str(tmp_path / "q"), str(tmp_path / "ck")).awaitTermination()

    land(spark, landing, [line(1, "2024-01-01 00:00:00", "5.00"), line(2, "2024-01-01 01:00:00", "2.00"),
                          line(3, "bad", "2.00")])
    run()
    land(spark, landing, [line(2, "2024-01-01 01:00:00", "9.00", file="f2"), line(3, "2024-01-01 02:00:00", "3.00", file="f2")])
    run()
    run()
    got = {r.order_id: r.amount for r in table.read(spark).collect()}
    assert got == {1: D("1.00"), 2: D("2.00"), 3: D("3.00")}
    assert table.read(spark).count() == 3


def test_hourly_revenue_counts_late_lines_once(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, landing, [line(1, "2024-01-01 10:05:00", "1.50"), line(2, "2024-01-02 09:00:00", "2.00")])
    start_hourly_revenue(spark, landing, out, ck).awaitTermination()
    # A day-late line for hour 10 still counts; order 1 landing again does not count twice.
    land(spark, landing, [line(3, "2024-01-01 10:45:00", "1.00", file="f2"), line(1, "2024-01-01 10:05:00", "1.50", file="f2")])
    start_hourly_revenue(spark, landing, out, ck).awaitTermination()
    got = {(r.hour_start, r.orders, r.revenue) for r in read_hourly_revenue(spark, out).collect()}
    assert got == {(dt.datetime(2024, 1, 1, 10), 2, D("2.50")), (dt.datetime(2024, 1, 2, 9), 1, D("2.00"))}


def test_hourly_revenue_stops_when_its_last_snapshot_is_missing(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), tmp_path / "out", str(tmp_path / "ck")
    land(spark, landing, [line(1, "2024-01-01 10:05:00")])
    start_hourly_revenue(spark, landing, str(out), ck).awaitTermination()
    (out / "hourly").rename(out / "elsewhere")
    land(spark, landing, [line(2, "2024-01-01 10:45:00", file="f2")])
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        start_hourly_revenue(spark, landing, str(out), ck).awaitTermination()
