"""Structured Streaming jobs over landed order files.

Landed files arrive in a folder (Parquet files with the feed's columns, any
partition layout). Each job keeps its progress in a checkpoint folder, so a
stopped job resumes where it stopped and a replayed micro-batch sees exactly
the same files.

Sinks are made idempotent per micro-batch: a batch writes into a sub-folder
named by its batch id with overwrite, and reads the state it builds on
without that sub-folder. Replaying batch N after a crash therefore rewrites
the same rows instead of adding them twice.

* ``start_order_ingest``: quarantine invalid lines and append each new order id
  once, taking the line of the smallest file in the batch; ids already in the
  target are skipped. With files arriving in name order this equals the batch
  row-level load.
* ``start_hourly_revenue``: count each order once and keep running per-hour
  order counts and revenue. Late lines are never dropped. Each batch merges
  its per-hour delta into the previous snapshot (a table of one row per hour).
* ``start_late_window_revenue``: an event-time window aggregation with a
  one-hour watermark; an hour is emitted once the watermark passes its end and
  lines arriving after that are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerflow.operators.dedupe import earliest_per_key
from ledgerflow.operators.loading import VALUE_COLUMNS, AppendTable, create_if_absent, keys_in_range
from ledgerflow.operators.order_lines import parse_order_lines
from ledgerflow.sources.paths import read_parquet_if_present

FEED_DDL = "order_id bigint, order_ts string, customer_id bigint, amount string, status string, batch_file string"


def feed_stream(spark: SparkSession, landing_dir: str, schema: StructType | str = FEED_DDL,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order lines as a stream of files, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_time_instant(c: Column) -> Column:
    """A zoneless time as the instant with the same UTC reading (watermarks need zoned times).

    Independent of the session time zone, so hour windows stay aligned to
    wall-clock hours.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_wall_time(c: Column) -> Column:
    """The inverse of :func:`wall_time_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def _batch_tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_order_ingest(
    spark: SparkSession,
    landing_dir: str,
    table: AppendTable,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    merge_every: int = 50,
) -> StreamingQuery:
    """Continuously load landed files into ``table``; invalid lines go to ``quarantine_dir``.

    After every ``merge_every`` batches their small files are merged, so that a batch reads few of them however long the stream runs.
    """
    create_if_absent(spark, table)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        parsed = parse_order_lines(batch).persist()
        parsed.where(F.col("reason").isNotNull()).select("order_id", "batch_file", "reason").write.mode(
            "overwrite"
        ).parquet(f"{quarantine_dir}/load_id={tag}")
        present = keys_in_range(table.read(batch.sparkSession, exclude_load=tag), parsed)
        valid = parsed.where(F.col("reason").isNull()).join(present, "order_id", "left_anti")
        inserts = earliest_per_key(valid, "order_id", "batch_file", VALUE_COLUMNS).select("order_id", *VALUE_COLUMNS)
        table.append(inserts, tag)
        table.record_rows(batch.sparkSession, tag)
        parsed.unpersist()
        if batch_id % merge_every == merge_every - 1:
            table.merge_small_loads(batch.sparkSession)

    return _start(feed_stream(spark, landing_dir), load_batch, checkpoint, available_now, processing_time)


HOURLY_COLUMNS = ["hour_start", "orders", "revenue"]


def _latest_snapshot(spark: SparkSession, folder: str, before: str) -> DataFrame | None:
    """The newest ``batch=<tag>`` snapshot under ``folder`` with a tag below ``before``."""
    snaps = read_parquet_if_present(spark, folder)
    if snaps is None or "batch" not in snaps.columns:
        return None
    earlier = snaps.where(F.col("batch") < before)
    latest = earlier.agg(F.max("batch")).first()[0]
    if latest is None:
        return None
    return earlier.where(F.col("batch") == latest).drop("batch")


def read_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current per-hour totals written by :func:`start_hourly_revenue`."""
    snap = _latest_snapshot(spark, f"{out_dir}/hourly", "~")
    if snap is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, orders bigint, revenue decimal(22,2)")
    return snap.select(*HOURLY_COLUMNS)


def start_hourly_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running orders and revenue per hour of order time; every order counts once, late or not.

    ``out_dir/counted`` keeps the orders already counted (one sub-folder per
    batch); ``out_dir/hourly`` keeps one snapshot of the totals per batch.
    """
    counted = f"{out_dir}/counted"
    hourly = f"{out_dir}/hourly"

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tag = _batch_tag(batch_id)
        parsed = parse_order_lines(batch)
        readable = parsed.where(F.col("order_ts").isNotNull() & F.col("amount").isNotNull())
        first = earliest_per_key(readable, "order_id", "batch_file", ["order_ts", "amount"])
        already = read_parquet_if_present(session, counted)
        if already is not None and "load_id" in already.columns:
            seen = keys_in_range(already.where(F.col("load_id") != tag), first)
            first = first.join(seen, "order_id", "left_anti")
        first.select("order_id", "order_ts", "amount").sortWithinPartitions("order_id").write.mode(
            "overwrite"
        ).parquet(f"{counted}/load_id={tag}")
        new = session.read.parquet(f"{counted}/load_id={tag}")
        delta = new.groupBy(F.date_trunc("hour", "order_ts").cast("timestamp_ntz").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("revenue")
        )
        # Every batch writes a snapshot and batch ids are consecutive, so the previous totals sit
        # at a known path: no listing of the snapshot folder, however long the stream runs. A missing
        # snapshot fails the batch, as totals would start from zero without it.
        previous = None if batch_id == 0 else session.read.parquet(f"{hourly}/batch={_batch_tag(batch_id - 1)}")
        merged = delta if previous is None else previous.select(*HOURLY_COLUMNS).unionByName(delta)
        totals = merged.groupBy("hour_start").agg(
            F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
        )
        totals.write.mode("overwrite").parquet(f"{hourly}/batch={tag}")

    return _start(feed_stream(spark, landing_dir), update, checkpoint, available_now, processing_time)


def start_late_window_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "1 hour",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly order count and revenue, each hour closed ``lateness`` after its end (watermark).

    Lines whose time is older than the watermark when they arrive are dropped;
    an order id repeated within the lateness allowance counts once. Closed
    hours are appended to a Parquet sink under ``out_dir``.
    """
    lines = parse_order_lines(feed_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))
    readable = lines.where(F.col("order_ts").isNotNull() & F.col("amount").isNotNull())
    timed = readable.select("order_id", wall_time_instant(F.col("order_ts")).alias("event_time"), "amount")
    once = timed.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["order_id"])
    hourly = once.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(22,2)").alias("revenue")
    )
    out = hourly.select(
        instant_wall_time(F.col("window.start")).alias("hour_start"),
        instant_wall_time(F.col("window.end")).alias("hour_end"),
        "orders",
        "revenue",
    )
    writer = (
        out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
        .option("path", out_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
