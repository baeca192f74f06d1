"""Loading order lines into an insert-only order table.

The target is an append-only Parquet table: an optional read-only base
snapshot plus a folder of loads, one sub-folder ``load_id=<id>`` per load and a
ledger of processed files in ``_ledger`` (ignored by the table reader). Each
load writes its rows first and its ledger entries second, both keyed by a load
id derived from the set of files it processes. A rerun after a crash
recomputes the same pending set and the same id, reads the target without that
id's rows, and overwrites that one sub-folder, so nothing is inserted twice;
files already in the ledger are skipped, so a repeated run inserts nothing.
One writer per table is assumed, besides one that merges small loads.

Many loads appended at once keep a folder each and share one ledger entry that names them all.
A merge writes the rows of many small loads as one load with few files. Its ledger entry is a single
file that also names the loads it replaces, so that readers see the old loads until it appears and the new one from
then on. Replaced folders stay for readers that have started; a merge that stopped has no entry and is done again.

File-level loads follow the order of file names: a file is rejected whole if
one of its lines is invalid, or if an order id that is not yet in the target
appears on two or more of its lines; otherwise each of its new ids is
inserted once. Whether a file is rejected depends on which earlier files
loaded, so the decision is a fixpoint over sets of files rather than a loop
over files: start from the files that cannot be blocked, then repeatedly admit
the files whose repeated new ids were all inserted by an earlier admitted
file. Each file depends only on earlier files, so the fixpoint is unique and
equals the sequential outcome; every pass is a join over the (small) set of
repeated ids, and the admitted set is checkpointed between passes.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.operators.dedupe import earliest_per_key
from ledgerflow.session import dealt_out
from ledgerflow.sources.paths import few_listing_tasks, parquet_files

VALUE_COLUMNS = ["order_ts", "customer_id", "amount", "status"]
KEY = "order_id"
LEDGER = "_ledger"
MERGED = "merged-"  # how the ids of merged loads begin
SEVERAL = "several-"  # how the ids of ledger entries that name several loads begin
REPLACED = "replaced"  # outcome of the entries that name the loads a merge replaced
LEDGER_SCHEMA = "batch_file string, rows_read bigint, rows_inserted bigint, outcome string"


def load_name(value: Column) -> Column:
    """``value`` as the id of a load: no two values share one, and folder names hold it as it is."""
    return F.translate(F.url_encode(value), "%*", "~!")


@dataclass
class AppendTable:
    """An append-only Parquet table: ``base`` snapshot (may be None) plus ``loads`` folder."""

    loads: str
    schema: StructType
    base: str | None = None

    def entry_ids(self, spark: SparkSession) -> set[str]:
        """Ids of all ledger entries. They are listed, not read."""
        return {re.search("load_id=([^/]+)/", path)[1] for path, _ in parquet_files(spark, f"{self.loads}/{LEDGER}")}

    def read_entries(self, spark: SparkSession, ids: list[str]) -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(*[f"{self.loads}/{LEDGER}/load_id={i}" for i in ids])

    def live_loads(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Ids of the loads that make up the table now, and of those that merged ones replaced.

        Only the entries that name several loads and that of the latest merge are opened.
        """
        found = self.entry_ids(spark)
        several = {i for i in found if i.startswith(SEVERAL)}
        loads = found - several
        if several:
            loads |= {r.id for r in self.read_entries(spark, sorted(several)).select(load_name(F.col("batch_file")).alias("id")).collect()}
        merges = sorted(i for i in found if i.startswith(MERGED))
        if not merges:
            return sorted(loads), []
        entry = self.read_entries(spark, merges[-1:])
        replaced = [r.batch_file for r in entry.where(F.col("outcome") == REPLACED).select("batch_file").collect()]
        return sorted(loads - set(replaced)), replaced

    def rows_of(self, spark: SparkSession, loads: list[str]) -> DataFrame:
        with few_listing_tasks(spark):
            return spark.read.schema(self.schema).parquet(*[f"{self.loads}/load_id={i}" for i in loads])

    def read(self, spark: SparkSession, exclude_load: str | None = None) -> DataFrame:
        """The table's rows. A load whose job stopped before its ledger entry was written doesn't count."""
        # The ledger comes first: loads that it names are complete, and stay when a merge replaces them meanwhile.
        live = [i for i in self.live_loads(spark)[0] if i != exclude_load]
        parts = [spark.read.schema(self.schema).parquet(self.base)] if self.base else []
        if live:
            parts.append(self.rows_of(spark, live))
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], self.schema)

    def ledger(self, spark: SparkSession) -> DataFrame | None:
        """The files loaded so far, or None before the first load."""
        live = self.live_loads(spark)[0]
        return self.entries_of(spark, live) if live else None

    def entries_of(self, spark: SparkSession, loads: list[str]) -> DataFrame:
        found = self.entry_ids(spark)
        own, shared = [i for i in loads if i in found], [(i,) for i in loads if i not in found]
        parts = [self.read_entries(spark, own)] if own else []
        if shared:
            several = self.read_entries(spark, sorted(i for i in found if i.startswith(SEVERAL)))
            names = spark.createDataFrame(shared, "id string")
            parts.append(several.join(names, load_name(F.col("batch_file")) == names.id, "left_semi"))
        return reduce(DataFrame.unionByName, parts).where(F.col("outcome") != REPLACED)

    def append_each(self, rows: DataFrame, load: str) -> None:
        """Append ``rows`` as one load for each value of the column ``load``, all in one job."""
        # Opening a file costs more than its few rows, so the loads are dealt out by number and not by size.
        tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        named = rows.withColumn("load_id", load_name(F.col(load))).repartition(tasks, "load_id").sortWithinPartitions("load_id", KEY)
        named.write.mode("append").partitionBy("load_id").parquet(self.loads)
        counts = rows.groupBy(F.col(load).alias("batch_file")).agg(F.count(F.lit(1)).alias("rows_read"))
        self.record(counts.select("batch_file", "rows_read", F.col("rows_read").alias("rows_inserted"), F.lit("loaded").alias("outcome")), f"{SEVERAL}{uuid.uuid4().hex}")

    def merge_small_loads(self, spark: SparkSession, file_bytes: int = 128 * 1024 * 1024) -> str | None:
        """Replace the loads with files under half of ``file_bytes`` by one with files of about that size; returns its id.

        Does nothing where that would not leave fewer files. Loads that arrive meanwhile are kept.
        """
        live, replaced = self.live_loads(spark)
        sizes: dict[str, list[int]] = {}
        for path, size in parquet_files(spark, *[f"{self.loads}/load_id={i}" for i in live]) if live else []:
            sizes.setdefault(re.search("load_id=([^/]+)/", path)[1], []).append(size)
        small = [i for i in live if min(sizes.get(i, [0])) * 2 < file_bytes]
        files = max(1, -(-sum(sum(sizes.get(i, [])) for i in small) // file_bytes))
        if sum(len(sizes.get(i, [])) for i in small) <= files:
            return None
        # Ids grow with what was replaced before, so that a merge that stopped is written over by the next one.
        merged = f"{MERGED}{len(replaced):09d}"
        self.append(self.rows_of(spark, small).repartitionByRange(files, KEY), merged)
        gone = spark.createDataFrame([(i, None, None, REPLACED) for i in [*replaced, *small]], LEDGER_SCHEMA)
        self.record(self.entries_of(spark, small).unionByName(gone).coalesce(1), merged)
        return merged

    def append(self, rows: DataFrame, load_id: str) -> None:
        # Sorted by key within each file, so Parquet row-group statistics bound each group's keys.
        rows.sortWithinPartitions(KEY).write.mode("overwrite").parquet(f"{self.loads}/load_id={load_id}")

    def record(self, entries: DataFrame, load_id: str) -> None:
        """Write the ledger entries of a load, which makes its rows part of the table."""
        entries.write.mode("overwrite").parquet(f"{self.loads}/{LEDGER}/load_id={load_id}")

    def record_rows(self, spark: SparkSession, load_id: str) -> None:
        """The ledger entry of a load that isn't decided file by file."""
        self.record(spark.createDataFrame([(None, None, None, "rows")], LEDGER_SCHEMA), load_id)


def create_if_absent(spark: SparkSession, table: AppendTable) -> None:
    """Create the table's loads folder with an empty, typed first load when it does not exist."""
    cols = [f.name for f in table.schema.fields]
    empty = spark.createDataFrame([], table.schema).select(*cols)
    empty.write.mode("ignore").parquet(f"{table.loads}/load_id=created")


def keys_in_range(existing: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Keys of ``existing`` that could collide with ``batch``: those within the batch's key range.

    The range is two scalars from one small aggregate; as a literal filter it
    reaches the Parquet scan, whose row-group statistics skip everything
    outside it. Order ids grow with time, so a new batch touches a narrow range
    of a large table.
    """
    low, high = batch.agg(F.min(key), F.max(key)).first()
    if low is None:
        return existing.select(key).limit(0)
    return existing.select(key).where(F.col(key).between(low, high))


def set_id(files: DataFrame) -> str:
    """A deterministic id for a set of file names: count and an order-free hash sum (one small aggregate)."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("batch_file").cast("decimal(38,0)")).alias("h")
    ).first()
    # A letter first, so the folder value ``load_id=...`` is always read back as text.
    return f"files{row['n']}h{abs(int(row['h'] or 0)) % (1 << 62):x}"


def admit_files(lines: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Decide which files load, in file-name order, against a target holding ``target_ids``.

    ``lines``: parsed lines with order_id, the value columns, batch_file and
    reason (NULL when valid). Returns one row per file: batch_file, rows_read
    and admitted.
    """
    # One row per file, read by every pass.
    files = lines.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("reason").alias("bad_lines")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    new_lines = lines.join(target_ids, KEY, "left_anti")
    # Reused by every pass; recomputable from the immutable input, so persisted, not copied.
    per_file_id = new_lines.groupBy("batch_file", KEY).agg(F.count(F.lit(1)).alias("n")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    clean = files.where(F.col("bad_lines") == 0).select("batch_file")
    repeats = per_file_id.where(F.col("n") >= 2).select("batch_file", KEY)
    repeat_ids = repeats.select(KEY).distinct()
    # Only ids repeated somewhere can block a file; their occurrences are the only data iterated.
    occurrences = per_file_id.join(repeat_ids, KEY, "left_semi").select("batch_file", KEY).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    admitted = clean.join(repeats.select("batch_file").distinct(), "batch_file", "left_anti").checkpoint(eager=True)
    size = admitted.count()
    while True:
        first_loaded = occurrences.join(admitted, "batch_file", "left_semi").groupBy(KEY).agg(
            F.min("batch_file").alias("first_loaded")
        )
        blocked = (
            repeats.join(first_loaded, KEY, "left")
            .where(F.col("first_loaded").isNull() | (F.col("first_loaded") >= F.col("batch_file")))
            .select("batch_file")
            .distinct()
        )
        nxt = clean.join(blocked, "batch_file", "left_anti").checkpoint(eager=True)
        nxt_size = nxt.count()
        admitted = nxt
        if nxt_size == size:
            break
        size = nxt_size
    occurrences.unpersist()
    per_file_id.unpersist()
    return files.join(admitted.withColumn("admitted", F.lit(True)), "batch_file", "left").select(
        "batch_file", "rows_read", F.coalesce("admitted", F.lit(False)).alias("admitted")
    )


def first_inserts(lines: DataFrame, target_ids: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows that admitted files bring (see :func:`admit_files`): each new id once, from the first of them, with its ``batch_file``."""
    candidates = (
        lines.where(F.col("reason").isNull())
        .join(target_ids, KEY, "left_anti")
        .join(decided.where("admitted").select("batch_file"), "batch_file", "left_semi")
    )
    return earliest_per_key(candidates, KEY, "batch_file", VALUE_COLUMNS)


def load_report(decided: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per file: batch_file, rows_read, rows_inserted and outcome ('loaded' / 'rejected'); ``inserted`` has a ``batch_file`` for each row."""
    per_file = inserted.groupBy("batch_file").agg(F.count(F.lit(1)).alias("rows_inserted"))
    return decided.join(per_file, "batch_file", "left").select(
        "batch_file",
        "rows_read",
        F.when(F.col("admitted"), F.coalesce("rows_inserted", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_inserted"
        ),
        F.when(F.col("admitted"), F.lit("loaded")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def pending_lines(spark: SparkSession, table: AppendTable, lines: DataFrame) -> DataFrame:
    """Lines of the files the table's ledger has not seen yet."""
    create_if_absent(spark, table)
    ledger = table.ledger(spark)
    return lines if ledger is None else lines.join(ledger.select("batch_file"), "batch_file", "left_anti")


def load_files(spark: SparkSession, table: AppendTable, pending: DataFrame) -> DataFrame:
    """Load pending parsed lines (see :func:`pending_lines`); returns the ledger entries of this load.

    The rows are written with the file that each order came from, which a table with a column ``source_file`` also returns.
    """
    load_id = set_id(pending.select("batch_file").distinct())
    current = keys_in_range(table.read(spark, exclude_load=load_id), pending)
    decided = admit_files(pending, current)
    inserts = first_inserts(pending, current, decided).withColumnRenamed("batch_file", "source_file")
    table.append(inserts.select(KEY, *VALUE_COLUMNS, "source_file"), load_id)
    # The report counts the rows as written, so that they are picked only once.
    written = spark.read.schema("source_file string").parquet(f"{table.loads}/load_id={load_id}")
    report = load_report(decided, written.withColumnRenamed("source_file", "batch_file")).checkpoint(eager=True)
    table.record(report, load_id)
    return report


def load_pending_files(spark: SparkSession, table: AppendTable, lines: DataFrame) -> DataFrame:
    """Load the files of ``lines`` that the table's ledger has not seen.

    Returns one row per file of the table's ledger: those of this load, and earlier ones as
    they were decided then, with 0 rows inserted.
    """
    ledger = table.ledger(spark)
    # Only the files of this load: parsed once and dealt out by key once, read by the decision passes and the insert.
    pending = dealt_out(pending_lines(spark, table, lines), KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = load_files(spark, table, pending)
        if ledger is None:
            return report
        earlier = ledger.where("batch_file IS NOT NULL").withColumn("rows_inserted", F.lit(0).cast("bigint"))
        return report.unionByName(earlier.select(*report.columns))
    finally:
        pending.unpersist()


def latest_valid_values(valid: DataFrame) -> DataFrame:
    """Per order id: values from its greatest file, and whether that file's lines disagree."""
    per_file = valid.groupBy(KEY, "batch_file").agg(
        F.min(F.struct(*VALUE_COLUMNS)).alias("lo"), F.max(F.struct(*VALUE_COLUMNS)).alias("hi")
    )
    last = per_file.groupBy(KEY).agg(F.max(F.struct("batch_file", "lo", "hi")).alias("x"))
    return last.select(
        KEY,
        F.col("x.batch_file").alias("batch_file"),
        (F.col("x.lo") != F.col("x.hi")).alias("conflict"),
        *[F.col(f"x.lo.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def earliest_valid_values(valid: DataFrame) -> DataFrame:
    """Per order id: values from its smallest file, and whether that file's lines disagree."""
    per_file = valid.groupBy(KEY, "batch_file").agg(
        F.min(F.struct(*VALUE_COLUMNS)).alias("lo"), F.max(F.struct(*VALUE_COLUMNS)).alias("hi")
    )
    first = per_file.groupBy(KEY).agg(F.min(F.struct("batch_file", "lo", "hi")).alias("x"))
    return first.select(
        KEY,
        F.col("x.batch_file").alias("batch_file"),
        (F.col("x.lo") != F.col("x.hi")).alias("conflict"),
        *[F.col(f"x.lo.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def row_level_inserts(parsed: DataFrame, target_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to insert and lines to quarantine for a row-level load.

    Every valid line of a new id is a candidate; the id takes the values of its
    earliest file, unless that file's lines of the id disagree, in which case
    the id is quarantined. Invalid lines are quarantined with their reason.
    """
    valid = parsed.where(F.col("reason").isNull()).join(target_ids, KEY, "left_anti")
    first = earliest_valid_values(valid)
    inserts = first.where(~F.col("conflict")).select(KEY, *VALUE_COLUMNS)
    conflicts = first.where(F.col("conflict")).select(KEY, "batch_file", F.lit("conflict").alias("reason"))
    bad = parsed.where(F.col("reason").isNotNull()).select(KEY, "batch_file", "reason")
    return inserts, bad.unionByName(conflicts)


def upsert(target: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merged table: ids with valid lines take the values of their greatest file (unless
    those lines disagree, which leaves the id as it was); other rows stay as stored."""
    latest = latest_valid_values(parsed.where(F.col("reason").isNull()))
    usable = latest.where(~F.col("conflict")).select(KEY, *[F.col(c).alias(f"_n_{c}") for c in VALUE_COLUMNS])
    merged = target.join(usable, KEY, "full_outer")
    has_new = F.col("_n_order_ts").isNotNull()
    return merged.select(
        KEY, *[F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
