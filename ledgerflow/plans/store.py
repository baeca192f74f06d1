"""The loaded order table: audits, schema contract, comparisons with the feed, and loads.

The order table (``order_store``) is keyed by ``order_id``. Loads never
rewrite it: they append sub-folders to an append-only table whose base is the
stored snapshot (see :mod:`ledgerflow.operators.loading`).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from ledgerflow.operators.loading import (
    KEY,
    VALUE_COLUMNS,
    AppendTable,
    create_if_absent,
    load_files,
    keys_in_range,
    load_pending_files,
    pending_lines,
    row_level_inserts,
    set_id,
    upsert,
)
from ledgerflow.operators.order_lines import ORDER_COLUMNS, parse_order_lines
from ledgerflow.operators.quality import RESULT_SCHEMA, verdict
from ledgerflow.plans import feed as feed_plans
from ledgerflow.plans.generate import batch_file_name
from ledgerflow.session import checkpointed, dealt_out, run_dir
from ledgerflow.sources.csv import MALFORMED, read_csv_typed, read_landed_csv, values_in, write_csv
from ledgerflow.sources.tables import read_table, table_path

# The order table's contract: column names and type families, in order.
ORDER_CONTRACT = [
    ("order_id", "bigint"),
    ("order_ts", "timestamp without zone"),
    ("customer_id", "bigint"),
    ("amount", "numeric"),
    ("status", "text"),
]
ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_ts", TimestampNTZType()),
        StructField("customer_id", LongType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("status", StringType()),
    ]
)
MIN_AMOUNT = "0.01"


def type_family(t: DataType) -> str:
    """The SQL type family of a Spark type; length, precision and nullability are ignored."""
    if isinstance(t, (StringType, VarcharType, CharType)):
        return "text"
    if isinstance(t, DecimalType):
        return "numeric"
    if isinstance(t, TimestampNTZType):
        return "timestamp without zone"
    if isinstance(t, TimestampType):
        return "timestamp with zone"
    if isinstance(t, LongType):
        return "bigint"
    if isinstance(t, IntegerType):
        return "integer"
    if isinstance(t, DoubleType):
        return "double precision"
    if isinstance(t, DateType):
        return "date"
    if isinstance(t, BooleanType):
        return "boolean"
    return t.simpleString()


SCHEMA_DIFF_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("expected_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("actual_name", StringType()),
        StructField("actual_type", StringType()),
        StructField("matches", BooleanType(), False),
    ]
)


def schema_diff_of(spark: SparkSession, schema: StructType, contract=ORDER_CONTRACT) -> DataFrame:
    """Position-by-position comparison of a schema with a contract (metadata only, no scan)."""
    actual = [(f.name, type_family(f.dataType)) for f in schema.fields]
    rows = []
    for i in range(max(len(contract), len(actual))):
        exp = contract[i] if i < len(contract) else (None, None)
        act = actual[i] if i < len(actual) else (None, None)
        rows.append((i + 1, exp[0], exp[1], act[0], act[1], exp[0] is not None and exp == act))
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)


def order_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_store")


def schema_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_diff_of(spark, order_store(spark, base_dir).schema)


def low_amounts(orders: DataFrame) -> DataFrame:
    """Rows with an amount below one cent; NULL amounts are not listed."""
    return orders.where(F.col("amount") < F.lit(MIN_AMOUNT).cast("decimal(12,2)"))


def bad_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_amounts(order_store(spark, base_dir))


def duplicated_ids(orders: DataFrame) -> DataFrame:
    """Order ids on more than one row, with their counts."""
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def _readable(spark: SparkSession, path: str) -> StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:  # without access, or on a broken file, the audit itself fails
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def audit_order_table(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Ordered checks of the order table at ``path``, each gated on the one before.

    table_exists -> schema -> has_rows -> (no_duplicate_ids, amount_at_least_cent),
    then a summary row. Offending rows of the last two checks are written to
    ``out_dir``; the result table is always written there too.
    """
    results: list[tuple[str, str, int | None]] = []

    def add(name: str, violations: int | None, run: bool) -> bool:
        if not run:
            results.append((name, "skipped", None))
            return False
        results.append((name, "passed" if violations == 0 else "failed", violations))
        return violations == 0

    schema = _readable(spark, path)
    ok = add("table_exists", 0 if schema is not None else 1, True)
    diff_violations = None
    if ok:
        diff = schema_diff_of(spark, schema)
        diff_violations = diff.where(~F.col("matches")).count()
    ok = add("schema", diff_violations, ok)
    table = spark.read.parquet(path) if schema is not None else None
    counts = None
    if ok:
        counts = table.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("amount") < F.lit(MIN_AMOUNT).cast("decimal(12,2)")).alias("low"),
        ).first()
    ok = add("has_rows", (1 if counts["n"] == 0 else 0) if counts else None, ok)
    if ok:
        dups = duplicated_ids(table)
        dups.write.mode("overwrite").parquet(f"{out_dir}/duplicate_ids")
        low_amounts(table).write.mode("overwrite").parquet(f"{out_dir}/low_amounts")
        dup_count = spark.read.parquet(f"{out_dir}/duplicate_ids").count()
        add("no_duplicate_ids", dup_count, True)
        add("amount_at_least_cent", counts["low"], True)
    else:
        add("no_duplicate_ids", None, False)
        add("amount_at_least_cent", None, False)
    checks = spark.createDataFrame(results, RESULT_SCHEMA)
    out = checks.unionByName(verdict(checks))
    out.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_order_table(spark, table_path(base_dir, "order_store"), run_dir(spark, "order_audit"))


def store_feed_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders whose values differ from their first valid landed line."""
    parsed = feed_plans.parsed_feed(spark, base_dir)
    # Valid lines sort first inside the aggregate; lines of one order in one file are copies.
    invalid = F.col("reason").isNotNull().alias("_invalid")
    pick = F.min(F.struct(invalid, "batch_file", *VALUE_COLUMNS)).alias("p")
    first = (
        parsed.groupBy("order_id").agg(pick).where(~F.col("p._invalid"))
        .select("order_id", *[F.col(f"p.{c}").alias(f"f_{c}") for c in VALUE_COLUMNS])
    )
    joined = order_store(spark, base_dir).join(first, "order_id")
    differs = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        joined.select(
            "order_id", differs.alias("differs_in"), F.col("status").alias("stored_status"),
            F.col("f_status").alias("feed_status"),
        )
        .where(F.size("differs_in") > 0)
    )


def store_table(spark: SparkSession, base_dir: str, loads: str) -> AppendTable:
    """An append-only order table based on the stored snapshot, loading into ``loads``."""
    return AppendTable(loads=loads, schema=ORDER_SCHEMA, base=table_path(base_dir, "order_store"))


def ingest_rows(spark: SparkSession, table: AppendTable, lines: DataFrame, quarantine: str) -> DataFrame:
    """Row-level load: append each new id with a valid line, quarantine the rest; rerun-safe."""
    create_if_absent(spark, table)
    parsed = parse_order_lines(lines).checkpoint(eager=True)
    load_id = set_id(parsed.select("batch_file").distinct())
    current = keys_in_range(table.read(spark, exclude_load=load_id), parsed)
    inserts, rejected = row_level_inserts(parsed, current)
    rejected.write.mode("overwrite").parquet(f"{quarantine}/load_id={load_id}")
    table.append(inserts, load_id)
    table.record_rows(spark, load_id)
    return table.read(spark)


def ingest_valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_dir(spark, "ingest_valid_rows")
    table = store_table(spark, base_dir, f"{out}/orders")
    return ingest_rows(spark, table, feed_plans.feed(spark, base_dir), f"{out}/quarantine")


def upsert_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge landed orders into the order table, written as one new table version."""
    merged = upsert(order_store(spark, base_dir), feed_plans.parsed_feed(spark, base_dir, filtered=True))
    path = f"{run_dir(spark, 'upsert')}/orders"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines read and orders inserted by the insert-only load, in file-name order."""
    table = store_table(spark, base_dir, f"{run_dir(spark, 'incremental_load')}/orders")
    lines = parse_order_lines(feed_plans.feed(spark, base_dir))
    return load_pending_files(spark, table, lines)


SOURCED_SCHEMA = StructType([*ORDER_SCHEMA.fields, StructField("source_file", StringType())])


def sourced_table(spark: SparkSession, base_dir: str, loads: str) -> AppendTable:
    """As :func:`store_table`, with the file that each loaded order came from; stored orders have none."""
    return AppendTable(loads=loads, schema=SOURCED_SCHEMA, base=table_path(base_dir, "order_store"))


def load_order_csv(spark: SparkSession, landing_dir: str, table: AppendTable) -> DataFrame:
    """Load landed CSV order files into ``table``, in file-name order; one row per file, as in the table's ledger.

    ``landing_dir`` holds one folder ``batch_file=<name>`` for each file, with a header and the
    columns order_id, order_ts, customer_id, amount, status. Every value is read as text and then typed; one that
    doesn't fit its column rejects its file, as does a line with too few or too many values. Other files still load.
    """
    text = read_landed_csv(spark, landing_dir, ORDER_COLUMNS)
    order_id = F.when(F.col(MALFORMED).isNull(), F.col(KEY).try_cast("bigint"))
    lines = parse_order_lines(text.withColumns({KEY: order_id, "customer_id": F.col("customer_id").try_cast("bigint")}), filtered=True)
    unreadable = F.when(F.col(KEY).isNull(), F.lit(KEY)).otherwise(F.col("reason"))
    return load_pending_files(spark, table, lines.withColumn("reason", unreadable))


def loaded_from_csv(spark: SparkSession, landing_dir: str, table: AppendTable) -> DataFrame:
    """The orders that landed CSV files brought into a :func:`sourced_table`, each with its ``source_file``."""
    load_order_csv(spark, landing_dir, table)
    return table.read(spark).where("source_file IS NOT NULL")


def load_well_formed_files(spark: SparkSession, landing_dir: str, names: list[str], target: str) -> DataFrame:
    """Store the lines of landed CSV files as text in ``target``, but none of a file with a malformed line.

    A line is malformed if it hasn't exactly one value for each of ``names``. Returns for each file its ``lines``, the
    ``long_lines`` and ``short_lines`` among them (too many or too few values) and the ``loaded_lines``.
    """
    # Both the decision and the load read the files; they are parsed once.
    lines = read_landed_csv(spark, landing_dir, names).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = values_in(F.col(MALFORMED))
        files = checkpointed(lines.groupBy("batch_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(values > len(names)).alias("long_lines"),
            F.count_if(values < len(names)).alias("short_lines"), F.count(MALFORMED).alias("malformed"),
        ))
        accepted = lines.join(files.where("malformed = 0"), "batch_file", "left_semi")
        accepted.select(*names, "batch_file").write.mode("overwrite").parquet(target)
    finally:
        lines.unpersist()
    stored = spark.read.parquet(target).groupBy("batch_file").agg(F.count(F.lit(1)).alias("loaded_lines"))
    return files.drop("malformed").join(stored, "batch_file", "left").fillna(0, ["loaded_lines"])


def order_export(spark: SparkSession, base_dir: str, run_time: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the stored orders of the day before a run as CSV, in a folder named by the run's time, and return them with that name.

    By default the run is at midnight after the latest order. Each run has an output of its own; a repeated one replaces it.
    """
    orders = order_store(spark, base_dir)
    latest = orders.agg(F.max("order_ts")).first()[0] or dt.datetime(1970, 1, 1)
    run_time = run_time or dt.datetime.combine(latest.date() + dt.timedelta(1), dt.time())
    end = dt.datetime.combine(run_time.date(), dt.time())
    day = orders.where((F.col("order_ts") >= F.lit(end - dt.timedelta(1)).cast("timestamp_ntz")) & (F.col("order_ts") < F.lit(end).cast("timestamp_ntz")))
    name = batch_file_name(run_time)
    path = write_csv(day, f"{out_dir or run_dir(spark, 'order_exports')}/{name}")
    return read_csv_typed(spark, path, day.schema).withColumn("exported_file", F.lit(name))


FEED_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_ts", StringType()),
        StructField("customer_id", LongType()),
        StructField("amount", StringType()),
        StructField("status", StringType()),
        StructField("batch_file", StringType()),
    ]
)


def compact_order_loads(spark: SparkSession, base_dir: str, file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """A table that received each landed file as a load of its own, after its small files were merged."""
    table = AppendTable(loads=f"{run_dir(spark, 'compact_loads')}/lines", schema=FEED_SCHEMA)
    table.append_each(feed_plans.feed(spark, base_dir).select(*FEED_SCHEMA.names), "batch_file")
    table.merge_small_loads(spark, file_bytes)
    return table.read(spark)


def run_order_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Create the target if absent, preview the new files, load them in name order, report.

    Only files the target's ledger has not seen are previewed and loaded; they
    are parsed once and shared by the previews and the load. Writes
    ``preview/`` (first lines, numeric profile, time range per file),
    ``orders/`` (the append-only target with its ledger) and returns the final
    target.
    """
    from ledgerflow.operators.aggregates import grouped_numeric_profile

    table = store_table(spark, base_dir, f"{out_dir}/orders")
    raw = pending_lines(spark, table, feed_plans.feed(spark, base_dir))
    pending = dealt_out(parse_order_lines(raw), KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        preview = f"{out_dir}/preview"
        feed_plans.first_lines(raw).write.mode("overwrite").parquet(f"{preview}/first_lines")
        grouped_numeric_profile(pending, "batch_file", ["order_id", "customer_id", "amount"]).write.mode(
            "overwrite"
        ).parquet(f"{preview}/profile")
        feed_plans.time_range(pending).write.mode("overwrite").parquet(f"{preview}/time_range")
        load_files(spark, table, pending)
    finally:
        pending.unpersist()
    return table.read(spark).select(*ORDER_COLUMNS)


def order_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_order_ingest(spark, base_dir, run_dir(spark, "order_ingest"))


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

ORDER_EXPORT_SQL = """
WITH d AS (SELECT max(order_ts)::DATE AS day FROM order_store)
SELECT order_store.*, strftime(day + 1, 'orders_%Y%m%d_000000.csv') AS exported_file FROM order_store, d WHERE order_ts::DATE = day
"""

BAD_AMOUNTS_SQL = "SELECT * FROM order_store WHERE amount < 0.01"

SCHEMA_DIFF_SQL = """
SELECT * FROM (VALUES
  (1, 'order_id', 'bigint', 'order_id', 'bigint', true),
  (2, 'order_ts', 'timestamp without zone', 'order_ts', 'timestamp without zone', true),
  (3, 'customer_id', 'bigint', 'customer_id', 'bigint', true),
  (4, 'amount', 'numeric', 'amount', 'numeric', true),
  (5, 'status', 'text', 'status', 'text', true))
  AS t(position, expected_name, expected_type, actual_name, actual_type, matches)
"""

ORDER_AUDIT_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT order_id FROM order_store GROUP BY order_id HAVING count(*) > 1)),
     a AS (SELECT count(*) FILTER (WHERE amount < 0.01) AS low, count(*) AS n FROM order_store),
     r AS (
  SELECT 'table_exists' AS "check", 'passed' AS status, 0::BIGINT AS violations
  UNION ALL SELECT 'schema', 'passed', 0
  UNION ALL SELECT 'has_rows', CASE WHEN n = 0 THEN 'failed' ELSE 'passed' END, CASE WHEN n = 0 THEN 1 ELSE 0 END FROM a
  UNION ALL SELECT 'no_duplicate_ids', CASE WHEN (SELECT n FROM a) = 0 THEN 'skipped' WHEN n = 0 THEN 'passed' ELSE 'failed' END,
                   CASE WHEN (SELECT n FROM a) = 0 THEN NULL ELSE n END FROM d
  UNION ALL SELECT 'amount_at_least_cent', CASE WHEN n = 0 THEN 'skipped' WHEN low = 0 THEN 'passed' ELSE 'failed' END,
                   CASE WHEN n = 0 THEN NULL ELSE low END FROM a)
SELECT * FROM r
UNION ALL SELECT 'summary', CASE WHEN count(*) FILTER (WHERE status <> 'passed') = 0 THEN 'passed' ELSE 'failed' END,
                 count(*) FILTER (WHERE status <> 'passed') FROM r
"""

_VALID_LINES_SQL = feed_plans.PARSED_FEED_SQL + """,
ok AS (SELECT order_id, ts AS order_ts, customer_id, amt AS amount, status, batch_file FROM v WHERE reason IS NULL)
"""

STORE_FEED_MISMATCHES_SQL = _VALID_LINES_SQL + """,
f AS (SELECT DISTINCT ON (order_id) * FROM ok ORDER BY order_id, batch_file),
j AS (SELECT s.order_id,
        list_filter([CASE WHEN s.order_ts IS DISTINCT FROM f.order_ts THEN 'order_ts' END,
                     CASE WHEN s.customer_id IS DISTINCT FROM f.customer_id THEN 'customer_id' END,
                     CASE WHEN s.amount IS DISTINCT FROM f.amount THEN 'amount' END,
                     CASE WHEN s.status IS DISTINCT FROM f.status THEN 'status' END], lambda x: x IS NOT NULL) AS differs_in,
        s.status AS stored_status, f.status AS feed_status
      FROM order_store s JOIN f USING (order_id))
SELECT * FROM j WHERE len(differs_in) > 0
"""

INGEST_VALID_ROWS_SQL = _VALID_LINES_SQL + """,
n AS (SELECT * FROM ok WHERE order_id NOT IN (SELECT order_id FROM order_store)),
f AS (SELECT order_id, min(batch_file) AS batch_file FROM n GROUP BY order_id),
g AS (SELECT n.order_id, min(n.order_ts) AS order_ts, min(n.customer_id) AS customer_id, min(n.amount) AS amount,
             min(n.status) AS status, count(DISTINCT (n.order_ts, n.customer_id, n.amount, n.status)) AS k
      FROM n JOIN f USING (order_id, batch_file) GROUP BY n.order_id)
SELECT * FROM order_store
UNION ALL SELECT order_id, order_ts, customer_id, amount, status FROM g WHERE k = 1
"""

UPSERT_ORDER_STATUS_SQL = _VALID_LINES_SQL + """,
l AS (SELECT order_id, max(batch_file) AS batch_file FROM ok GROUP BY order_id),
g AS (SELECT ok.order_id, min(ok.order_ts) AS order_ts, min(ok.customer_id) AS customer_id, min(ok.amount) AS amount,
             min(ok.status) AS status, count(DISTINCT (ok.order_ts, ok.customer_id, ok.amount, ok.status)) AS k
      FROM ok JOIN l USING (order_id, batch_file) GROUP BY ok.order_id),
u AS (SELECT * FROM g WHERE k = 1)
SELECT coalesce(u.order_id, s.order_id) AS order_id,
       CASE WHEN u.order_id IS NOT NULL THEN u.order_ts ELSE s.order_ts END AS order_ts,
       CASE WHEN u.order_id IS NOT NULL THEN u.customer_id ELSE s.customer_id END AS customer_id,
       CASE WHEN u.order_id IS NOT NULL THEN u.amount ELSE s.amount END AS amount,
       CASE WHEN u.order_id IS NOT NULL THEN u.status ELSE s.status END AS status
FROM order_store s FULL OUTER JOIN u USING (order_id)
"""
