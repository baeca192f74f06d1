"""Spark session settings and the shared working folder.

Every job in the library runs with ANSI mode, the UTC session zone and adaptive
query execution (runtime re-planning of shuffle partitions, broadcast conversion
of small join sides measured at runtime, and splitting of skewed join partitions).

Jobs that write intermediate tables or checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on storage every
executor can reach; the library only picks its own folder when the setting is
missing and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "ledgerflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target scale; AQE coalesces small ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = SESSION_DEFAULTS | {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the library relies on for an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder, from ``spark.checkpoint.dir``.

    When the setting is missing, a local-mode session gets a fresh folder of
    its own (registered as the checkpoint folder too); a cluster session falls
    back to a folder inside the SQL warehouse, which clusters keep on shared
    storage.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_KEY, None
    )
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        chosen = tempfile.mkdtemp(prefix="ledgerflow-")
    else:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        chosen = f"{warehouse}/_ledgerflow_work"
    spark.conf.set(CHECKPOINT_KEY, chosen)
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared working folder for one run of a job."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def dealt_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as a shuffle has, so that what a task holds stays a small share of the rows.

    A grouping by these keys then needs no further shuffle, and no table of all keys that a reading task meets. That pays where most
    keys are rare; where few keys have many rows, leave it out, so that rows are combined before the shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, its lineage cut.

    The files outlive lost executors. Spark deletes them when the DataFrame is
    no longer referenced, in sessions made by :func:`build_session`.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return df.checkpoint()
