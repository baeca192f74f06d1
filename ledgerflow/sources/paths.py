"""Reading and listing folders that may not exist yet, through the public reader API only."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Readers made inside list their folders in a few tasks for each core, not in a task for each of up to 10,000 folders."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when the folder is missing or holds no data files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def parquet_files(spark: SparkSession, *folders: str) -> list[tuple[str, int]]:
    """Path and size in bytes of each Parquet file below ``folders``; none when a folder is missing. No file is opened."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    try:
        with few_listing_tasks(spark):
            files = reader.load(list(folders))
        return [tuple(r) for r in files.select("path", "length").collect()]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
