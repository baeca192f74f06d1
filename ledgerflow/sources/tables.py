"""Reading the input tables.

Each input is one Parquet dataset named ``<name>.parquet`` inside a folder. The
readers are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load the Parquet table ``name`` stored in ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Make each table of ``base_dir`` queryable by name in Spark SQL (session-scoped views)."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, base_dir: str, query: str, names: list[str]) -> DataFrame:
    """Run a Spark SQL query over the named tables of ``base_dir``; Catalyst plans it like any DataFrame."""
    register_views(spark, base_dir, names)
    return spark.sql(query)
