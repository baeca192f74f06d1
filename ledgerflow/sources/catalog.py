"""Catalog tables: create if absent, replace, add columns, empty, insert with defaults.

Tables are Parquet tables in Spark's catalog. A job that needs private tables
creates its own database located under the shared working folder, so every
executor reads and writes the same storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import run_dir


def private_database(spark: SparkSession, name: str) -> str:
    """Create a new database stored under the shared working folder; returns its name."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, f"db-{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    return db


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table_if_absent(spark: SparkSession, table: str, columns_ddl: str) -> None:
    """``CREATE TABLE IF NOT EXISTS``; an existing table is left as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet")


def add_columns(spark: SparkSession, table: str, columns_ddl: str) -> None:
    """Append nullable columns; existing rows read NULL there. Columns already present are skipped."""
    existing = {c.lower() for c in spark.table(table).columns}
    wanted = [c.strip() for c in columns_ddl.split(",") if c.strip()]
    missing = [c for c in wanted if c.split()[0].strip("`").lower() not in existing]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def truncate(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace ``table`` (schema included) with the rows of ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def insert_columns(df: DataFrame, table: str, columns: list[str]) -> None:
    """``INSERT INTO table (columns) SELECT ...``: omitted columns take their default or NULL."""
    spark = df.sparkSession
    view = f"_insert_{uuid.uuid4().hex[:10]}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in columns)
        spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
