"""Passenger list: ingest a CSV from a URI into a table, and a sex-by-class cross-tab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ledgerflow.sources import catalog
from ledgerflow.sources.csv import read_csv_typed

PASSENGER_SCHEMA = StructType(
    [
        StructField("passenger_id", LongType()),
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("pclass", IntegerType()),
        StructField("age", DoubleType()),
        StructField("fare", DoubleType()),
        StructField("embarked", StringType()),
    ]
)


def ingest_csv_table(
    spark: SparkSession, uri: str, table: str, schema: StructType = PASSENGER_SCHEMA, multi_line: bool = False
) -> DataFrame:
    """Read a header CSV from any URI Spark can read and replace ``table`` with it, schema included.

    Files whose quoted values hold line breaks need ``multi_line``; each of them is then read by one task.
    """
    rows = read_csv_typed(spark, uri, schema, multi_line=multi_line)
    catalog.replace_table(rows, table)
    return spark.table(table)


def sex_class_counts(passengers: DataFrame, values: list[int] | None = None) -> DataFrame:
    """Named passengers per sex (rows) and class (columns).

    Rows with a NULL sex or class are skipped; sex is taken exactly as stored.
    A cell is NULL when no row has the pair and 0 when its rows all lack a
    name. Passing the class ``values`` saves the job that finds them.
    """
    keyed = passengers.where(F.col("sex").isNotNull() & F.col("pclass").isNotNull())
    grouped = keyed.groupBy("sex")
    pivoted = (grouped.pivot("pclass", values) if values else grouped.pivot("pclass")).agg(F.count("name"))
    return pivoted.select("sex", *[F.col(f"`{c}`").cast("bigint").alias(c) for c in pivoted.columns if c != "sex"])


def passenger_crosstab(
    spark: SparkSession, uri: str, passenger_table: str, result_table: str
) -> DataFrame:
    """Ingest the passenger CSV, replace the stored table, cross-tabulate it into a replaced result table."""
    stored = ingest_csv_table(spark, uri, passenger_table)
    catalog.replace_table(sex_class_counts(stored), result_table)
    return spark.table(result_table)


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

PASSENGERS_SQL = "SELECT * FROM passengers"

PASSENGER_PIVOT_SQL = """
SELECT sex,
  CASE WHEN count(*) FILTER (WHERE pclass = 1) > 0 THEN count(name) FILTER (WHERE pclass = 1) END::BIGINT AS "1",
  CASE WHEN count(*) FILTER (WHERE pclass = 2) > 0 THEN count(name) FILTER (WHERE pclass = 2) END::BIGINT AS "2",
  CASE WHEN count(*) FILTER (WHERE pclass = 3) > 0 THEN count(name) FILTER (WHERE pclass = 3) END::BIGINT AS "3"
FROM passengers WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY sex
"""
