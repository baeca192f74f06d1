"""Seeded synthetic tables for demos and load tests.

Rows come from ``spark.range`` and every column from a partition-independent
draw (:mod:`ledgerflow.functions.draws`), so generation is a single narrow,
code-generated stage that scales with the cluster and gives the same table for
the same seed on any number of partitions. The clock is an argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import draws
from ledgerflow.sources.csv import write_csv

ORDER_STATUSES = ["NEW", "PROCESSING", "COMPLETED"]

# Made-up vocabulary for generated staff records.
FIRST_NAMES_F = ["Anna", "Maria", "Olga", "Elena", "Irina", "Sofia", "Nadia", "Vera"]
FIRST_NAMES_M = ["Ivan", "Pavel", "Oleg", "Artem", "Denis", "Maxim", "Roman", "Lev"]
LAST_NAMES = ["Petrov", "Smirnov", "Volkov", "Orlov", "Belov", "Zaitsev", "Sokolov", "Morozov"]
OCCUPATIONS = ["Analyst", "Engineer", "Designer", "Accountant", "Manager", "Teacher", "Chemist", "Editor"]
DEGREES = ["Bachelor", "Master", "Doctor", "Specialist"]
CITIES = ["Kazan", "Samara", "Tver", "Omsk", "Perm", "Tula", "Nizhny Novgorod", "Ufa"]
STREETS = ["Lenina", "Mira", "Sadovaya", "Lesnaya", "Shkolnaya", "Pushkina"]
DEPARTMENTS = ["IT", "HR", "Finance", "Marketing", "Sales", "Operations", "Support"]


def generate_orders(
    spark: SparkSession, rows: int, now: dt.datetime, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Order lines as landed from CSV: consecutive ids from the epoch milliseconds of
    ``now``, times one second apart going back from ``now``, customers 1..1000,
    amounts 10..500 with two decimals and one of three statuses (all as text, like a CSV)."""
    base_ms = int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) if now.tzinfo is None else int(
        now.timestamp() * 1000
    )
    # From text, so neither the process's nor the session's time zone shifts the wall time.
    end = F.lit(now.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    ids = spark.range(0, rows, 1, partitions)
    rid = F.col("id")
    ts = F.timestamp_add("SECOND", -rid, end)
    return ids.select(
        (F.lit(base_ms) + rid).alias("order_id"),
        F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00:00")).alias("order_ts"),
        draws.integer(rid, "customer_id", seed, 1, 1000).alias("customer_id"),
        F.format_string("%.2f", F.round(draws.real(rid, "amount", seed, 10.0, 500.0), 2)).alias("amount"),
        draws.choice(rid, "status", seed, ORDER_STATUSES).alias("status"),
    )


def batch_file_name(run_time: dt.datetime) -> str:
    """``orders_YYYYMMDD_HHMMSS.csv`` for a run at ``run_time`` (UTC)."""
    return f"orders_{run_time:%Y%m%d_%H%M%S}.csv"


def land_orders(spark: SparkSession, landing_dir: str, rows: int, run_time: dt.datetime, seed: int = 0) -> str:
    """Generate one batch and write it as a CSV folder named by the run time; returns the path."""
    path = f"{landing_dir.rstrip('/')}/{batch_file_name(run_time)}"
    write_csv(generate_orders(spark, rows, run_time, seed), path)
    return path


def generate_employees(spark: SparkSession, rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Staff records: ids from 1, ages 18..65, experience 1..age-17, one of seven departments,
    and a salary of ``age * 1200`` plus a name-dependent offset in -5000..9999, clamped to
    30000..150000. Every third person gets a female first name."""
    rid = F.col("id")
    female = F.pmod(rid, F.lit(3)) == 0
    first = F.when(female, draws.choice(rid, "first_f", seed, FIRST_NAMES_F)).otherwise(
        draws.choice(rid, "first_m", seed, FIRST_NAMES_M)
    )
    last = F.when(female, F.concat(draws.choice(rid, "last", seed, LAST_NAMES), F.lit("a"))).otherwise(
        draws.choice(rid, "last", seed, LAST_NAMES)
    )
    name = F.concat_ws(" ", first, last)
    age = draws.integer(rid, "age", seed, 18, 65).cast("int")
    offset = F.pmod(F.xxhash64(name), F.lit(15000)) - 5000
    salary = F.greatest(F.lit(30000), F.least(F.lit(150000), age * 1200 + offset)).cast("bigint")
    address = F.concat_ws(
        " ",
        draws.choice(rid, "city", seed, CITIES),
        draws.choice(rid, "street", seed, STREETS),
        draws.integer(rid, "house", seed, 1, 120).cast("string"),
    )
    return (
        spark.range(1, rows + 1, 1, partitions)
        .select(rid, name.alias("name"), age.alias("age"))
        .select(
            "id",
            "name",
            "age",
            salary.alias("salary"),
            draws.choice(rid, "occupation", seed, OCCUPATIONS).alias("occupations"),
            address.alias("address"),
            draws.choice(rid, "degree", seed, DEGREES).alias("education_level"),
            draws.choice(rid, "department", seed, DEPARTMENTS).alias("department"),
            draws.integer(rid, "experience", seed, F.lit(1), F.col("age") - 17).cast("int").alias("experience_years"),
        )
    )
