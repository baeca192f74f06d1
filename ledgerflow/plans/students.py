"""Student sample table: loads with generated ids and defaults, schema changes, reports.

``student_signups`` holds rows inserted into the student sample table. The
table operations here run against catalog tables in a private database; keys
are generated with the distributed consecutive numbering in
:mod:`ledgerflow.operators.keys` (no single-task window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from ledgerflow.operators.keys import consecutive_numbers, insert_absent
from ledgerflow.session import run_dir
from ledgerflow.sources import catalog
from ledgerflow.sources.csv import read_csv_typed, write_csv
from ledgerflow.sources.tables import read_table

BASE_COLUMNS = "id BIGINT, name STRING, age INT, created_at TIMESTAMP_NTZ DEFAULT localtimestamp()"
CONTACT_COLUMNS = "email STRING, phone STRING, registration_date TIMESTAMP_NTZ"
SIGNUP_COLUMNS = ["id", "name", "age", "created_at", "email", "phone", "registration_date"]


def signups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "student_signups")


def signups_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The signups written as ';'-separated UTF-8 CSV with a header, read back with their schema."""
    rows = signups(spark, base_dir)
    path = write_csv(rows, f"{run_dir(spark, 'signups_csv')}/csv", sep=";")
    return read_csv_typed(spark, path, rows.schema, sep=";")


def with_surrogate_keys(rows: DataFrame, start: int = 0, order=("created_at", "id"), name: str = "new_id") -> DataFrame:
    """Rows numbered ``start + 1, start + 2, ...`` in ``order``."""
    return consecutive_numbers(rows, list(order), name, start)


def assign_surrogate_keys(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    """Every signup with a new gap-free key after ``start``, by created_at then id."""
    return with_surrogate_keys(signups(spark, base_dir).select("id", "created_at"), start).select("id", "new_id")


def repeated_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    """People inserted more than once, by exact name and email."""
    grouped = signups(spark, base_dir).groupBy("name", "email").agg(
        F.count(F.lit(1)).alias("inserts"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return grouped.where(F.col("inserts") >= 2)


def insert_skip_conflicts_into(spark: SparkSession, table: str, batch: DataFrame, key: str = "name") -> None:
    """Insert ``batch`` rows whose ``key`` is not taken in the table or earlier in the batch (by id)."""
    new_rows = insert_absent(spark.table(table), batch, key, "id").checkpoint(eager=True)
    new_rows.select(*spark.table(table).columns).write.insertInto(table)


def insert_skip_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signups inserted into an empty table keyed by name; the insert runs twice to show it adds nothing again."""
    db = catalog.private_database(spark, "signups")
    table = f"`{db}`.students_by_name"
    rows = signups(spark, base_dir)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    catalog.create_table_if_absent(spark, table, ddl)
    insert_skip_conflicts_into(spark, table, rows)
    insert_skip_conflicts_into(spark, table, rows)
    return spark.table(table)


def add_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """A four-column student table gains the contact columns; old rows read NULL there."""
    db = catalog.private_database(spark, "students")
    table = f"`{db}`.students_sample"
    catalog.replace_table(signups(spark, base_dir).select("id", "name", "age", "created_at"), table)
    catalog.add_columns(spark, table, CONTACT_COLUMNS)
    return spark.table(table)


def truncate_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty the student table twice (harmless), then load the signups again."""
    db = catalog.private_database(spark, "students")
    table = f"`{db}`.students_sample"
    rows = signups(spark, base_dir)
    catalog.replace_table(rows, table)
    catalog.truncate(spark, table)
    catalog.truncate(spark, table)
    rows.write.insertInto(table)
    return spark.table(table)


def load_students(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Create the table if absent, add the contact columns, insert ``batch`` with new ids.

    Ids continue above the largest existing id, in the order of the batch's
    own ``id``; ``created_at`` takes its insert-time default.
    """
    catalog.create_table_if_absent(spark, table, BASE_COLUMNS)
    catalog.add_columns(spark, table, CONTACT_COLUMNS)
    start = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = consecutive_numbers(batch, ["id"], "new_id", start)
    rows = numbered.select(
        F.col("new_id").alias("id"), "name", "age", "email", "phone", "registration_date"
    )
    catalog.insert_columns(rows, table, ["id", "name", "age", "email", "phone", "registration_date"])


def student_counts(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).agg(
        F.count(F.lit(1)).alias("rows_total"), F.count("name").alias("names_total")
    )


def student_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create, extend and load the student sample table once; return its row and name counts."""
    db = catalog.private_database(spark, "students")
    table = f"`{db}`.students_sample"
    load_students(spark, table, signups(spark, base_dir))
    return student_counts(spark, table)


# Column limits of the student sample table: (rule, column, maximum length).
SIGNUP_LENGTH_LIMITS = [("name_max_100", "name", 100), ("email_max_100", "email", 100), ("phone_max_15", "phone", 15)]


def signup_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signup rows that would break each constraint of the student sample table.

    One row per rule, every rule present: ``name_not_null`` and the text length
    limits of name, email and phone (NULL passes a length limit). One scan,
    map-side partial counts.
    """
    from ledgerflow.operators.quality import Rule, not_null, rule_counts

    rules = [not_null("name")] + [
        Rule(rule, F.coalesce(F.length(column) > limit, F.lit(False))) for rule, column, limit in SIGNUP_LENGTH_LIMITS
    ]
    counts = rule_counts(signups(spark, base_dir), rules, with_has_rows=False)
    entries = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(r.name).alias("rows")) for r in rules])
    return counts.select(F.inline(entries))


REPORT_SCHEMA = StructType([StructField("total", StringType()), StructField("values", DecimalType(38, 2))])


def exact_mean_2dp(total: F.Column, count: F.Column) -> F.Column:
    """``total / count`` rounded half away from zero to two places, in exact integer arithmetic."""
    t = total.cast("decimal(38,0)")
    c = count.cast("decimal(38,0)")
    num = F.abs(t) * 200 + c
    den = c * 2
    # Integer division: num - (num mod den) is an exact multiple of den.
    magnitude = (num - F.pmod(num, den)) / den
    return F.when(c > 0, (F.when(t < 0, -magnitude).otherwise(magnitude) / 100).cast("decimal(38,2)"))


def student_report_of(students: DataFrame, count_label: str = "student_count", mean_label: str = "mean_age") -> DataFrame:
    """Two rows: the number of non-null names and the mean age at two places."""
    agg = students.agg(
        F.count("name").alias("names"), F.sum(F.col("age").cast("bigint")).alias("ages"), F.count("age").alias("aged")
    )
    rows = F.array(
        F.struct(F.lit(count_label).alias("total"), F.col("names").cast("decimal(38,2)").alias("values")),
        F.struct(F.lit(mean_label).alias("total"), exact_mean_2dp(F.col("ages"), F.col("aged")).alias("values")),
    )
    return agg.select(F.inline(rows))


def student_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-row report, written as ';'-separated UTF-8 CSV and read back."""
    report = student_report_of(signups(spark, base_dir))
    path = write_csv(report.coalesce(1), f"{run_dir(spark, 'student_report')}/csv", sep=";")
    return read_csv_typed(spark, path, REPORT_SCHEMA, sep=";")


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

SIGNUPS_SQL = "SELECT * FROM student_signups"

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT id, (row_number() OVER (ORDER BY created_at, id))::BIGINT AS new_id FROM student_signups
"""

REPEATED_SIGNUPS_SQL = """
SELECT name, email, count(*)::BIGINT AS inserts, min(id) AS first_id, max(id) AS last_id,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM student_signups GROUP BY name, email HAVING count(*) >= 2
"""

INSERT_SKIP_CONFLICTS_SQL = """
SELECT * FROM student_signups
WHERE name IS NULL OR id IN (SELECT min(id) FROM student_signups WHERE name IS NOT NULL GROUP BY name)
"""

ADD_COLUMNS_SQL = """
SELECT id, name, age, created_at, NULL::VARCHAR AS email, NULL::VARCHAR AS phone, NULL::TIMESTAMP AS registration_date
FROM student_signups
"""

STUDENT_LOAD_SQL = """
SELECT count(*)::BIGINT AS rows_total, count(name)::BIGINT AS names_total FROM student_signups
"""

STUDENT_REPORT_SQL = """
SELECT 'student_count' AS total, count(name)::DECIMAL(38,2) AS "values" FROM student_signups
UNION ALL
SELECT 'mean_age', CASE WHEN count(age) > 0 THEN
  (sign(sum(age)) * floor((abs(sum(age)) * 200 + count(age)) / (2 * count(age))) / 100)::DECIMAL(38,2) END
FROM student_signups
"""

SIGNUP_CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'name_not_null' AS rule, count(*) FILTER (WHERE name IS NULL)::BIGINT AS rows FROM student_signups
UNION ALL SELECT 'name_max_100', count(*) FILTER (WHERE length(name) > 100) FROM student_signups
UNION ALL SELECT 'email_max_100', count(*) FILTER (WHERE length(email) > 100) FROM student_signups
UNION ALL SELECT 'phone_max_15', count(*) FILTER (WHERE length(phone) > 15) FROM student_signups
"""
