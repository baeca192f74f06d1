"""School and sales referential checks and course summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import run_dir
from ledgerflow.sources.csv import read_csv_typed, write_csv
from ledgerflow.sources.tables import read_table, run_sql

# Foreign-key relations checked by ``orphan_keys``: (child table, key column, parent table).
RELATIONS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_orders", "product_id", "shop_products"),
    ("enrollments", "student_id", "school_students"),
    ("enrollments", "course_id", "courses"),
]


def orphans(child: DataFrame, parent: DataFrame, key: str, relation: str) -> DataFrame:
    """Non-null child key values without a parent row, with the number of child rows carrying each.

    Child rows are counted per key value first (map-side combined), so the
    anti-join sees one row per distinct key, however skewed the keys are.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = counts.join(parent.select(key), key, "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col(key).cast("bigint").alias("child_key"), "rows")


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    out = None
    for child, key, parent in RELATIONS:
        part = orphans(
            read_table(spark, base_dir, child), read_table(spark, base_dir, parent), key, f"{child}.{key}->{parent}"
        )
        out = part if out is None else out.unionByName(part)
    return out


def enrollment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per course: enrollment rows, distinct students and graded rows; zeros when none."""
    per_course = read_table(spark, base_dir, "enrollments").groupBy("course_id").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("student_id").alias("students"),
        F.count("grade").alias("graded"),
    )
    courses = read_table(spark, base_dir, "courses").select("course_id", "course_name")
    joined = courses.join(per_course, "course_id", "left")
    return joined.select(
        "course_id", "course_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("enrollments", "students", "graded")],
    )


def course_grade_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment rows per course and grade letter (trimmed, upper case; missing grades form their own row).

    Enrollments whose course is not in the course table are left out.
    """
    enrollments = read_table(spark, base_dir, "enrollments").where(F.col("course_id").isNotNull())
    per = enrollments.groupBy("course_id", F.upper(F.trim("grade")).alias("grade")).agg(
        F.count(F.lit(1)).alias("enrollments")
    )
    courses = read_table(spark, base_dir, "courses").select("course_id")
    return per.join(courses, "course_id", "left_semi").select("course_id", "grade", "enrollments")


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

ORPHAN_KEYS_SQL = """
SELECT 'shop_orders.customer_id->shop_customers' AS relation, customer_id AS child_key, count(*)::BIGINT AS rows
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'shop_orders.product_id->shop_products', product_id, count(*)
FROM shop_orders WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'enrollments.student_id->school_students', student_id, count(*)
FROM enrollments WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM school_students WHERE student_id IS NOT NULL)
GROUP BY student_id
UNION ALL
SELECT 'enrollments.course_id->courses', course_id, count(*)
FROM enrollments WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT course_id FROM courses WHERE course_id IS NOT NULL)
GROUP BY course_id
"""

ENROLLMENT_SUMMARY_SQL = """
SELECT c.course_id, c.course_name, count(e.course_id)::BIGINT AS enrollments,
       count(DISTINCT e.student_id)::BIGINT AS students, count(e.grade)::BIGINT AS graded
FROM courses c LEFT JOIN enrollments e USING (course_id) GROUP BY c.course_id, c.course_name
"""

COURSE_GRADE_COUNTS_SQL = """
SELECT e.course_id, upper(trim(e.grade)) AS grade, count(*)::BIGINT AS enrollments
FROM enrollments e WHERE e.course_id IN (SELECT course_id FROM courses) GROUP BY 1, 2
"""


# One row per student: different courses, those with a grade, and the credits of the latter. Spark and DuckDB both run it.
STUDENT_CREDITS_SQL = """
WITH taken AS (
  SELECT e.student_id, e.course_id, count(e.grade) > 0 AS graded, max(c.credits) AS credits
  FROM enrollments e JOIN courses c ON e.course_id = c.course_id GROUP BY e.student_id, e.course_id)
SELECT s.student_id, s.first_name, s.last_name, count(t.course_id) AS courses,
       count(CASE WHEN t.graded THEN 1 END) AS graded_courses, CAST(coalesce(sum(CASE WHEN t.graded THEN t.credits END), 0) AS BIGINT) AS credits
FROM school_students s LEFT JOIN taken t ON s.student_id = t.student_id
GROUP BY s.student_id, s.first_name, s.last_name
"""
SCHOOL_TABLES = ["school_students", "enrollments", "courses"]


def school_sql_report(spark: SparkSession, base_dir: str, query: str = STUDENT_CREDITS_SQL, path: str | None = None) -> DataFrame:
    """Run ``query`` over the school tables, write its rows to ``path`` as CSV with semicolons and a header, and return what was written."""
    report = run_sql(spark, base_dir, query, SCHOOL_TABLES)
    written = write_csv(report, path or f"{run_dir(spark, 'school_report')}/csv", sep=";")
    return read_csv_typed(spark, written, report.schema, sep=";")
