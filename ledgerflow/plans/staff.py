"""Staff file processing: validation, bands, city, summary, cross-tab and report.

Banding and the city are narrow expressions fused into the scan. The summary
is one global aggregation (partial per task) plus a top-5 over city counts;
the only data that reaches the driver is the one summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.bands import age_band, experience_band, first_token, salary_band
from ledgerflow.operators.aggregates import frequency, top_k
from ledgerflow.operators.quality import (
    Rule,
    ensure_passed,
    in_range,
    not_null,
    offending_rows,
    passing_rows,
    run_checks,
)
from ledgerflow.session import run_dir
from ledgerflow.sources.csv import read_csv_typed, write_csv
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.text import labelled_lines, two_decimals, write_report

REQUIRED_COLUMNS = ["id", "name", "age", "salary", "address", "education_level", "department", "experience_years"]
BAND_LABELS = ("High", "Medium", "Low")


def employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employees")


def staff_rules() -> list[Rule]:
    return [
        not_null("name"),
        not_null("address"),
        not_null("education_level"),
        not_null("department"),
        in_range("age", 16, 100, "age_in_range"),
        in_range("salary", 20000, 150000, "salary_in_range"),
        in_range("experience_years", 0, 48, "experience_in_range"),
    ]


def missing_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    return [c for c in required if c not in df.columns]


def validate_staff(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check results and the offending rows (with the checks each breaks)."""
    missing = missing_columns(df)
    if missing:
        raise ValueError(f"staff file lacks columns: {', '.join(missing)}")
    rules = staff_rules()
    return run_checks(df, rules), offending_rows(df, rules)


def validate_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per staff check; offending rows are written beside the run."""
    results, offending = validate_staff(employees(spark, base_dir))
    offending.write.mode("overwrite").parquet(f"{run_dir(spark, 'staff_checks')}/offending")
    return results


def with_bands(df: DataFrame) -> DataFrame:
    """All columns, then salary_category, city, age_category and experienced_person."""
    return df.select(
        *df.columns,
        salary_band("salary").alias("salary_category"),
        first_token("address").alias("city"),
        age_band("age").alias("age_category"),
        experience_band("experience_years").alias("experienced_person"),
    )


def enrich_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff rows with bands and city, written as CSV with a header and read back."""
    rich = with_bands(employees(spark, base_dir))
    path = write_csv(rich, f"{run_dir(spark, 'staff_enriched')}/csv")
    return read_csv_typed(spark, path, rich.schema)


def city_counts(banded: DataFrame) -> DataFrame:
    return frequency(banded, "city", "n")


def top_cities_of(banded: DataFrame, k: int = 5) -> DataFrame:
    return top_k(city_counts(banded), k, [F.desc("n"), F.asc("city")])


def summarise(banded: DataFrame, k: int = 5) -> DataFrame:
    """The one-row staff summary of banded rows."""
    main = banded.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.avg(F.col("salary").cast("double")).alias("avg_salary"),
        F.avg(F.col("age").cast("double")).alias("avg_age"),
        F.count_if(F.col("salary_category") == "High").cast("bigint").alias("high_salary_count"),
        F.count_if(F.col("salary_category") == "Medium").cast("bigint").alias("medium_salary_count"),
        F.count_if(F.col("salary_category") == "Low").cast("bigint").alias("low_salary_count"),
        F.count_if(F.col("age_category") == "Young").cast("bigint").alias("young_count"),
        F.count_if(F.col("age_category") == "Middle-aged").cast("bigint").alias("middle_aged_count"),
        F.count_if(F.col("age_category") == "Senior").cast("bigint").alias("senior_count"),
        F.count_distinct("city").alias("unique_cities"),
    )
    top = top_cities_of(banded, k).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "city", "n"))),
            lambda s: F.struct(s["city"].alias("city"), s["n"].alias("n")),
        ).alias("top_cities")
    )
    # Side by side without a join: stack the two one-row tables and keep each column's value.
    stacked = main.unionByName(top, allowMissingColumns=True)
    cols = main.columns + ["top_cities"]
    return stacked.agg(*[F.max(c).alias(c) for c in cols]).select(
        *main.columns, F.coalesce("top_cities", F.array().cast("array<struct<city:string,n:bigint>>")).alias("top_cities")
    )


def employee_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarise(with_bands(employees(spark, base_dir)))


def top_cities(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` commonest cities with their counts (ties: city ascending)."""
    return top_cities_of(with_bands(employees(spark, base_dir)), k).select("rank", "city", "n")


def department_band_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staff counts per department (rows) and salary band (columns), 0 when none."""
    banded = with_bands(employees(spark, base_dir)).where(F.col("department").isNotNull())
    pivot = banded.groupBy("department").pivot("salary_category", list(BAND_LABELS)).agg(F.count(F.lit(1)))
    return pivot.select("department", *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in BAND_LABELS])


def column_profile_of(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type, non-null count and the table's row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"),
                F.col(f"c{i}").alias("non_null"),
                F.col("_rows").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile_of(employees(spark, base_dir))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The staff summary as labelled report lines."""
    cities = F.array_join(
        F.transform(F.col("top_cities"), lambda s: F.concat(s["city"], F.lit(" ("), s["n"].cast("string"), F.lit(")"))),
        ", ",
    )
    return labelled_lines(
        summary,
        [
            ("Total records", F.col("total_records")),
            ("Average salary", two_decimals(F.col("avg_salary"))),
            ("Average age", two_decimals(F.col("avg_age"))),
            ("High salary", F.col("high_salary_count")),
            ("Medium salary", F.col("medium_salary_count")),
            ("Low salary", F.col("low_salary_count")),
            ("Young", F.col("young_count")),
            ("Middle-aged", F.col("middle_aged_count")),
            ("Senior", F.col("senior_count")),
            ("Unique cities", F.col("unique_cities")),
            ("Top cities", cities),
        ],
    )


def employee_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staff summary written as a text report, one figure per line; returns the lines."""
    lines = summary_lines(employee_summary(spark, base_dir))
    write_report(lines, f"{run_dir(spark, 'staff_report')}/report")
    return lines


def run_employee_processing(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Validate, quarantine, band, write the enriched CSV, summarise and report.

    Writes ``quarantine/`` (rows failing a rule), ``enriched/`` (CSV),
    ``report/`` (text). Returns the one-row summary of the valid rows.
    """
    staff = employees(spark, base_dir)
    missing = missing_columns(staff)
    if missing:
        raise ValueError(f"staff file lacks columns: {', '.join(missing)}")
    ensure_passed(run_checks(staff, []))
    rules = staff_rules()
    offending_rows(staff, rules).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    banded = with_bands(passing_rows(staff, rules))
    write_csv(banded, f"{out_dir}/enriched")
    enriched = read_csv_typed(spark, f"{out_dir}/enriched", banded.schema)
    summary = summarise(enriched)
    write_report(summary_lines(summary), f"{out_dir}/report")
    return summary


def employee_processing(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_employee_processing(spark, base_dir, run_dir(spark, "employee_processing"))


# --- the same results stated in SQL (DuckDB, over the input tables as views) ---------------------

_BANDED_SQL = r"""
WITH b AS (
  SELECT *,
    CASE WHEN salary >= 70000 THEN 'High' WHEN salary >= 50000 THEN 'Medium' ELSE 'Low' END AS salary_category,
    nullif(regexp_extract(address, '\S+'), '') AS city,
    CASE WHEN age < 30 THEN 'Young' WHEN age < 50 THEN 'Middle-aged' ELSE 'Senior' END AS age_category,
    CASE WHEN experience_years < 3 THEN 'Junior' WHEN experience_years < 7 THEN 'Middle' ELSE 'Senior' END
      AS experienced_person
  FROM employees)
"""

ENRICH_EMPLOYEES_SQL = _BANDED_SQL + "SELECT * FROM b"

VALIDATE_EMPLOYEES_SQL = """
WITH v AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE name IS NULL) AS a, count(*) FILTER (WHERE address IS NULL) AS b,
  count(*) FILTER (WHERE education_level IS NULL) AS c, count(*) FILTER (WHERE department IS NULL) AS d,
  count(*) FILTER (WHERE NOT coalesce(age BETWEEN 16 AND 100, false)) AS e,
  count(*) FILTER (WHERE NOT coalesce(salary BETWEEN 20000 AND 150000, false)) AS f,
  count(*) FILTER (WHERE NOT coalesce(experience_years BETWEEN 0 AND 48, false)) AS g FROM employees)
SELECT k AS "check", CASE WHEN x = 0 THEN 'passed' ELSE 'failed' END AS status, x::BIGINT AS violations
FROM v, LATERAL (VALUES ('has_rows', CASE WHEN n = 0 THEN 1 ELSE 0 END), ('name_not_null', a),
  ('address_not_null', b), ('education_level_not_null', c), ('department_not_null', d),
  ('age_in_range', e), ('salary_in_range', f), ('experience_in_range', g)) AS t(k, x)
"""

TOP_CITIES_SQL = _BANDED_SQL + """
SELECT (row_number() OVER (ORDER BY n DESC, city))::INTEGER AS rank, city, n FROM (
  SELECT city, count(*)::BIGINT AS n FROM b WHERE city IS NOT NULL GROUP BY city)
ORDER BY n DESC, city LIMIT 5
"""

_SUMMARY_SELECT = """
SELECT count(*)::BIGINT AS total_records, avg(salary)::DOUBLE AS avg_salary, avg(age)::DOUBLE AS avg_age,
  count(*) FILTER (WHERE salary_category = 'High')::BIGINT AS high_salary_count,
  count(*) FILTER (WHERE salary_category = 'Medium')::BIGINT AS medium_salary_count,
  count(*) FILTER (WHERE salary_category = 'Low')::BIGINT AS low_salary_count,
  count(*) FILTER (WHERE age_category = 'Young')::BIGINT AS young_count,
  count(*) FILTER (WHERE age_category = 'Middle-aged')::BIGINT AS middle_aged_count,
  count(*) FILTER (WHERE age_category = 'Senior')::BIGINT AS senior_count,
  count(DISTINCT city)::BIGINT AS unique_cities,
  coalesce((SELECT list({'city': city, 'n': n} ORDER BY n DESC, city) FROM (
     SELECT city, count(*)::BIGINT AS n FROM b WHERE city IS NOT NULL GROUP BY city ORDER BY n DESC, city LIMIT 5)),
     []) AS top_cities
FROM b
"""

EMPLOYEE_SUMMARY_SQL = _BANDED_SQL + _SUMMARY_SELECT

EMPLOYEE_PROCESSING_SQL = _BANDED_SQL.replace(
    "FROM employees)",
    """FROM employees
  WHERE name IS NOT NULL AND address IS NOT NULL AND education_level IS NOT NULL AND department IS NOT NULL
    AND age BETWEEN 16 AND 100 AND salary BETWEEN 20000 AND 150000 AND experience_years BETWEEN 0 AND 48)""",
) + _SUMMARY_SELECT

DEPARTMENT_BAND_PIVOT_SQL = _BANDED_SQL + """
SELECT department, count(*) FILTER (WHERE salary_category = 'High')::BIGINT AS "High",
  count(*) FILTER (WHERE salary_category = 'Medium')::BIGINT AS "Medium",
  count(*) FILTER (WHERE salary_category = 'Low')::BIGINT AS "Low"
FROM b WHERE department IS NOT NULL GROUP BY department
"""

COLUMN_PROFILE_SQL = """
SELECT 1 AS position, 'id' AS "column", 'bigint' AS type, count(id)::BIGINT AS non_null, count(*)::BIGINT AS rows FROM employees
UNION ALL SELECT 2, 'name', 'string', count(name), count(*) FROM employees
UNION ALL SELECT 3, 'age', 'int', count(age), count(*) FROM employees
UNION ALL SELECT 4, 'salary', 'bigint', count(salary), count(*) FROM employees
UNION ALL SELECT 5, 'occupations', 'string', count(occupations), count(*) FROM employees
UNION ALL SELECT 6, 'address', 'string', count(address), count(*) FROM employees
UNION ALL SELECT 7, 'education_level', 'string', count(education_level), count(*) FROM employees
UNION ALL SELECT 8, 'department', 'string', count(department), count(*) FROM employees
UNION ALL SELECT 9, 'experience_years', 'int', count(experience_years), count(*) FROM employees
"""
