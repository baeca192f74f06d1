"""Data-quality checks as tables.

A check is a named row-level predicate that is true when a row breaks it. All
checks over one table run in a single aggregation (one scan, map-side partial
counts), and come back as rows ``(check, status, violations)`` with status
``passed`` or ``failed``; gated checks that did not run are ``skipped``.
Offending rows are a separate lazy DataFrame, never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

RESULT_SCHEMA = StructType(
    [
        StructField("check", StringType(), False),
        StructField("status", StringType(), False),
        StructField("violations", LongType(), True),
    ]
)
HAS_ROWS = "has_rows"


class CheckFailed(Exception):
    """Raised by strict runs when a check fails."""


@dataclass(frozen=True)
class Rule:
    """A row-level rule: ``broken`` is true for rows that violate it."""

    name: str
    broken: Column


def not_null(column: str, name: str | None = None) -> Rule:
    return Rule(name or f"{column}_not_null", F.col(column).isNull())


def in_range(column: str, low, high, name: str | None = None) -> Rule:
    """Bounds inclusive; a NULL value breaks the rule."""
    ok = F.coalesce(F.col(column).between(low, high), F.lit(False))
    return Rule(name or f"{column}_in_range", ~ok)


def at_least(column: str, low, name: str | None = None) -> Rule:
    """A NULL value breaks the rule."""
    return Rule(name or f"{column}_at_least", ~F.coalesce(F.col(column) >= low, F.lit(False)))


def status_of(violations: Column) -> Column:
    return F.when(violations == 0, F.lit("passed")).otherwise(F.lit("failed"))


def rule_counts(df: DataFrame, rules: list[Rule], with_has_rows: bool = True) -> DataFrame:
    """One row with a violation count per rule (and ``has_rows``), from one scan."""
    aggs = []
    if with_has_rows:
        aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(HAS_ROWS))
    aggs += [F.count_if(r.broken).cast("bigint").alias(r.name) for r in rules]
    return df.agg(*aggs)


def stack_checks(counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row table of violation counts into ``(check, status, violations)`` rows."""
    entries = F.array(
        *[F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("bigint").alias("violations")) for n in names]
    )
    stacked = counts.select(F.inline(entries))
    return stacked.select(
        "check",
        status_of(F.col("violations")).alias("status"),
        "violations",
    )


def run_checks(df: DataFrame, rules: list[Rule], with_has_rows: bool = True) -> DataFrame:
    """Evaluate ``rules`` over ``df``; one result row per check."""
    names = ([HAS_ROWS] if with_has_rows else []) + [r.name for r in rules]
    return stack_checks(rule_counts(df, rules, with_has_rows), names)


def offending_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows breaking at least one rule, with the names of the rules they break."""
    broken = F.filter(
        F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull()
    )
    return df.withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)


def passing_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows that break none of ``rules``."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & ~F.coalesce(r.broken, F.lit(False))
    return df.where(cond)


def verdict(results: DataFrame, name: str = "summary") -> DataFrame:
    """One summary row: passed when every check passed; violations = checks not passed."""
    not_passed = F.count_if(F.col("status") != "passed").cast("bigint")
    return results.agg(
        F.lit(name).alias("check"),
        status_of(not_passed).alias("status"),
        not_passed.alias("violations"),
    )


def ensure_passed(results: DataFrame) -> None:
    """Strict mode: raise on the first failed check (the result table is small)."""
    failed = results.where(F.col("status") == "failed").select("check", "violations").limit(1).collect()
    if failed:
        raise CheckFailed(f"check {failed[0]['check']} failed with {failed[0]['violations']} violations")
