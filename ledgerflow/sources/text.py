"""Text reports.

A report is a table of ``(line_no, line)``. Writing it range-partitions on the
line number and sorts within partitions, so the part files, read in name
order, hold the lines in report order; no step gathers the report on one
machine, whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_lines(source: DataFrame, items: list[tuple[str, Column]], start: int = 1) -> DataFrame:
    """Turn a one-row table into report lines ``label: value``, numbered from ``start``."""
    entries = F.array(
        *[F.concat(F.lit(f"{label}: "), F.coalesce(value.cast("string"), F.lit("n/a"))) for label, value in items]
    )
    return source.select(F.posexplode(entries).alias("pos", "line")).select(
        (F.col("pos") + F.lit(start)).cast("bigint").alias("line_no"), "line"
    )


def two_decimals(c: Column) -> Column:
    """A number as text with exactly two decimals (the binary value rounded half to even)."""
    return F.call_function("format_number", c.cast("double"), F.lit("0.00"))


def write_report(lines: DataFrame, path: str) -> str:
    """Write report lines in ``line_no`` order as UTF-8 text into folder ``path``."""
    (
        lines.repartitionByRange("line_no")
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
    return path
