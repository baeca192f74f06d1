"""CSV sources and sinks.

The dialect keeps text exactly: quotes are escaped by doubling them, leading and
trailing spaces are written as they are, NULL is written as an empty field and
empty text as ``""``. Reading back uses the same dialect with a control character as null marker,
so an unquoted empty field reads as NULL and ``""`` reads as empty text. Text that starts with that
character is written with one more of it, so that no text is ever the marker. Values may span lines, so by default reads parse quoted newlines, which takes one task
for each file. ``multi_line=False`` splits large files over many tasks, for files without such values.

Outputs are folders of part files written in parallel, one per partition; no
step gathers rows on one machine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.sources.paths import few_listing_tasks

# What NULL reads as; written text never is this character alone.
NULL_MARKER = "\u0001"
# Column with the record of a malformed line.
MALFORMED = "_malformed"


def _dialect(sep: str, encoding: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "encoding": encoding,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _with_texts(schema: StructType, change: Callable[[Column], Column]) -> list[Column]:
    """The columns of ``schema``, those of text changed."""
    return [
        (change(F.col(f"`{f.name}`")) if f.dataType == StringType() else F.col(f"`{f.name}`")).alias(f.name) for f in schema.fields
    ]


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    mode: str = "overwrite",
    file_rows: int = 250_000,
) -> str:
    """Write ``df`` as CSV with a header into folder ``path`` (replaced by default).

    Files have at most ``file_rows`` rows, as a file whose values may span lines is read by one task.
    """
    marked = lambda c: F.when(c.startswith(NULL_MARKER), F.concat(F.lit(NULL_MARKER), c)).otherwise(c)
    (
        df.select(*_with_texts(df.schema, marked)).write.mode(mode)
        .options(**_dialect(sep, encoding))
        .option("maxRecordsPerFile", file_rows)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )
    return path


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    strict: bool = True,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV in the dialect of :func:`write_csv` with a known schema.

    With ``strict`` a malformed line fails the read (once an action touches
    every column) instead of turning into NULLs.
    """
    rows = (
        spark.read.schema(schema)
        .options(**_dialect(sep, encoding))
        .option("nullValue", NULL_MARKER)
        .option("multiLine", multi_line)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )
    return rows.select(*_with_texts(rows.schema, lambda c: F.when(c.startswith(NULL_MARKER), F.substring(c, 2, 2**31 - 1)).otherwise(c)))


def read_landed_csv(
    spark: SparkSession, landing_dir: str, names: list[str], file_column: str = "batch_file", multi_line: bool = True
) -> DataFrame:
    """Lines of CSV files from elsewhere, as text: columns ``names``, ``_malformed`` and ``file_column``.

    ``landing_dir`` holds one folder ``<file_column>=<file name>`` for each file, with a header. ``_malformed`` is the record of
    a line that has more or fewer values than ``names``, and null for all others; see :func:`values_in`.
    Values may span lines unless ``multi_line`` is false, which reads large files in several tasks.
    """
    reader = (
        spark.read.schema(all_text_schema([*names, MALFORMED, file_column]))
        .options(**_dialect(",", "UTF-8"))
        .option("nullValue", NULL_MARKER)
        .option("multiLine", multi_line)
        .option("columnNameOfCorruptRecord", MALFORMED)
    )
    with few_listing_tasks(spark):
        return reader.csv(landing_dir)


def values_in(record: Column) -> Column:
    """How many values a CSV record has; separators inside quotes don't count."""
    bare = F.regexp_replace(record, r'(^|,)"(?:[^"]++|"")*+"', "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    null_tokens: tuple[str, ...] = (),
) -> DataFrame:
    """Header CSV with column types inferred from the data (one extra pass over the input).

    ``null_tokens`` lists extra spellings of a missing value, such as ``NA``;
    each matching cell becomes NULL after the read.
    """
    df = (
        spark.read.options(**_dialect(sep, "UTF-8"))
        .option("inferSchema", "true")
        .option("multiLine", "true")
        .csv(path)
    )
    if null_tokens:
        df = df.select(
            *[
                F.when(F.col(f.name).isin(*null_tokens), None).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, StringType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df


def all_text_schema(names: list[str]) -> StructType:
    """Schema that reads every column as text, for loads that cast afterwards."""
    return StructType([StructField(n, StringType(), True) for n in names])


def cast_to_schema(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Columns of ``df`` bound by position to ``schema``'s names and types.

    With ``strict`` the casts follow ANSI rules, so one value that does not fit
    fails the job that materialises it; otherwise such values become NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    cols = []
    for src, field in zip(df.columns, schema.fields):
        c = F.col(f"`{src}`")
        cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def strict_typed_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Strict load of a header CSV: columns bind by position, every value is read as text
    and cast to ``schema``; a malformed line or a value that does not cast fails the load
    when it is written or counted."""
    names = [f"c{i}" for i in range(len(schema.fields))]
    text = read_csv_typed(spark, path, all_text_schema(names), sep=sep, strict=True)
    return cast_to_schema(text, schema, strict=True)
