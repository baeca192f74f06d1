"""Lenient readers for text landed from CSV files.

All of these are plain Column expressions, so they stay inside whole-stage
code generation and never leave the JVM.

Timestamps: a date, a space or ``T``, a time with an optional fraction and an
optional ``+00:00`` or ``Z`` suffix. The suffix is dropped and the wall time
kept, because the target column has no zone. Anything else reads as NULL.

Amounts: an optional sign, digits with an optional fraction, an optional
exponent. The value is rounded half away from zero to two places and must fit
``decimal(12,2)``; otherwise it reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \z anchors at the true end of the text.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?([+]00:00|Z)?\z"
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
BATCH_FILE_NAME = r"^orders_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})[.]csv\z"

MONEY = "decimal(12,2)"
MAX_STATUS_LENGTH = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; text that is not a timestamp gives NULL."""
    c = _col(c)
    up_to = lambda suffix: c.substr(F.lit(1), F.length(c) - len(suffix))
    wall = F.when(c.endswith("+00:00"), up_to("+00:00")).when(c.endswith("Z"), up_to("Z")).otherwise(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), wall.try_cast("timestamp_ntz"))


def _without_exponent(c: Column) -> Column:
    """A number with exponent as plain digits with up to three decimals; NULL from 10**30 on."""
    digits = F.concat(F.regexp_extract(c, r"^[+-]?([0-9]*)", 1), F.regexp_extract(c, r"[.]([0-9]*)", 1))
    whole = F.length(F.regexp_extract(c, r"^[+-]?([0-9]*)", 1))
    exponent = F.regexp_extract(c, r"[eE]([+-]?[0-9]+)\z", 1)
    # An exponent too long for an int is as good as an endless one.
    far = F.when(exponent.startswith("-"), -1_000_000_000).otherwise(1_000_000_000)
    significant = F.ltrim(digits, F.lit("0"))
    point = whole - (F.length(digits) - F.length(significant)) + F.coalesce(exponent.try_cast("int").cast("bigint"), far)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.least(-point, F.lit(3)).cast("int")), significant.substr(1, 3))
    at = F.least(point, F.lit(30)).cast("int")
    large = F.concat(
        F.rpad(F.substring(significant, F.lit(1), at), at, "0"), F.lit("."), F.substring(significant, at + 1, F.lit(3))
    )
    plain = F.when(significant == "", "0").when(point <= 0, small).when(point <= 30, large)
    return F.concat(F.when(c.startswith("-"), "-").otherwise(""), plain)


def parse_amount(c: Column | str, money_type: str = MONEY) -> Column:
    """Text to money rounded half away from zero; NULL when unreadable or too wide.

    Only the third decimal decides the rounding, so further ones are cut off, not rounded first.
    """
    c = _col(c)
    point = F.instr(c, ".")
    cut = F.when((point > 0) & (F.length(c) > point + 3), c.substr(F.lit(1), point + 3)).otherwise(c)
    three_decimals = F.when(c.contains("e") | c.contains("E"), _without_exponent(c)).otherwise(cut)
    return F.when(c.rlike(NUMBER_TEXT), F.round(three_decimals.try_cast("decimal(38,3)"), 2).try_cast(money_type))


def landed_at(c: Column | str) -> Column:
    """Landing time encoded in a name ``orders_YYYYMMDD_HHMMSS.csv``; NULL otherwise."""
    c = _col(c)
    as_text = F.regexp_replace(c, BATCH_FILE_NAME, "$1-$2-$3 $4:$5:$6")
    return F.when(c.rlike(BATCH_FILE_NAME), as_text.try_cast("timestamp_ntz"))


def month_text(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM``; NULL stays NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def month_number(c: Column | str) -> Column:
    """Calendar month as the integer ``year * 100 + month``."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")
