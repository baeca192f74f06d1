"""Category bands and the city of an address, as Column expressions.

A missing value falls through to the last band, so every row gets a band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels and lower bounds (inclusive) as used by the staff reports.
SALARY_BANDS = (("High", 70000), ("Medium", 50000))
SALARY_DEFAULT = "Low"
# Upper bounds (exclusive) for age and experience.
AGE_BANDS = (("Young", 30), ("Middle-aged", 50))
AGE_DEFAULT = "Senior"
EXPERIENCE_BANDS = (("Junior", 3), ("Middle", 7))
EXPERIENCE_DEFAULT = "Senior"

# First run of non-whitespace characters, Unicode-aware.
FIRST_TOKEN = r"(?U)(\S+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bands_at_least(c: Column | str, bands, default: str) -> Column:
    """First label whose lower bound the value reaches; ``default`` otherwise (NULL included)."""
    c = _col(c)
    expr = None
    for label, low in bands:
        expr = F.when(c >= low, F.lit(label)) if expr is None else expr.when(c >= low, F.lit(label))
    return expr.otherwise(F.lit(default))


def bands_below(c: Column | str, bands, default: str) -> Column:
    """First label whose upper bound the value is under; ``default`` otherwise (NULL included)."""
    c = _col(c)
    expr = None
    for label, high in bands:
        expr = F.when(c < high, F.lit(label)) if expr is None else expr.when(c < high, F.lit(label))
    return expr.otherwise(F.lit(default))


def salary_band(c: Column | str = "salary") -> Column:
    return bands_at_least(c, SALARY_BANDS, SALARY_DEFAULT)


def age_band(c: Column | str = "age") -> Column:
    return bands_below(c, AGE_BANDS, AGE_DEFAULT)


def experience_band(c: Column | str = "experience_years") -> Column:
    return bands_below(c, EXPERIENCE_BANDS, EXPERIENCE_DEFAULT)


def first_token(c: Column | str = "address") -> Column:
    """First whitespace-separated word (the city of an address); NULL when blank or NULL."""
    return F.nullif(F.regexp_extract(_col(c), FIRST_TOKEN, 1), F.lit(""))
