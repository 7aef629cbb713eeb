"""Scalar column expressions: amounts, ages, season labels and division.

All are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dollar amount: an optional '$' then digits and commas, at least one digit.
AMOUNT_PATTERN = r"^\$?[0-9,]*[0-9][0-9,]*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_ok(c) -> Column:
    """True when the text is a well-formed amount that fits a 64-bit integer."""
    return F.coalesce(parse_amount(c).isNotNull(), F.lit(False))


def parse_amount(c) -> Column:
    """Whole dollars from text such as ``$11,735,800``; NULL when malformed.

    No trimming is done: a leading space makes the text malformed.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"[$,]", "")
    return F.when(c.rlike(AMOUNT_PATTERN), digits.try_cast("bigint"))


def parse_age(c) -> Column:
    """Age from text: digits after trimming spaces give a number, anything else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("double"))


def season_end_year(c, century: int = 2000) -> Column:
    """``2012-13`` -> 2013: the century plus the digits after the hyphen.

    NULL when the text after the hyphen is not all digits.
    """
    tail = F.substring_index(_col(c), "-", -1)
    ok = _col(c).contains("-") & tail.rlike(r"^[0-9]+\z")
    return F.when(ok, (tail.try_cast("int") + F.lit(century)).cast("int"))


def safe_div(num, den) -> Column:
    """Division that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
