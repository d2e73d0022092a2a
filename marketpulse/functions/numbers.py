"""Numeric column expressions: percent change, exact rounding and limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal form used for rounding doubles that hold decimal prices.
EXACT_DECIMAL = "decimal(38,12)"

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def pct_change(start: Column, end: Column) -> Column:
    """``(end - start) / start * 100``; NULL when start is 0 or NULL."""
    return F.try_divide(end - start, start) * F.lit(100.0)


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero on its decimal value, as a double."""
    return F.round(x.cast(EXACT_DECIMAL), places).cast("double")


def exact_pct_change(start: Column, end: Column, places: int = 2) -> Column:
    """Percent change computed in decimal arithmetic and rounded half away from zero."""
    s = start.cast("decimal(24,8)")
    e = end.cast("decimal(24,8)")
    pct = F.when(s != 0, (e - s) * F.lit(100) / s)
    return F.round(pct, places).cast("double")


def strip_blanks(text: Column) -> Column:
    """``text`` without leading and trailing white space (blanks, tabs, newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plain_decimal(text: Column) -> Column:
    """Trimmed ``text`` as a double if it is a plain decimal number, else NULL."""
    t = strip_blanks(text)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def fixed_text(x: Column, places: int = 2) -> Column:
    """A double as text with exactly ``places`` decimals, rounded half away from
    zero, without thousands separators (12.3 gives '12.30')."""
    return F.round(x.cast(EXACT_DECIMAL), places).cast(f"decimal(38,{places})").cast("string")
