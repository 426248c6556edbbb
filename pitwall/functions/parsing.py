"""Lenient parsing of raw text cells.

The raw race tables keep ``\\N`` as text for a missing value and carry dirty
numbers and dates. These expressions turn such cells into typed values or null,
never raising, and stay inside whole-stage codegen (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.config import NULL_TOKEN

# Optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unsigned decimal: digits, optional fraction, optional exponent.
UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Year-month-day with a four-digit year and one- or two-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Strict yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space at either end, tabs and line ends included."""
    return F.trim(_col(c), F.lit(" \t\n\v\f\r"))


def null_token(c, token: str = NULL_TOKEN) -> Column:
    """The cell, or null when its text is exactly ``token``."""
    return F.nullif(_col(c), F.lit(token))


def parse_long(c) -> Column:
    """Long from text that, trimmed, is an optional sign and digits; else null."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def parse_double(c, pattern: str = DECIMAL_PATTERN) -> Column:
    """Double from text that, trimmed, is a decimal number; else null.

    The pattern guard keeps out text that Spark's cast would accept but a plain
    decimal reader would not, such as ``1d``, ``Infinity`` or ``NaN``.
    """
    t = trimmed(c)
    return F.when(t.rlike(pattern), t.try_cast("double"))


def parse_ymd_date(c) -> Column:
    """Date from trimmed text ``yyyy-M-d`` (month and day one or two digits) that is a real calendar date."""
    t = trimmed(c)
    parts = F.split(t, "-")
    y = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    d = parts.getItem(2).try_cast("int")
    # The try_ constructor gives null, not an error, for impossible dates such as February 30.
    return F.when(t.rlike(YMD_PATTERN), F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_iso_date(c) -> Column:
    """Date from text ``yyyy-MM-dd`` that is a real calendar date; else null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), parse_ymd_date(t))


def age_in_years(season_year, birth_date) -> Column:
    """Season year minus birth year, ignoring the birthday."""
    return (_col(season_year) - F.year(_col(birth_date))).cast("long")
