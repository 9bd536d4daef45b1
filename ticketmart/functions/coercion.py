"""Lenient parsing of source strings into dates, numbers and times.

Nearly all values are plain digits and take a fast path that skips regex and decimal parsing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lpad,
    overlay,
    regexp_replace,
    when,
)

from ticketmart.functions.text import is_digits, strip

# Spark's casts also accept "NaN", "Infinity", "35d" and hexadecimal, none of which is a valid fine.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_compact_date(text: Column) -> Column:
    """Parse a ``YYYYMMDD`` date; return null for other formats and invalid dates."""
    stripped = strip(text)
    iso_date = overlay(overlay(stripped, lit("-"), 7, 0), lit("-"), 5, 0)
    return when(
        is_digits(stripped, 8, 8) & ~stripped.startswith("0000"),
        iso_date.try_cast("date"),
    )


def parse_int(text: Column) -> Column:
    """Parse a number and truncate it toward zero; return null on invalid input or int overflow."""
    truncated = regexp_replace(_clean_numeric_string(text), r"\.[0-9]*\z", ".0")
    fallback = truncated.try_cast("decimal(38,27)").try_cast("int")
    return when(is_digits(text, 1, 9), text.cast("int")).otherwise(fallback)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents; return null on invalid input or overflow."""
    fallback = _clean_numeric_string(text).try_cast("decimal(10,2)")
    return when(
        is_digits(text, 1, 8), text.cast("int").cast("decimal(10,2)")
    ).otherwise(fallback)


def normalize_hhmm(text: Column) -> Column:
    """Zero-pad a numeric time, e.g. ``930.0`` to ``0930``. Unparseable values become ``0000``."""
    fallback = format_string("%04d", coalesce(parse_int(text), lit(0)))
    return when(is_digits(text, 1, 4), lpad(text, 4, "0")).otherwise(fallback)


def _clean_numeric_string(text: Column) -> Column:
    """Return the stripped string if it is a decimal number, otherwise null.

    Values that underflow a double, such as ``1e-999999999``, become ``0`` because a decimal cast
    would expand all their digits.
    """
    stripped = strip(text)
    sanitized = when(stripped.try_cast("double") == 0, "0").otherwise(stripped)
    return when(stripped.rlike(_NUMBER_PATTERN), sanitized)
