"""Column expressions for parsing the free-text address in ``location2``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, regexp_extract, regexp_replace

from ticketmart.functions.text import empty_to_null, collapse_whitespace
from ticketmart.schemas import MISSING_LOCATION


def has_address() -> Column:
    """Return a filter for tickets whose ``location2`` is neither null nor the missing-value marker."""
    return col("location2") != MISSING_LOCATION


def address_or_null() -> Column:
    """Return ``location2`` with the missing-value marker replaced by null."""
    return nullif("location2", lit(MISSING_LOCATION))


def extract_house_number(address: Column | str) -> Column:
    """Extract the leading digits of an address, or an empty string if there are none."""
    return regexp_extract(address, r"\A[0-9]*", 0)


def street_of(address: Column | str) -> Column:
    """Normalize whitespace and remove the house number; return null if the result is empty."""
    return empty_to_null(
        regexp_replace(collapse_whitespace(address), r"\A[0-9]++ ", "")
    )
