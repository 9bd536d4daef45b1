"""Cleaning and normalization of string columns."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper()
}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def is_digits(text: Column, min_length: int, max_length: int) -> Column:
    """Check for ``min_length`` to ``max_length`` ASCII digits only. Several times faster than a regex."""
    return octet_length(text).between(min_length, max_length) & (
        ltrim(text, lit(string.digits)) == ""
    )


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def column_name(header: Column | str) -> Column:
    """The column that a header cell names: ``' Set Fine Amount '`` is ``set_fine_amount``."""
    return translate(lower(strip(header)), " ", "_")


def normalize_description(description: Column | str) -> Column:
    """Uppercase a description and remove punctuation and parenthesized text."""
    without_parentheticals = regexp_replace(upper(description), r"\([^()]*+\)", " ")
    return trim(regexp_replace(without_parentheticals, r"[^\p{L}\p{N}]+", " "))


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters in text that is already uppercase."""
    unaccented = translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return replace(unaccented, lit("\N{LATIN CAPITAL LETTER SHARP S}"), lit("SS"))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
