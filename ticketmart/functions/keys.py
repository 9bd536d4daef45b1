"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

# Separator and null placeholder used in the hash input. Changing either invalidates stored keys.
KEY_SEPARATOR = "-"
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and concatenated."""
    key_parts = [
        coalesce(column.cast("string"), lit(NULL_KEY_PLACEHOLDER)) for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *key_parts))
