"""A bounded-size filter that approximates a semi-join, so that wide rows are dropped at scan time."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, substring

MAX_FILTER_SLOTS = 1 << 22


def build_key_prefilter(key: str, keys_df: DataFrame) -> Column:
    """Build a predicate that matches every integer ``key`` in ``keys_df``, with few false positives.

    The key range is pushed down to the file scan. Within it, a lookup table of at most ``MAX_FILTER_SLOTS``
    flags marks the keys modulo that limit. The filter is exact unless the range exceeds the limit.
    """
    slot = pmod(key, lit(MAX_FILTER_SLOTS))
    slot_bounds = (
        keys_df.filter(isnotnull(key))
        .groupBy(slot)
        .agg(F.min(key), F.max(key))
        .toArrow()
    )
    slots, min_keys, max_keys = (column.to_numpy() for column in slot_bounds.columns)
    if not len(slots):
        return lit(False)
    flags = np.zeros(slots.max() + 1, np.uint8)
    flags[slots] = 1
    is_slot_set = substring(lit(flags.tobytes()), slot.cast("int") + 1, 1) == lit(
        b"\x01"
    )
    return col(key).between(int(min_keys.min()), int(max_keys.max())) & is_slot_set
