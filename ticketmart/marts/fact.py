"""The ticket fact table, deduplicated to one row per ticket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, zeroifnull

from ticketmart.functions.keys import surrogate_key
from ticketmart.marts.staging import enrich_tickets
from ticketmart.operators.packing import move_varying_columns_last
from ticketmart.operators.ranking import first_per_group
from ticketmart.schemas import NATURAL_KEY, DEDUPE_ORDER


def fact_tickets(
    staged: DataFrame, attributes: Sequence[str] = DEDUPE_ORDER
) -> DataFrame:
    """Deduplicate tickets and add the surrogate key and calendar columns.

    Derived columns are added after the shuffle, which halves the number of shuffled columns. See
    :func:`dedupe_tickets` for ``attributes``.
    """
    return enrich_tickets(dedupe_tickets(staged, attributes).select(ticket_id(), "*"))


def dedupe_tickets(
    staged: DataFrame, attributes: Sequence[str] = DEDUPE_ORDER
) -> DataFrame:
    """Return one row per ticket with the natural key, fine and ``attributes`` of its top-ranked record.

    Each column in ``DEDUPE_ORDER`` only breaks ties left by the preceding ones. Requesting fewer
    attributes therefore returns the same values without reading the later columns, and
    requesting only the fine uses a hash aggregate instead of a sort.
    """
    num_sort_cols = max(
        (DEDUPE_ORDER.index(name) + 1 for name in attributes), default=1
    )
    if num_sort_cols == 1:
        return staged.groupBy(*NATURAL_KEY).agg(
            F.min("set_fine_amount").alias("set_fine_amount")
        )
    sort_keys = [asc_nulls_last(name) for name in DEDUPE_ORDER[:num_sort_cols]]
    return first_per_group(
        staged.drop(*DEDUPE_ORDER[num_sort_cols:]), NATURAL_KEY, sort_keys
    )


def repartition_by_date(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition rows by date and tag, keeping all duplicates of a ticket in the same partition.

    A single shuffle serves both deduplication and a date-partitioned write. Including the tag splits
    high-volume dates across partitions. ``num_partitions`` defaults to the session configuration.
    """
    packed = move_varying_columns_last(df)
    keys = ("infraction_date", "tag_number_masked")
    partitioned = (
        packed.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else packed.repartitionByRange(*keys)
    )
    return partitioned.select(df.columns)


def repartition_by_address_and_code(staged: DataFrame) -> DataFrame:
    """Repartition so that a single shuffle serves both deduplication and counts by address and code."""
    return staged.repartition("location2", "infraction_code")


def ticket_id() -> Column:
    """Return the ticket's surrogate key. A null code is treated as 0, so the two can produce the same key."""
    key_columns = [
        zeroifnull(name) if name == "infraction_code" else col(name)
        for name in NATURAL_KEY
    ]
    return surrogate_key(*key_columns).alias("ticket_id")
