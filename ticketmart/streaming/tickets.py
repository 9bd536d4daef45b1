"""Streaming upsert that deduplicates raw rows into the ticket table and updates downstream tables.

A duplicate of any ticket can arrive at any time, so deduplicating in Spark's state store would retain
the entire fact table indefinitely. The target table serves as the state instead. Each micro-batch reads
and rewrites only the partitions it has rows for. Partitions are daily by default.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    make_date,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from ticketmart.analysis.streets import filter_tickets_with_address
from ticketmart.functions.calendar import (
    MINUTES_PER_DAY,
    calendar_attributes,
    epoch_minute,
    minute_to_timestamp,
    utc_date,
)
from ticketmart.marts.fact import repartition_by_date, ticket_id
from ticketmart.marts.maintenance import replace_months
from ticketmart.marts.rollups import (
    compute_monthly_partials,
    finalize_monthly_rollup,
    merge_monthly_partials,
)
from ticketmart.marts.staging import enrich_tickets, stage_tickets
from ticketmart.schemas import NATURAL_KEY, DEDUPE_ORDER
from ticketmart.streaming.runner import start
from ticketmart.streaming.tables import DAY_COLUMNS, StreamingTables

DownstreamUpdater = Callable[[StreamingTables, list[date]], None]

BURST_MINUTES, SLIDE_MINUTES = 60, 30
MIN_BURST_TICKETS = 5
# A task sorts this many rows in less than 200 MB of memory.
ROWS_PER_MERGE_TASK = 400_000


def start_ticket_upsert(
    raw_df: DataFrame,
    tables: StreamingTables,
    updaters: Sequence[DownstreamUpdater] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts raw rows into the ticket table.

    After each micro-batch, every updater refreshes its downstream table for the affected days.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := upsert_tickets(tables, batch_df, batch_id):
            for updater in updaters:
                updater(tables, days)

    return start(
        raw_df.writeStream.foreachBatch(process_batch), tables.tickets, interval
    )


def upsert_tickets(
    tables: StreamingTables, raw_df: DataFrame, batch_id: int
) -> list[date]:
    """Upsert one micro-batch of raw rows into the ticket table and return the affected days.

    Incoming rows and existing tickets in the affected partitions are shuffled and sorted once, without
    their derived columns. Each ticket stores the ID of the last batch that updated it, so replaying
    that batch does not increase its ``copies`` count.
    """
    incoming_df = stage_tickets(raw_df, "loaded_at")
    row_counts_by_day = dict(incoming_df.groupBy("infraction_date").count().collect())
    days = sorted(row_counts_by_day)

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        is_partitioned_by_day = tables.tickets.partition_by == DAY_COLUMNS
        affected_df = (
            existing_df.filter(_is_in_days(make_date(*DAY_COLUMNS), days))
            if is_partitioned_by_day
            else existing_df
        )
        combined_df = affected_df.unionByName(incoming_df, allowMissingColumns=True)
        num_partitions = _estimate_merge_partitions(
            raw_df.sparkSession, affected_df.count() + sum(row_counts_by_day.values())
        )
        return _merge_duplicates(
            repartition_by_date(combined_df, num_partitions), batch_id
        )

    if days:
        tables.tickets.update(merge_batch, _get_month_partitions(days), None, False)
    return days


def update_monthly_rollup(tables: StreamingTables, days: list[date]) -> None:
    """Recompute partial aggregates for the changed days, then rebuild their months from the stored daily partials."""
    partials_df = compute_monthly_partials(
        enrich_tickets(_read_tickets_for_days(tables, days)), "infraction_date"
    )
    is_unchanged = ~_is_in_days(col("infraction_date"), days)
    months = _get_month_partitions(days)
    tables.cells.update(
        lambda existing_df: existing_df.filter(is_unchanged).unionByName(partials_df),
        months,
    )
    rollup_df = finalize_monthly_rollup(
        merge_monthly_partials(tables.cells.read_partitions(months))
    )
    replace_months(
        tables.monthly, rollup_df, [year * 12 + month - 1 for year, month in months]
    )


def update_address_bursts(tables: StreamingTables, days: list[date]) -> None:
    """Recompute bursts that start on a changed day or the day before, since windows can span midnight."""
    start_days = _include_adjacent_days(days, -1)
    start_day = utc_date("window_start")
    bursts_df = detect_address_bursts(
        _read_tickets_for_days(tables, _include_adjacent_days(start_days, 1))
    ).filter(_is_in_days(start_day, start_days))
    bursts_df = bursts_df.withColumns(
        {"year": F.year(start_day), "month": F.month(start_day)}
    )
    is_unchanged = ~_is_in_days(start_day, start_days)
    tables.bursts.update(
        lambda existing_df: existing_df.filter(is_unchanged).unionByName(bursts_df),
        _get_month_partitions(start_days),
    )


def detect_address_bursts(
    tickets_df: DataFrame, min_tickets: int = MIN_BURST_TICKETS
) -> DataFrame:
    """Return each address and one-hour sliding window with at least ``min_tickets`` tickets.

    Each ticket is shuffled once per distinct window start date and exploded into windows only after the shuffle.
    """
    latest_start = col("minute") - pmod("minute", lit(SLIDE_MINUTES))
    window_starts = [
        latest_start - offset for offset in range(0, BURST_MINUTES, SLIDE_MINUTES)
    ]
    start_days = array_distinct(
        array(
            *[floor(window_start / MINUTES_PER_DAY) for window_start in window_starts]
        )
    )
    window_counts_df = (
        filter_tickets_with_address(tickets_df)
        .select(
            "street_address",
            epoch_minute(col("infraction_date"), col("time_of_infraction")).alias(
                "minute"
            ),
        )
        .withColumn("day", explode(start_days))
        .filter(isnotnull("day"))
        .repartition("street_address", "day")
        .withColumn("start", explode(array(*window_starts)))
        .filter(floor(col("start") / MINUTES_PER_DAY) == col("day"))
        .groupBy("street_address", "day", "start")
        .count()
    )
    return window_counts_df.filter(col("count") >= min_tickets).select(
        "street_address",
        minute_to_timestamp(col("start")).alias("window_start"),
        minute_to_timestamp(col("start") + BURST_MINUTES).alias("window_end"),
        col("count").alias("tickets"),
    )


def _estimate_merge_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count needed to avoid spilling, or None if it does not exceed the default parallelism.

    Spark coalesces small range partitions automatically but does not split large ones.
    """
    num_partitions = ceil(row_count / ROWS_PER_MERGE_TASK)
    return (
        num_partitions
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def _merge_duplicates(combined_df: DataFrame, batch_id: int) -> DataFrame:
    dedupe_sort_key = struct(
        *[key for name in DEDUPE_ORDER for key in (isnull(name), col(name))]
    )
    incoming_count = count_if(isnull("copies"))
    last_batch_id = F.max("last_batch_id")
    new_copy_count = when(last_batch_id == batch_id, 0).otherwise(incoming_count)
    with_calendar_df = combined_df.withColumns(
        calendar_attributes(col("infraction_date"))
    )
    # Group by the partition columns first so the partitioned write can reuse the deduplication sort.
    deduplicated_df = with_calendar_df.groupBy(*DAY_COLUMNS, *NATURAL_KEY).agg(
        F.min(dedupe_sort_key).alias("survivor"),
        (zeroifnull(F.sum("copies")) + new_copy_count).alias("copies"),
        F.min(coalesce("first_loaded_at", "loaded_at")).alias("first_loaded_at"),
        F.max(coalesce("last_loaded_at", "loaded_at")).alias("last_loaded_at"),
        when(incoming_count > 0, batch_id)
        .otherwise(last_batch_id)
        .alias("last_batch_id"),
    )
    attribute_columns = [f"survivor.{name}" for name in DEDUPE_ORDER]
    return deduplicated_df.select("*", *attribute_columns, ticket_id())


def _read_tickets_for_days(
    tables: StreamingTables, days: Collection[date]
) -> DataFrame:
    return tables.tickets.read_partitions(_get_month_partitions(days)).filter(
        _is_in_days(make_date(*DAY_COLUMNS), days)
    )


def _get_month_partitions(days: Collection[date]) -> set[tuple[int, int]]:
    return {(day.year, day.month) for day in days}


def _include_adjacent_days(days: Collection[date], offset_days: int) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in (0, offset_days)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _is_in_days(date_col: Column, days: Collection[date]) -> Column:
    return unix_date(date_col).isin([(day - date(1970, 1, 1)).days for day in days])
