"""Incremental updates to the fact table and the monthly rollup."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from ticketmart.functions.calendar import month_number, month_number_of
from ticketmart.marts.fact import repartition_by_date, fact_tickets, ticket_id
from ticketmart.marts.rollups import rpt_tickets_monthly
from ticketmart.marts.staging import enrich_tickets, stage_tickets
from ticketmart.operators.merge import delete_insert
from ticketmart.schemas import STAGED_COLUMNS
from ticketmart.storage.raw_table import filter_from_date, filter_by_years
from ticketmart.storage.scratch import temporary_table
from ticketmart.storage.tables import Table


def refresh_fact(
    fact: Table, raw: DataFrame, full_refresh: bool = False, lookback_days: int = 0
) -> None:
    """Refresh the fact table from the raw rows.

    An incremental run reprocesses only rows dated on or after the high-water mark minus
    ``lookback_days``. It misses late-arriving rows with earlier dates and does not propagate deletes
    from the raw table; a full refresh fixes both. A missing, empty or partially written fact table
    is built in full.
    """
    high_water_mark = (
        None if full_refresh or not fact.exists() else get_high_water_mark(fact)
    )
    if high_water_mark is None:
        fact.overwrite(
            fact_tickets(repartition_by_date(stage_tickets(raw))), rebalance=False
        )
        return
    recent_rows = filter_from_date(raw, high_water_mark - timedelta(days=lookback_days))
    with temporary_table(
        fact_tickets(repartition_by_date(stage_tickets(recent_rows)))
    ) as batch:
        merge_into_fact(fact, batch)


def get_high_water_mark(fact: Table) -> date | None:
    """Return the latest date in the fact table without scanning earlier year partitions."""
    fact.recover()
    for year in reversed(fact.partition_values()):
        partition = fact.read().filter(col("infraction_year") == year)
        if max_date := partition.agg(F.max("infraction_date")).first()[0]:
            return max_date
    return None


def merge_into_fact(fact: Table, batch: DataFrame) -> list[int]:
    """Upsert the batch into the fact table by ``ticket_id`` and return the affected years.

    The date is part of the key, so only the batch's year partitions are rewritten. Their tickets are
    shuffled once, without the surrogate key and calendar columns. The batch is read three times.
    """
    years = batch.agg(collect_set(F.year("infraction_date"))).first()[0]
    if not years:
        return []

    def repartition_with_ids(df: DataFrame) -> DataFrame:
        return repartition_by_date(df).select(ticket_id(), "*")

    def upsert_batch(existing: DataFrame) -> DataFrame:
        target = existing.filter(col("infraction_year").isin(years)).select(
            *STAGED_COLUMNS
        )
        keys = ["ticket_id", "infraction_date", "tag_number_masked"]
        return enrich_tickets(
            delete_insert(
                target,
                batch.select(*STAGED_COLUMNS),
                keys,
                repartition_with_ids,
                "origin",
            )
        )

    fact.update(upsert_batch, rebalance=False)
    return sorted(years)


def with_merge_origin(fact: Table) -> Table:
    """Return the fact table with an ``origin`` column, where a merge marks tickets as kept, replaced or inserted.

    The column is null in year partitions that no such merge has rewritten.
    """
    return replace(fact, schema=f"{fact.schema}, origin string")


def get_affected_months(staged: DataFrame) -> list[int]:
    """Return the distinct months of the staged rows as :func:`month_number` values."""
    months = staged.select(month_number_of("infraction_date")).distinct()
    return sorted(month for (month,) in months.collect())


def refresh_months(rollup: Table, raw: DataFrame, months: list[int]) -> None:
    """Recompute the given months of the rollup table from all their raw rows, old and new."""
    affected_rows = filter_by_years(raw, months_to_years(months)).filter(
        month_number_of("date_of_infraction").isin(months)
    )
    replace_months(
        rollup,
        rpt_tickets_monthly(fact_tickets(stage_tickets(affected_rows), ["location1"])),
        months,
    )


def replace_months(rollup: Table, new_rows: DataFrame, months: list[int]) -> None:
    """Replace the given months of the rollup table with ``new_rows``."""
    if months:
        is_retained = col("year").isin(months_to_years(months)) & ~is_in_months(months)
        rollup.update(
            lambda existing: existing.filter(is_retained).unionByName(new_rows)
        )


def is_in_months(months: list[int]) -> Column:
    """Return a predicate that matches rollup rows in the given months."""
    return month_number(col("year"), col("month")).isin(months)


def months_to_years(months: list[int]) -> list[int]:
    """Return the sorted distinct years of the given month numbers."""
    return sorted({month // 12 for month in months})
