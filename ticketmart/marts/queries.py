"""Predefined queries for each model. Queries that write a table use a new scratch warehouse."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ticketmart.marts import dimensions, fact, maintenance, rollups, staging
from ticketmart.schemas import STAGED_COLUMNS
from ticketmart.session import run_concurrently
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.sources.inputs import read_input, read_raw
from ticketmart.storage.scratch import materialize
from ticketmart.storage.warehouse import Warehouse

# In queries that simulate two runs, the first run only processes rows loaded before this timestamp.
PREVIOUS_RUN = datetime(2024, 1, 15, tzinfo=UTC)


def filter_loaded_before(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the raw rows loaded before ``cutoff``."""
    return raw.filter(col("loaded_at") < lit(cutoff))


def read_tickets(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = ()
) -> DataFrame:
    """Derive the ticket fact on the fly, limiting its attributes to the fine and any given ``attributes``."""
    return fact.fact_tickets(stage_tickets(spark, data_dir), attributes)


def stage_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a tag, with text and times standardized."""
    return staging.stage_tickets(read_raw(spark, data_dir))


def enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with calendar and time-of-day columns added."""
    return staging.enrich_tickets(stage_tickets(spark, data_dir))


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the deduplicated ticket fact table."""
    table = Warehouse.scratch(spark).fact
    maintenance.refresh_fact(table, read_raw(spark, data_dir), full_refresh=True)
    return table.read()


def fact_tickets_incremental(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Write the fact table as of ``previous_run``, then refresh it incrementally from its high-water mark."""
    raw = read_raw(spark, data_dir)
    table = Warehouse.scratch(spark).fact
    maintenance.refresh_fact(table, filter_loaded_before(raw, previous_run))
    maintenance.refresh_fact(table, raw)
    return table.read()


def fact_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and upsert the pending batches into it, regardless of their dates.

    ``origin`` marks each ticket as ``kept``, ``replaced`` or ``inserted``.
    """
    table = Warehouse.scratch(spark).fact
    corrections = staging.stage_tickets(
        prepare_raw(read_input(spark, data_dir, "ticket_batches"))
    )
    _, batch = run_concurrently(
        spark,
        lambda: maintenance.refresh_fact(table, read_raw(spark, data_dir)),
        lambda: materialize(
            fact.fact_tickets(fact.repartition_by_date(corrections)).select(
                *STAGED_COLUMNS
            )
        ),
    )
    merge_target = maintenance.with_merge_origin(table)
    maintenance.merge_into_fact(merge_target, batch)
    return (
        merge_target.read()
        .select("ticket_id", *STAGED_COLUMNS, "origin")
        .fillna({"origin": "kept"})
    )


def dim_infraction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the infraction dimension."""
    table = Warehouse.scratch(spark).codes
    table.overwrite(dimensions.dim_infraction_codes(stage_tickets(spark, data_dir)))
    return table.read()


def code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every description and fine used with each code, ranked by frequency."""
    return dimensions.rank_code_variants(stage_tickets(spark, data_dir))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the location dimension."""
    table = Warehouse.scratch(spark).locations
    table.overwrite(dimensions.dim_locations(stage_tickets(spark, data_dir)))
    return table.read()


def ticket_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every ticket to both dimensions and compute the difference from the standard fine."""
    codes, locations = run_concurrently(
        spark,
        lambda: dim_infraction_codes(spark, data_dir),
        lambda: dim_locations(spark, data_dir),
    )
    tickets = fact.fact_tickets(
        fact.repartition_by_date(stage_tickets(spark, data_dir)), ["location1"]
    )
    return dimensions.ticket_star_view(tickets, codes, locations)


def rpt_tickets_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the monthly rollup."""
    table = Warehouse.scratch(spark).monthly
    table.overwrite(
        rollups.rpt_tickets_monthly(read_tickets(spark, data_dir, ["location1"]))
    )
    return table.read().orderBy("year", "month")


def rollup_refresh_touched_months(
    spark: SparkSession, data_dir: str, previous_run: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Write the rollup as of ``previous_run``, then recompute the months affected by rows loaded since."""
    raw = read_raw(spark, data_dir)
    table = Warehouse.scratch(spark).monthly
    previous_fact = fact.fact_tickets(
        staging.stage_tickets(filter_loaded_before(raw, previous_run)), ["location1"]
    )
    table.overwrite(rollups.rpt_tickets_monthly(previous_fact))

    new_rows = raw.filter(col("loaded_at") >= lit(previous_run))
    months = maintenance.get_affected_months(staging.stage_tickets(new_rows))
    maintenance.refresh_months(table, raw, months)
    return table.read().withColumn("refreshed", maintenance.is_in_months(months))


def rpt_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the ranking of the most ticketed addresses."""
    table = Warehouse.scratch(spark).top_streets
    table.overwrite(
        rollups.rpt_top_streets(
            dimensions.dim_locations(stage_tickets(spark, data_dir))
        )
    )
    return table.read().orderBy(desc("ticket_count"), "street_address")


def month_code_address_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the cube of tickets and fines by month, code and address, with all subtotals."""
    table = Warehouse.scratch(spark).cube
    tickets = fact.fact_tickets(
        fact.repartition_by_address_and_code(stage_tickets(spark, data_dir)), ()
    )
    table.overwrite(rollups.month_code_address_cube(tickets))
    return table.read()
