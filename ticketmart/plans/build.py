"""Builds and publishes the seven models."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from ticketmart.marts.dimensions import dim_infraction_codes, dim_locations
from ticketmart.marts.maintenance import refresh_fact
from ticketmart.marts.models import MATERIALIZATIONS, Models, read_published_models
from ticketmart.marts.rollups import rpt_tickets_monthly, rpt_top_streets
from ticketmart.marts.staging import stage_tickets
from ticketmart.plans.publish import register_models
from ticketmart.session import run_concurrently
from ticketmart.storage.warehouse import Warehouse

# The column that holds the per-row ticket count in each aggregated model.
_TICKET_COUNT_COLUMNS = {
    "dim_infraction_codes": "total_tickets",
    "dim_locations": "ticket_count",
    "rpt_tickets_monthly": "ticket_count",
    "rpt_top_streets": "ticket_count",
}


def build_marts(
    warehouse: Warehouse,
    raw: DataFrame | None = None,
    full_refresh: bool = False,
    lookback_days: int = 0,
) -> Models:
    """Refresh the fact table, rebuild the other tables, and return all seven models, registered for SQL.

    ``raw`` defaults to the warehouse's raw table. The three independent branches of the model
    DAG run concurrently. Every step is idempotent, so an interrupted build can simply be
    rerun.
    """
    raw = warehouse.raw.table.read_published() if raw is None else raw
    staged = stage_tickets(raw)

    def build_fact_and_monthly() -> None:
        refresh_fact(warehouse.fact, raw, full_refresh, lookback_days)
        warehouse.monthly.overwrite(rpt_tickets_monthly(warehouse.fact.read()))

    def build_locations_and_top_streets() -> None:
        warehouse.locations.overwrite(dim_locations(staged))
        warehouse.top_streets.overwrite(rpt_top_streets(warehouse.locations.read()))

    def build_infraction_codes() -> None:
        warehouse.codes.overwrite(dim_infraction_codes(staged))

    run_concurrently(
        warehouse.spark,
        build_fact_and_monthly,
        build_locations_and_top_streets,
        build_infraction_codes,
    )
    models = read_published_models(warehouse, raw)
    for name, model in models.items():
        model.createOrReplaceTempView(name)
    if warehouse.schema_prefix:
        register_models(warehouse)
    return models


def model_inventory(models: Models) -> DataFrame:
    """Return each model's materialization, row count and total ticket count."""

    def summarize_model(name: str) -> DataFrame:
        return models[name].agg(
            lit(name).alias("model"),
            lit(MATERIALIZATIONS[name]).alias("materialization"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(_TICKET_COUNT_COLUMNS.get(name, lit(1)))).alias(
                "ticket_total"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_model, MATERIALIZATIONS))
