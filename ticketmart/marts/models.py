"""Access the seven models by name, either derived from raw rows or read from published warehouse tables."""

from pyspark.sql import DataFrame

from ticketmart.marts.dimensions import dim_infraction_codes, dim_locations
from ticketmart.marts.fact import fact_tickets
from ticketmart.marts.rollups import rpt_tickets_monthly, rpt_top_streets
from ticketmart.marts.staging import enrich_tickets, stage_tickets
from ticketmart.storage.tables import Table
from ticketmart.storage.warehouse import Warehouse

Models = dict[str, DataFrame]

# Materialization type of each model, in dependency order.
MATERIALIZATIONS = {
    "stage_tickets": "view",
    "enrich_tickets": "view",
    "fact_tickets": "incremental",
    "dim_infraction_codes": "table",
    "dim_locations": "table",
    "rpt_tickets_monthly": "table",
    "rpt_top_streets": "table",
}


def derive_models(raw: DataFrame) -> Models:
    """Return the models as lazy DataFrames over the raw rows. Nothing is computed or written."""
    views = _build_views(raw)
    staged = views["stage_tickets"]
    fact = fact_tickets(staged)
    locations = dim_locations(staged)
    return {
        **views,
        "fact_tickets": fact,
        "dim_infraction_codes": dim_infraction_codes(staged),
        "dim_locations": locations,
        "rpt_tickets_monthly": rpt_tickets_monthly(fact),
        "rpt_top_streets": rpt_top_streets(locations),
    }


def read_published_models(warehouse: Warehouse, raw: DataFrame | None = None) -> Models:
    """Return the currently published tables, plus views over ``raw`` (by default the warehouse's raw table)."""
    views = _build_views(warehouse.raw.table.read_published() if raw is None else raw)
    return views | {
        name: table.read_published()
        for name, table in get_model_tables(warehouse).items()
    }


def get_model_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the tables of the five materialized models, keyed by model name."""
    return {
        "fact_tickets": warehouse.fact,
        "dim_infraction_codes": warehouse.codes,
        "dim_locations": warehouse.locations,
        "rpt_tickets_monthly": warehouse.monthly,
        "rpt_top_streets": warehouse.top_streets,
    }


def _build_views(raw: DataFrame) -> Models:
    staged = stage_tickets(raw)
    return {"stage_tickets": staged, "enrich_tickets": enrich_tickets(staged)}
