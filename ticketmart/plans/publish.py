"""Registers the seven models in the session catalog, so that they can be queried with SQL."""

from ticketmart.functions.calendar import DAYTIME_HOURS, NIGHT, UNKNOWN_TIME
from ticketmart.marts.models import (
    MATERIALIZATIONS,
    get_model_tables,
    read_published_models,
)
from ticketmart.storage.names import register_table, register_view
from ticketmart.storage.warehouse import Warehouse

LAYERS = dict.fromkeys(MATERIALIZATIONS, "marts") | {
    "stage_tickets": "staging",
    "enrich_tickets": "intermediate",
}

# Catalog views are stored as SQL text, so these queries mirror the DataFrame logic in ``marts.staging``.
_STAGED_VIEW_SQL = """
SELECT tag_number_masked,
       date_of_infraction AS infraction_date,
       infraction_code,
       trim(infraction_description) AS infraction_description,
       set_fine_amount,
       lpad(coalesce(time_of_infraction, '{unknown_time}'), 4, '0') AS time_of_infraction,
       nullif(upper(trim(location1)), '') AS location1,
       nullif(upper(trim(location2)), '') AS location2,
       nullif(officer_tag_number, '') AS officer_tag_number,
       nullif(upper(trim(province)), '') AS province
FROM {raw}
WHERE tag_number_masked IS NOT NULL AND date_of_infraction IS NOT NULL
"""
_ENRICHED_VIEW_SQL = """
SELECT *,
       year(infraction_date) AS infraction_year,
       month(infraction_date) AS infraction_month,
       day(infraction_date) AS infraction_day,
       dayofweek(infraction_date) - 1 AS day_of_week_num,
       date_format(date_add(DATE '2024-01-01', weekday(infraction_date)), 'EEEE') AS day_of_week_name,
       weekofyear(infraction_date) AS iso_week,
       quarter(infraction_date) AS infraction_quarter,
       if(time_of_infraction RLIKE '^[0-9]{{4}}$', int(left(time_of_infraction, 2)), NULL) AS infraction_hour,
       CASE WHEN infraction_hour IS NULL THEN NULL {daytimes} ELSE '{night}' END AS time_of_day_bucket,
       weekday(infraction_date) >= 5 AS is_weekend
FROM {staged}
"""


def get_qualified_model_names(warehouse: Warehouse) -> dict[str, str]:
    """Return each model's schema-qualified name, such as ``parking_marts.fact_tickets``."""
    if not warehouse.schema_prefix:
        raise ValueError("The warehouse has no schema prefix")
    return {
        model: f"{warehouse.schema_prefix}_{layer}.{model}"
        for model, layer in LAYERS.items()
    }


def register_models(warehouse: Warehouse) -> dict[str, str]:
    """Register a built warehouse's models and return their qualified names. No data is computed or written.

    Builds call this automatically. Call it in a later session to re-register the stored models. The two
    views query the raw table, so they reflect new loads immediately.
    """
    names = get_qualified_model_names(warehouse)
    read_published_models(warehouse)
    register_table(warehouse.raw.table, warehouse.raw.name)
    for model, table in get_model_tables(warehouse).items():
        register_table(table, names[model])

    when_clauses = " ".join(
        f"WHEN infraction_hour BETWEEN {start_hour} AND {end_hour} THEN '{bucket}'"
        for bucket, (start_hour, end_hour) in DAYTIME_HOURS.items()
    )
    views = {
        "stage_tickets": _STAGED_VIEW_SQL.format(
            raw=warehouse.raw.name, unknown_time=UNKNOWN_TIME
        ),
        "enrich_tickets": _ENRICHED_VIEW_SQL.format(
            staged=names["stage_tickets"], daytimes=when_clauses, night=NIGHT
        ),
    }
    for model, query in views.items():
        register_view(warehouse.spark, names[model], query)
    return names
