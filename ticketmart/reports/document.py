"""Build the dashboard JSON document from the exported reports and read it back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    when,
)

from ticketmart.reports.export import read_report, write_text_file

DOCUMENT_NAME = "dashboard.json"

# Maps each section to its source report and a SQL expression for each output field.
SECTIONS = {
    "kpi": (
        "kpi_summary",
        {
            "total_tickets": "total_tickets",
            "total_revenue": "total_revenue_cad",
            "avg_fine": "avg_fine_cad",
            "violation_types": "unique_violation_types",
        },
    ),
    "annual": ("annual_trend", {"year": "year", "tickets": "tickets"}),
    "monthly_trend": (
        "monthly_trend",
        {
            "year": "year",
            "month": "month",
            "tickets": "ticket_count",
            "revenue": "total_fines_cad",
            "morning": "morning_ticket_count",
            "afternoon": "afternoon_ticket_count",
            "evening": "evening_ticket_count",
            "night": "night_ticket_count",
        },
    ),
    "violations": (
        "violations",
        {
            "desc": "coalesce(infraction_description, '')",
            "fine": "standard_fine_amount",
            "tickets": "total_tickets",
            "first": "left(string(first_seen_date), 4)",
            "last": "left(string(last_seen_date), 4)",
        },
    ),
    "fine_dist": (
        "fine_distribution",
        {"fine": "set_fine_amount", "tickets": "ticket_count"},
    ),
    "dow": (
        "day_of_week",
        {
            "day": "left(day_of_week_name, 3)",
            "tickets": "tickets",
            "avg_fine": "avg_fine",
        },
    ),
    "heatmap": (
        "hour_day_heatmap",
        {"day": "day_of_week_num", "hour": "infraction_hour", "tickets": "tickets"},
    ),
    "seasonality": (
        "monthly_seasonality",
        {"month": "month", "avg": "avg_monthly_tickets"},
    ),
    "time_of_day": ("time_of_day_split", {"bucket": "bucket", "tickets": "tickets"}),
}

# This section is serialized as a single JSON object; all others are arrays of objects.
_SINGLE_ROW_SECTION = "kpi"


def write_dashboard_document(spark: SparkSession, export_folder: str) -> str:
    """Write the dashboard document to the folder containing its source reports and return its path."""
    sections_df = reduce(
        DataFrame.unionByName,
        [_build_section_json(spark, export_folder, name) for name in SECTIONS],
    )
    body = array_join(sort_array(collect_list("member")), ",")
    path = f"{export_folder}/{DOCUMENT_NAME}"
    write_text_file(sections_df.agg(concat(lit("{"), body, lit("}"))), path)
    return path


def read_dashboard_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a dashboard document and flatten it to one row per section, item and field."""
    sections_df = spark.read.text(path, wholetext=True).select(
        explode(from_json("value", "map<string,variant>")).alias("section", "content")
    )
    items = coalesce(col("content").try_cast("array<variant>"), array("content"))
    fields = explode(col("item").cast("map<string,variant>")).alias("field", "value")
    is_string = schema_of_variant("value") == "STRING"
    return (
        sections_df.select("section", posexplode(items).alias("position", "item"))
        .select("section", (col("position") + 1).alias("item_no"), fields)
        .withColumn("number_value", when(~is_string, col("value").cast("double")))
        .withColumn("text_value", when(is_string, col("value").cast("string")))
        .drop("value")
    )


def _build_section_json(
    spark: SparkSession, export_folder: str, section: str
) -> DataFrame:
    """Return a single row with the section serialized as a JSON key-value pair."""
    report_name, fields = SECTIONS[section]
    report_df = read_report(spark, export_folder, report_name)
    item = struct(
        *[expr(expression).alias(field) for field, expression in fields.items()]
    )
    # Each report is a single unsplittable file, so the IDs follow row order. Include every column
    # so that column pruning does not skip validation of those the section omits.
    row = struct(monotonically_increasing_id(), item.alias("item"), *report_df.columns)
    items = sort_array(collect_list("row"))["item"]
    content = get(items, 0) if section == _SINGLE_ROW_SECTION else items
    json_text = coalesce(to_json(content, {"ignoreNullFields": "false"}), lit("null"))
    return report_df.select(row.alias("row")).agg(
        concat(lit(f'"{section}":'), json_text).alias("member")
    )
