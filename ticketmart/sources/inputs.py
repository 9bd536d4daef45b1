"""Input table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ticketmart.schemas import RAW_SCHEMA, TICKET_COLUMNS

INPUT_SCHEMAS = {
    "parking_tickets_raw": RAW_SCHEMA,
    "campaign_tickets": RAW_SCHEMA,
    "ticket_batches": ", ".join(
        ["source_year int", *[f"{name} string" for name in TICKET_COLUMNS]]
    ),
    "source_files": (
        "file_id bigint, url string, file_format string, fetched_at timestamp, content binary"
    ),
    "catalog_responses": "response_id bigint, fetched_at timestamp, body string",
    "load_requests": "request_id bigint, requested_on date, year_list string, full_refresh boolean",
    "dashboard_searches": (
        "search_id bigint, search_text string, sort_by string, sort_direction string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed raw tickets table."""
    return read_input(spark, data_dir, "parking_tickets_raw")
