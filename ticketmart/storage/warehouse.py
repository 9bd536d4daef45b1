"""Paths, schemas, partitioning and sort order of the warehouse tables."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ticketmart.schemas import STAGED_SCHEMA
from ticketmart.session import create_local_dataframe
from ticketmart.storage.raw_table import RawTable
from ticketmart.storage.scratch import new_scratch_path
from ticketmart.storage.tables import Table

logger = logging.getLogger(__name__)

FACT_SCHEMA = (
    f"ticket_id string, {STAGED_SCHEMA}, infraction_year int, infraction_month int, "
    "infraction_day int, day_of_week_num int, day_of_week_name string, iso_week int, "
    "infraction_quarter int, infraction_hour int, time_of_day_bucket string, is_weekend boolean"
)
CODES_SCHEMA = (
    "infraction_code_id string, infraction_code int, infraction_description string, "
    "standard_fine_amount decimal(10,2), total_tickets bigint, first_seen_date date, "
    "last_seen_date date"
)
LOCATIONS_SCHEMA = (
    "location_key string, location1 string, location2 string, location_display string, "
    "ticket_count bigint"
)
MONTHLY_SCHEMA = (
    "year int, month int, year_month string, ticket_count bigint, total_fines_cad decimal(20,2), "
    "avg_fine_cad double, unique_infraction_codes bigint, unique_streets bigint, "
    "weekend_ticket_count bigint, morning_ticket_count bigint, afternoon_ticket_count bigint, "
    "evening_ticket_count bigint, night_ticket_count bigint, top_infraction_code int"
)
TOP_STREETS_SCHEMA = "street_address string, ticket_count bigint"
CUBE_SCHEMA = (
    "rolled_up int, year_month string, infraction_code int, location2 string, tickets bigint, "
    "total_fines_cad decimal(20,2)"
)
LOAD_LOG_SCHEMA = (
    "run_id string, year int, attempt int, status string, reason string, rows_read bigint, "
    "rows_dropped bigint, rows_loaded bigint, loaded_at timestamp, staged_in string, request string"
)
CHECK_RESULTS_SCHEMA = (
    "model string, column_name string, check_name string, failures bigint, passed boolean, "
    "checked_at timestamp"
)
SUMMARIES_SCHEMA = "job string, figures map<string,string>, reported_at timestamp"


class Warehouse:
    """The tables under one root folder. Creating an instance does not write anything."""

    def __init__(
        self, spark: SparkSession, root: str, schema_prefix: str | None = None
    ):
        """If ``schema_prefix`` is set, builds register the models in the schemas ``<prefix>_<layer>``."""
        if schema_prefix and not schema_prefix.isidentifier():
            raise ValueError(f"Not a plain name: {schema_prefix!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema_prefix = schema_prefix
        raw_name = schema_prefix and f"{schema_prefix}_raw.parking_tickets_raw"
        self.raw = RawTable(spark, f"{self.root}/parking_tickets_raw", name=raw_name)
        self.fact = self.table(
            "fact_tickets",
            FACT_SCHEMA,
            ("infraction_year",),
            ("infraction_date", "ticket_id"),
        )
        self.codes = self.table(
            "dim_infraction_codes", CODES_SCHEMA, (), ("infraction_code",)
        )
        self.locations = self.table(
            "dim_locations", LOCATIONS_SCHEMA, (), ("location_key",)
        )
        self.monthly = self.table(
            "rpt_tickets_monthly", MONTHLY_SCHEMA, ("year",), ("month",)
        )
        self.top_streets = self.table("rpt_top_streets", TOP_STREETS_SCHEMA)
        self.cube = self.table("ticket_cube", CUBE_SCHEMA, (), ("rolled_up",))
        self.load_log = self.table("load_log", LOAD_LOG_SCHEMA)
        self.check_results = self.table("check_results", CHECK_RESULTS_SCHEMA)
        self.summaries = self.table("job_summaries", SUMMARIES_SCHEMA)

    @classmethod
    def scratch(
        cls, spark: SparkSession, schema_prefix: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), schema_prefix)

    def record_summary(self, job: str, *summary: Mapping[str, object]) -> None:
        """Append a job's summary metrics to ``job_summaries`` and log them."""
        formatted_metrics = [
            {name: str(value) for name, value in metrics.items()} for metrics in summary
        ]
        rows = [
            {"job": job, "figures": metrics, "reported_at": datetime.now(UTC)}
            for metrics in formatted_metrics
        ]
        self.summaries.append(
            create_local_dataframe(self.spark, rows, SUMMARIES_SCHEMA).coalesce(1)
        )
        logger.info(
            "Summary of %s, also in %s: %s", job, self.summaries.path, formatted_metrics
        )

    def table(
        self,
        name: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        sort_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the table with the given name under the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by, sort_by)
