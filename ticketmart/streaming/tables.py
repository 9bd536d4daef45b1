"""Sink tables for the streaming queries. Only the raw table is shared with the batch jobs."""

from ticketmart.schemas import STAGED_SCHEMA
from ticketmart.storage.warehouse import CODES_SCHEMA, MONTHLY_SCHEMA, Warehouse

MONTH_COLUMNS = ("infraction_year", "infraction_month")
DAY_COLUMNS = (*MONTH_COLUMNS, "infraction_day")

TICKETS_SCHEMA = (
    f"ticket_id string, {STAGED_SCHEMA}, copies bigint, first_loaded_at timestamp, "
    "last_loaded_at timestamp, last_batch_id bigint, infraction_year int, infraction_month int, "
    "infraction_day int"
)
CELLS_SCHEMA = (
    "infraction_date date, is_code_cell boolean, infraction_code int, location1 string, "
    "ticket_count bigint, fined_count bigint, total_fines_cad decimal(20,2), weekend_ticket_count bigint, "
    "morning_ticket_count bigint, afternoon_ticket_count bigint, evening_ticket_count bigint, "
    "night_ticket_count bigint, year int, month int"
)
BURSTS_SCHEMA = "street_address string, window_start timestamp, window_end timestamp, tickets bigint, year int, month int"
LOAD_METRICS_SCHEMA = (
    "load_date date, row_count bigint, null_tags bigint, null_codes bigint, null_fines bigint, "
    "bad_times bigint, late_rows bigint, max_delay_days int"
)
FILE_STATUS_SCHEMA = (
    "file_id bigint, url string, status string, reason string, batch_id bigint"
)
QUARANTINE_SCHEMA = "file_id bigint, url string, file_format string, content binary, reason string, batch_id bigint"


class StreamingTables:
    """The streaming sink tables of a warehouse."""

    def __init__(
        self, warehouse: Warehouse, ticket_partitions: tuple[str, ...] = DAY_COLUMNS
    ):
        """Use ``MONTH_COLUMNS`` if daily partitions would produce small files. This cannot be changed later."""
        table = warehouse.table
        self.tickets = table("live_tickets", TICKETS_SCHEMA, ticket_partitions)
        self.cells = table("live_daily_cells", CELLS_SCHEMA, ("year", "month"))
        self.monthly = table(
            "live_tickets_monthly", MONTHLY_SCHEMA, ("year",), ("month",)
        )
        self.bursts = table(
            "live_address_bursts", BURSTS_SCHEMA, ("year", "month"), ("window_start",)
        )
        self.codes = table(
            "live_infraction_codes", f"{CODES_SCHEMA}, occurrence_count bigint"
        )
        self.loads = table("live_load_figures", LOAD_METRICS_SCHEMA)
        self.raw = warehouse.raw.with_columns("file_id bigint")
        self.files = table("live_files", FILE_STATUS_SCHEMA, ("batch_id",))
        self.quarantine = table(
            "live_quarantined_files", QUARANTINE_SCHEMA, ("batch_id",)
        )
