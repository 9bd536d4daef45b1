"""Entry points for checks and audits on the raw tickets and pending batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from ticketmart.marts.models import derive_models
from ticketmart.marts.queries import read_tickets, stage_tickets
from ticketmart.quality import checks, load_audits, profiles, ticket_audits
from ticketmart.schemas import NATURAL_KEY
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.sources.inputs import read_input, read_raw
from ticketmart.storage.warehouse import Warehouse

# A ticket with a null in any of these columns is excluded from at least one report.
REPORTED_COLUMNS = (
    "infraction_code",
    "set_fine_amount",
    "location1",
    "location2",
    "infraction_hour",
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared checks on the seven models and return the results, storing the overall status too."""
    return checks.record_checks(
        derive_models(read_raw(spark, data_dir)), Warehouse.scratch(spark)
    ).results


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with a null in a column that the reports depend on."""
    failures_df = checks.check_not_null(
        read_tickets(spark, data_dir, ["location1"]), REPORTED_COLUMNS
    )
    return failures_df.select("column_name", "ticket_id", *NATURAL_KEY)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket IDs and (tag, date) pairs shared by more than one ticket."""
    keys = {
        "ticket_id": col("ticket_id"),
        "tag_date": concat_ws("|", "tag_number_masked", "infraction_date"),
    }
    return checks.check_unique(read_tickets(spark, data_dir), keys)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and freshness of each year partition in the raw table."""
    return load_audits.partition_inventory(read_raw(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each pending batch that would be loaded, dropped or written to another year."""
    return load_audits.load_audit(read_input(spark, data_dir, "ticket_batches"))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates, codes, fines and times in the pending batches that would fail type coercion."""
    return load_audits.coercion_losses(read_input(spark, data_dir, "ticket_batches"))


def duplicate_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with duplicate rows and the columns in which those rows differ."""
    return ticket_audits.find_duplicate_tickets(stage_tickets(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with ticket counts for each month."""
    return ticket_audits.layer_reconciliation(read_raw(spark, data_dir))


def republished_year_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets that loading the pending batches would add, remove or change."""
    batches_df = prepare_raw(read_input(spark, data_dir, "ticket_batches"))
    return ticket_audits.republished_year_diff(read_raw(spark, data_dir), batches_df)


def incremental_missed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving tickets that only a full refresh would add to the fact table."""
    return ticket_audits.incremental_missed_tickets(read_raw(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving tickets that incremental runs would capture for each lookback period."""
    return ticket_audits.lookback_coverage(incremental_missed_tickets(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by year, including year-over-year drift."""
    return profiles.raw_column_profile(read_raw(spark, data_dir))


def monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's totals after every load, as restated by late-arriving rows and corrections."""
    return profiles.monthly_revisions(read_raw(spark, data_dir))
