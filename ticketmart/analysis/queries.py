"""Entry points for analyses computed directly from the raw tickets."""

from pyspark.sql import DataFrame, SparkSession

from ticketmart.analysis import codes, patrols, places, sketches, streets, trends
from ticketmart.marts.dimensions import dim_infraction_codes
from ticketmart.marts.queries import read_tickets, stage_tickets
from ticketmart.storage.warehouse import Warehouse


def revenue_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue by violation type."""
    code_dimension = dim_infraction_codes(stage_tickets(spark, data_dir))
    return trends.compute_revenue_by_violation(
        read_tickets(spark, data_dir), code_dimension
    )


def year_over_year_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each code's monthly ticket count with the same month of the previous year."""
    return trends.compute_year_over_year_by_code(read_tickets(spark, data_dir))


def fine_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's fine schedule over time."""
    return trends.build_fine_history(read_tickets(spark, data_dir))


def code_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retired codes and their successors."""
    staged = stage_tickets(spark, data_dir)
    return codes.find_code_successions(staged, dim_infraction_codes(staged))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ticket counts, flagging those that are anomalous for the day of the week."""
    return trends.detect_daily_volume_anomalies(read_tickets(spark, data_dir))


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seasonal factors for each code."""
    return trends.fit_seasonal_factors(read_tickets(spark, data_dir))


def top_streets_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 100 addresses by ticket count."""
    return streets.rank_top_streets_by_year(read_tickets(spark, data_dir))


def street_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and total fines per street."""
    return streets.compute_street_totals(read_tickets(spark, data_dir))


def address_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between ticketed days for each address."""
    return streets.compute_address_revisit_gaps(stage_tickets(spark, data_dir))


def code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code pairs that co-occur at the same address on the same day."""
    return streets.compute_code_cooccurrence(stage_tickets(spark, data_dir))


def address_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses with near-identical spellings."""
    return streets.cluster_address_spellings(read_tickets(spark, data_dir))


def resolve_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each location string to its canonical place and that place's rank."""
    return places.resolve_addresses(read_tickets(spark, data_dir))


def patrol_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each officer's tickets into patrol runs separated by inactivity gaps."""
    return patrols.build_patrol_runs(
        read_tickets(spark, data_dir, ["officer_tag_number"])
    )


def patrol_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets that are patrolled together into zones."""
    return patrols.build_patrol_zones(
        read_tickets(spark, data_dir, ["officer_tag_number"])
    )


def approx_monthly_top_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's most frequent code in bounded memory."""
    return sketches.estimate_monthly_top_code(read_tickets(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct address and officer counts."""
    table = Warehouse.scratch(spark).table(
        "activity_sketches", sketches.ACTIVITY_SKETCH_SCHEMA
    )
    table.overwrite(
        sketches.build_monthly_activity_sketches(stage_tickets(spark, data_dir))
    )
    return sketches.estimate_distinct_activity(table.read())


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's heavy-hitter addresses without counting every address."""
    return sketches.find_heavy_hitter_addresses(stage_tickets(spark, data_dir))


def approx_fine_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fine and time-of-day quantiles for each code."""
    return sketches.estimate_fine_time_quantiles(read_tickets(spark, data_dir))
