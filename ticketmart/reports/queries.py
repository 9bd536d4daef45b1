"""Report and dashboard queries computed directly from the raw tickets."""

from pyspark.sql import DataFrame, SparkSession

from ticketmart.marts.dimensions import dim_infraction_codes, dim_locations
from ticketmart.marts.queries import read_tickets, stage_tickets
from ticketmart.marts.rollups import monthly_totals, rpt_top_streets
from ticketmart.reports import dashboard, summaries
from ticketmart.sources.inputs import read_input


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total tickets and revenue, the average fine and the number of violation types."""
    return summaries.kpi_summary_from_fact(read_tickets(spark, data_dir))


def annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and revenue per year."""
    return summaries.annual_trend(_read_monthly_totals(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts, revenue and time-of-day counts per month."""
    return summaries.monthly_trend(_read_monthly_totals(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and total ticket counts per calendar month."""
    return summaries.monthly_seasonality(_read_monthly_totals(spark, data_dir))


def time_of_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts for the morning, afternoon, evening and night."""
    return summaries.time_of_day_split(_read_monthly_totals(spark, data_dir))


def violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 infraction codes with their standard description, fine and active dates."""
    return summaries.violations(_read_infraction_codes(spark, data_dir))


def fine_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts per fine amount."""
    return summaries.fine_distribution(read_tickets(spark, data_dir))


def hour_day_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts per weekday and hour."""
    return summaries.hour_day_heatmap(read_tickets(spark, data_dir))


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket count and average fine per weekday."""
    return summaries.day_of_week(read_tickets(spark, data_dir))


def top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 addresses by ticket count, in descending order."""
    return summaries.top_streets(
        rpt_top_streets(dim_locations(stage_tickets(spark, data_dir)))
    )


def year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per year and across all years."""
    return dashboard.year_kpis(_read_monthly_totals(spark, data_dir))


def year_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chart series per year and across all years."""
    return dashboard.year_monthly_series(_read_monthly_totals(spark, data_dir))


def time_of_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-of-day totals and percentages per year and across all years."""
    return dashboard.time_of_day_share(_read_monthly_totals(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years that have tickets, flagging incomplete years."""
    return dashboard.year_coverage(_read_monthly_totals(spark, data_dir))


def dense_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full weekday-by-hour grid with colour intensities."""
    return dashboard.dense_heatmap(hour_day_heatmap(spark, data_dir))


def flag_modal_fine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine distribution with the most common amount flagged."""
    return dashboard.flag_modal_fine(fine_distribution(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday chart data with short labels and a weekend flag."""
    return dashboard.weekday_profile(day_of_week(spark, data_dir))


def top_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 infraction codes with the years they were first and last seen."""
    return dashboard.top_violations(_read_infraction_codes(spark, data_dir))


def search_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations matching each saved dashboard search, in its requested sort order."""
    searches = read_input(spark, data_dir, "dashboard_searches")
    return dashboard.search_violations(
        searches,
        _read_infraction_codes(spark, data_dir),
        _read_monthly_totals(spark, data_dir),
    )


def _read_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(read_tickets(spark, data_dir))


def _read_infraction_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_infraction_codes(stage_tickets(spark, data_dir))
