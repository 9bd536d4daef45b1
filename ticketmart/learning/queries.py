"""Entry points that run the models on raw tickets. Model summaries are written to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmart.learning import change_points, forecast, hotspots, imputation, profiles
from ticketmart.learning.results import ModelResult
from ticketmart.marts import staging
from ticketmart.marts.dimensions import dim_infraction_codes
from ticketmart.marts.fact import repartition_by_address_and_code, fact_tickets
from ticketmart.marts.queries import read_tickets, stage_tickets
from ticketmart.sources.inputs import read_input, read_raw
from ticketmart.storage.warehouse import Warehouse


def impute_missing_codes(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict infraction codes for tickets that lack one, and for recent tickets as a test set."""
    tickets = read_tickets(spark, data_dir, ["infraction_description"])
    return _report_model_result(
        "Code imputation", imputation.impute_missing_codes(tickets, train_before)
    )


def forecast_monthly_tickets(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Forecast monthly ticket counts per code for ``year`` from earlier years, alongside the actual counts."""
    return _report_model_result(
        "Forecast",
        forecast.forecast_monthly_tickets(read_tickets(spark, data_dir), year),
    )


def cluster_address_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently ticketed addresses by time-of-day and weekend patterns."""
    return _report_model_result(
        "Address cluster",
        profiles.cluster_address_profiles(read_tickets(spark, data_dir)),
    )


def predict_address_hotspots(
    spark: SparkSession, data_dir: str, quarter_start: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each known address's probability of a ticket in a quarter, alongside the actual outcome."""
    result = hotspots.predict_address_hotspots(
        read_tickets(spark, data_dir), quarter_start
    )
    return _report_model_result("Hot-spot prediction", result)


def enforcement_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained shifts in ticket volume per violation, per street and citywide."""
    return _detect_change_points(stage_tickets(spark, data_dir))


def campaign_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect campaign starts and ends as sustained shifts in combined routine and campaign ticket volume."""
    campaigns = read_input(spark, data_dir, "campaign_tickets")
    return _detect_change_points(
        staging.stage_tickets(read_raw(spark, data_dir).union(campaigns))
    )


def _detect_change_points(staged: DataFrame) -> DataFrame:
    tickets = fact_tickets(repartition_by_address_and_code(staged), ())
    return change_points.enforcement_change_points(
        tickets, dim_infraction_codes(staged)
    )


def _report_model_result(title: str, result: ModelResult) -> DataFrame:
    metrics = [row.asDict() for row in result.summary.collect()]
    Warehouse.scratch(result.rows.sparkSession).record_summary(title, *metrics)
    return result.rows
