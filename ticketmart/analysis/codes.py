"""Identify infraction codes that represent the same violation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    last_day,
    lead,
    least,
    struct,
    trunc,
    when,
)

from ticketmart.functions.text import normalize_description
from ticketmart.schemas import MISSING_DESCRIPTION

OUTLIER_PERCENT = 0.5


def with_violation_names(codes: DataFrame) -> DataFrame:
    """Add ``violation`` to the infraction dimension: the normalized description, falling back to the code."""
    description = normalize_description("infraction_description")
    has_description = ~description.isin("", MISSING_DESCRIPTION.upper())
    fallback_name = format_string("CODE %d", "infraction_code")
    return codes.withColumn(
        "violation", when(has_description, description).otherwise(fallback_name)
    )


def find_code_successions(staged: DataFrame, codes: DataFrame) -> DataFrame:
    """Return retired codes and their successors, which a per-code time series must treat as one code.

    A successor is the next code to come into use for the same violation, no earlier than the month in
    which the old one goes out of use. Months that contain only the first or last ``OUTLIER_PERCENT``
    percent of a code's rows are excluded from its usage period.
    """
    violation_window = Window.partitionBy("violation").orderBy(
        "used_from", "infraction_code"
    )
    next_code = lead(
        struct("infraction_code", "used_from", "used_to", "standard_fine_amount")
    ).over(violation_window)
    is_successor = (col("next.used_from") >= trunc("used_to", "month")) & (
        (col("next.used_to") > last_day("used_to"))
        | (col("next.used_from") > col("used_to"))
    )
    return (
        with_violation_names(codes)
        .join(_get_usage_periods(staged), "infraction_code")
        .withColumn("next", next_code)
        .filter(is_successor)
        .selectExpr(
            "violation",
            "infraction_code AS retired_code",
            "used_to AS retired_on",
            "standard_fine_amount AS retired_fine",
            "next.infraction_code AS successor_code",
            "next.used_from AS succeeded_on",
            "next.standard_fine_amount AS successor_fine",
        )
    )


def _get_usage_periods(staged: DataFrame) -> DataFrame:
    monthly_usage = staged.groupBy(
        "infraction_code", trunc("infraction_date", "month").alias("month")
    ).agg(
        count("*").alias("rows"),
        F.min("infraction_date").alias("first"),
        F.max("infraction_date").alias("last"),
    )
    code_window = Window.partitionBy("infraction_code")
    total = F.sum("rows").over(code_window)
    running_total = F.sum("rows").over(code_window.orderBy("month"))
    in_use = (
        100 * least(running_total, total - running_total + col("rows"))
        > OUTLIER_PERCENT * total
    )
    active_months = monthly_usage.withColumn("in_use", in_use).filter("in_use")
    return active_months.groupBy("infraction_code").agg(
        F.min("first").alias("used_from"), F.max("last").alias("used_to")
    )
