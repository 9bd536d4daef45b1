"""Trends in ticket volume, revenue and fines over time."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    percentile,
    row_number,
    sequence,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from ticketmart.analysis.series import (
    CityVolume,
    divide_or_zero,
    fit_each_series,
    count_monthly_tickets,
)
from ticketmart.functions.measures import max_by_weight, money_sum
from ticketmart.storage.scratch import materialize

MOVING_AVERAGE_DAYS = 28
BASELINE_WEEKS = 8
ANOMALY_FACTOR = 2
SEASONAL_FIT_ITERATIONS = 30


def compute_revenue_by_violation(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Rank codes by revenue within each year, with individual and cumulative revenue shares."""
    yearly_revenue = fact.groupBy(
        col("infraction_year").alias("year"), "infraction_code"
    ).agg(
        count("*").alias("tickets"),
        money_sum(zeroifnull("set_fine_amount")).alias("revenue_cad"),
    )
    rank_window = Window.partitionBy("year").orderBy(
        desc("revenue_cad"), asc_nulls_last("infraction_code")
    )
    year_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_revenue = F.sum("revenue_cad").over(year_window).cast("double")
    return yearly_revenue.join(codes, "infraction_code", "left").select(
        "year",
        row_number().over(rank_window).alias("revenue_rank"),
        "infraction_code",
        "infraction_description",
        "tickets",
        "revenue_cad",
        try_divide("revenue_cad", total_revenue).alias("revenue_share"),
        try_divide(F.sum("revenue_cad").over(rank_window), total_revenue).alias(
            "cumulative_share"
        ),
    )


def compute_year_over_year_by_code(fact: DataFrame) -> DataFrame:
    """Compare each code's monthly ticket count with the same month of the prior year.

    A month with no tickets for any code is treated as missing data: it has no rows, and the same
    month a year later has a null ``prior_tickets`` rather than 0.
    """
    monthly_counts = fact.groupBy(
        "infraction_code", "infraction_year", "infraction_month"
    ).count()
    # Emit each count twice: for its own year, and as the prior-year value for the next.
    stacked_counts = monthly_counts.selectExpr(
        "infraction_code",
        "infraction_month AS month",
        "stack(2, infraction_year, count, 0L, infraction_year + 1, 0L, count) AS (year, now, before)",
    )
    yoy_counts = stacked_counts.groupBy("infraction_code", "year", "month").agg(
        F.sum("now").alias("tickets"), F.sum("before").alias("before")
    )
    month_window = Window.partitionBy("year", "month")
    ytd_window = Window.partitionBy("infraction_code", "year").orderBy("month")
    prior_tickets = col("prior_tickets")
    return (
        yoy_counts.withColumns(
            {
                "covered": F.max("tickets").over(month_window) > 0,
                "prior_tickets": when(
                    F.max("before").over(month_window) > 0, col("before")
                ),
            }
        )
        .filter("covered AND infraction_code IS NOT NULL")
        .withColumns(
            {
                "growth": try_divide(col("tickets") - prior_tickets, prior_tickets),
                "year_to_date": F.sum("tickets").over(ytd_window),
            }
        )
        .drop("before", "covered")
    )


def build_fine_history(fact: DataFrame) -> DataFrame:
    """Build validity periods for each code's usual fine, with counts of off-schedule tickets.

    The usual fine is the monthly mode, and a new period starts whenever it changes.
    """
    fine_counts = (
        fact.filter(isnotnull("infraction_code") & (col("set_fine_amount") > 0))
        .groupBy(
            "infraction_code",
            trunc("infraction_date", "month").alias("month"),
            "set_fine_amount",
        )
        .count()
    )
    monthly_fines = fine_counts.groupBy("infraction_code", "month").agg(
        max_by_weight(col("set_fine_amount"), col("count")).alias("usual_fine"),
        F.sum("count").alias("tickets"),
        (F.sum("count") - F.max("count")).alias("off_schedule"),
    )
    code_window = Window.partitionBy("infraction_code")
    history_window = code_window.orderBy("month")
    fine_changed = ~col("usual_fine").eqNullSafe(lag("usual_fine").over(history_window))
    periods = (
        monthly_fines.withColumn(
            "valid_from", F.max(when(fine_changed, col("month"))).over(history_window)
        )
        .groupBy("infraction_code", "valid_from", "usual_fine")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.sum("off_schedule").alias("off_schedule_tickets"),
        )
    )
    return periods.select(
        "infraction_code",
        "valid_from",
        lead("valid_from").over(code_window.orderBy("valid_from")).alias("valid_to"),
        "usual_fine",
        "tickets",
        "off_schedule_tickets",
    )


def detect_daily_volume_anomalies(fact: DataFrame) -> DataFrame:
    """Flag daily ticket counts that deviate from the trailing median for the same weekday."""
    # This reduces the data to one row per calendar day, regardless of ticket volume.
    daily_counts = fact.groupBy(col("infraction_date").alias("day")).count()
    day = col("day")
    gap_end = coalesce(date_sub(lead(day).over(Window.orderBy(day)), 1), day)
    gap_filled_counts = (
        daily_counts.withColumn("until", gap_end)
        .withColumn("infraction_date", explode(sequence(day, "until")))
        .withColumn(
            "tickets", when(col("infraction_date") == day, col("count")).otherwise(0)
        )
    )

    moving_average_window = Window.orderBy("infraction_date").rowsBetween(
        1 - MOVING_AVERAGE_DAYS, 0
    )
    weekday_window = (
        Window.partitionBy(weekday("infraction_date"))
        .orderBy("infraction_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    mean = when(
        count("*").over(moving_average_window) == MOVING_AVERAGE_DAYS,
        avg("tickets").over(moving_average_window),
    )
    median = when(
        count("*").over(weekday_window) == BASELINE_WEEKS,
        percentile("tickets", 0.5).over(weekday_window),
    )
    tickets = col("tickets")
    baseline = col("baseline")
    status = (
        when(baseline.isNull(), "unknown")
        .when(tickets > baseline * ANOMALY_FACTOR, "high")
        .when(tickets < baseline / ANOMALY_FACTOR, "low")
        .otherwise("normal")
    )
    return gap_filled_counts.select(
        "infraction_date", "tickets", mean.alias("mean_28d"), median.alias("baseline")
    ).withColumn("status", status)


def fit_seasonal_factors(
    fact: DataFrame, iterations: int = SEASONAL_FIT_ITERATIONS
) -> DataFrame:
    """Fit each code's monthly seasonal factors, net of its yearly level and normalized to mean 1.

    Yearly levels and monthly factors are fitted alternately over the months that have data, so
    an incomplete year is not mistaken for seasonality.
    """
    monthly_counts = materialize(count_monthly_tickets(fact, "infraction_code"))
    city = CityVolume.of(monthly_counts)
    coverage_mask = city.covered

    def fit(ticket_matrix: np.ndarray) -> list[dict]:
        year_totals, month_totals, factors = (
            ticket_matrix.sum(axis=1),
            ticket_matrix.sum(axis=0),
            np.ones(12),
        )
        for _ in range(iterations):
            levels = divide_or_zero(year_totals, coverage_mask @ factors)
            factors = divide_or_zero(month_totals, levels @ coverage_mask)
        observed_months = np.flatnonzero(coverage_mask.any(axis=0))
        factors /= factors[observed_months].mean()
        return [
            {
                "month": month + 1,
                "tickets": int(month_totals[month]),
                "seasonal_factor": factors[month],
            }
            for month in observed_months
        ]

    counts_with_code = monthly_counts.filter(isnotnull("infraction_code"))
    output_fields = "month int, tickets bigint, seasonal_factor double"
    return fit_each_series(
        counts_with_code, ["infraction_code"], city, fit, output_fields
    )
