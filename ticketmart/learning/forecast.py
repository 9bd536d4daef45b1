"""Forecasts a year of monthly ticket counts for each code."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnotnull, when

from ticketmart.analysis.series import (
    CityVolume,
    divide_or_zero,
    fit_each_series,
    count_monthly_tickets,
    estimate_robust_seasonality,
)
from ticketmart.learning.results import ModelResult
from ticketmart.storage.scratch import materialize

# Half-life of the exponential decay that weights past months when estimating a code's share.
HALF_LIFE_MONTHS = 6
# A code is treated as retired once more than this many tickets were expected but none were issued.
RETIREMENT_THRESHOLD = 7


def forecast_monthly_tickets(fact: DataFrame, year: int) -> ModelResult:
    """Forecast each code's monthly tickets in ``year`` from earlier data only, alongside the actuals.

    The forecast is top-down because most codes are too sparse to estimate their own trend or
    seasonality. It multiplies the citywide volume by the code's recent share and by the code's
    seasonality relative to the city's. The summary compares the total absolute error with that
    of a seasonal naive baseline that repeats the prior year.
    """
    monthly_counts = materialize(count_monthly_tickets(fact, "infraction_code"))
    history = monthly_counts.filter(col("month_no") < year * 12)
    city = CityVolume.of(history)
    city_forecast = _forecast_city_totals(city, year)

    def fit(ticket_matrix: np.ndarray) -> list[dict]:
        forecast = city_forecast * _estimate_monthly_shares(ticket_matrix, city)
        return [
            {"month": month, "forecast_tickets": value}
            for month, value in enumerate(forecast, 1)
        ]

    def sum_tickets_for_year(target_year: int) -> Column:
        return F.sum(when(floor(col("month_no") / 12) == target_year, col("tickets")))

    history_with_code = history.filter(isnotnull("infraction_code"))
    forecasts = fit_each_series(
        history_with_code,
        ["infraction_code"],
        city,
        fit,
        "month int, forecast_tickets double",
    )
    observed = monthly_counts.groupBy(
        "infraction_code", (col("month_no") % 12 + 1).alias("month")
    ).agg(
        sum_tickets_for_year(year).alias("actual_tickets"),
        sum_tickets_for_year(year - 1).alias("naive_tickets"),
    )
    results = materialize(
        forecasts.join(observed, ["infraction_code", "month"], "left").fillna(0)
    )
    summary = results.selectExpr(
        "sum(actual_tickets) AS actual_tickets",
        "sum(abs(forecast_tickets - actual_tickets)) AS forecast_error",
        "sum(abs(naive_tickets - actual_tickets)) AS naive_error",
    )
    return ModelResult(results, summary)


def _forecast_city_totals(city: CityVolume, year: int) -> np.ndarray:
    """Forecast citywide monthly totals for ``year`` from the trailing 12-month level, trend and seasonality."""
    if not city.covered.any():
        return np.zeros(12)
    seasonal_factors = estimate_robust_seasonality(city.tickets)
    recent_levels = (city.tickets / seasonal_factors)[city.covered][-12:]
    recent_midpoint = city.month_numbers[city.covered][-12:].mean()
    yearly_log_changes = (
        np.ma.diff(np.ma.log(city.tickets), axis=0) / np.diff(city.years)[:, None]
    ).compressed()
    growth_rate = np.median(yearly_log_changes) if yearly_log_changes.size else 0.0
    # Cap trend extrapolation at two years, even across a gap in the data.
    years_ahead = np.minimum((year * 12 + np.arange(12) - recent_midpoint) / 12, 2)
    return (
        np.median(recent_levels) * np.exp(growth_rate * years_ahead) * seasonal_factors
    )


def _estimate_monthly_shares(ticket_matrix: np.ndarray, city: CityVolume) -> np.ndarray:
    """Estimate a code's share of citywide tickets for each calendar month."""
    months = city.month_numbers
    first_month, last_month = months[ticket_matrix > 0][[0, -1]]
    volume_while_active = city.tickets * (
        (first_month <= months) & (months <= last_month)
    )
    volume_since_start = city.tickets * (first_month <= months)
    lifetime_share = ticket_matrix.sum() / volume_while_active.sum()
    if (
        ticket_matrix.sum()
        > RETIREMENT_THRESHOLD
        < lifetime_share * (volume_since_start - volume_while_active).sum()
    ):
        return np.zeros(12)

    adjustment = _estimate_seasonal_adjustment(
        ticket_matrix.sum(axis=0), lifetime_share * volume_while_active.sum(axis=0)
    )
    decay_weights = 0.5 ** ((months.max() - months) / HALF_LIFE_MONTHS)
    return (
        adjustment
        * (decay_weights * ticket_matrix).sum()
        / (decay_weights * volume_since_start * adjustment).sum()
    )


def _estimate_seasonal_adjustment(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return observed-to-expected ratios per calendar month, shrunk toward 1 when consistent with noise."""
    chi_square = divide_or_zero((observed - expected) ** 2, expected).sum()
    noise_threshold = 2 * np.count_nonzero(expected)
    signal_weight = 1 - noise_threshold / max(chi_square, noise_threshold)
    return 1 + signal_weight * divide_or_zero(observed - expected, expected)
