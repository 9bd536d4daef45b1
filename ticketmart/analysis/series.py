"""Monthly ticket time series, for analyses that fit a small model to each of many series.

Spark does the aggregation, so each series has one value per month regardless of ticket volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    inline,
    pandas_udf,
    struct,
)

from ticketmart.functions.calendar import month_number

_MEDIAN_POLISH_ITERATIONS = 5


def count_monthly_tickets(fact: DataFrame, *keys: Column | str) -> DataFrame:
    """Count tickets by ``keys`` and ``month_no`` (see :func:`month_number`), with a bitmask of ticketed days."""
    month_no = month_number(col("infraction_year"), col("infraction_month")).alias(
        "month_no"
    )
    return fact.groupBy(*keys, month_no).agg(
        count("*").alias("tickets"),
        F.min("infraction_day").alias("first_day"),
        F.max("infraction_day").alias("last_day"),
        bit_or(expr("shiftleft(1L, infraction_day)")).alias("day_bits"),
    )


def fit_each_series(
    monthly_counts: DataFrame,
    keys: Sequence[str],
    city: "CityVolume",
    fit_fn: Callable[..., list[dict]],
    output_schema: str,
    measures: Sequence[str] = ("tickets",),
) -> DataFrame:
    """Return the rows ``fit_fn`` produces for each series, passing ``measures`` on the city's year-month grid."""

    @pandas_udf(f"array<struct<{output_schema}>>")
    def fit_udf(*columns: pd.Series) -> pd.Series:
        grids = (
            [_to_year_month_grid(city.years, months, values) for values in arrays]
            for months, *arrays in zip(*columns)
        )
        return pd.Series([fit_fn(*series_grids) for series_grids in grids])

    series = monthly_counts.groupBy(*keys).agg(
        collect_list(struct("month_no", *measures)).alias("cells")
    )
    return series.select(
        *keys, inline(fit_udf(*(f"cells.{name}" for name in ["month_no", *measures])))
    )


@dataclass(frozen=True)
class CityVolume:
    """Citywide ticket counts on a grid with one row per year in the data and one column per month.

    ``days`` is the inclusive span from a month's first ticket to its last, which reveals partial months.
    """

    years: np.ndarray
    tickets: np.ndarray
    days: np.ndarray

    @classmethod
    def of(cls, monthly_counts: DataFrame) -> "CityVolume":
        """Aggregate the output of :func:`count_monthly_tickets` into citywide totals."""
        totals = monthly_counts.groupBy("month_no").agg(
            F.sum("tickets"), F.max("last_day") - F.min("first_day") + 1
        )
        months, tickets, days = (
            np.array(totals.collect(), dtype=np.int64).reshape(-1, 3).T
        )
        years = np.unique(months // 12)
        return cls(
            years,
            _to_year_month_grid(years, months, tickets),
            _to_year_month_grid(years, months, days),
        )

    @property
    def covered(self) -> np.ndarray:
        """Boolean mask of months with tickets. Other months are missing data rather than true zeros."""
        return self.tickets > 0

    @property
    def month_numbers(self) -> np.ndarray:
        """The ``month_no`` of each cell of the grid."""
        return self.years[:, None] * 12 + np.arange(12)


def estimate_robust_seasonality(values: np.ndarray) -> np.ndarray:
    """Estimate twelve seasonal factors with mean 1 from a year-month grid, treating zeros as missing.

    Uses median polish on log values so that a drop in a single year is not mistaken for seasonality.
    """
    log_values = np.ma.log(values)
    month_effects = np.zeros(12)
    for _ in range(_MEDIAN_POLISH_ITERATIONS if values.size else 0):
        year_effects = np.ma.median(log_values - month_effects, axis=1)
        month_effects = np.ma.median(log_values - year_effects[:, None], axis=0).filled(
            0
        )
    return np.exp(month_effects) / np.exp(month_effects).mean()


def divide_or_zero(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the divisor is 0."""
    return np.divide(
        dividend, divisor, out=np.zeros(np.shape(dividend)), where=divisor != 0
    )


def _to_year_month_grid(
    years: np.ndarray, months: np.ndarray, values: np.ndarray
) -> np.ndarray:
    grid = np.zeros((len(years), 12))
    np.add.at(grid, (np.searchsorted(years, months // 12), months % 12), values)
    return grid
