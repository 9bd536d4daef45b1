"""Detects sustained level shifts in ticket volume."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ticketmart.analysis.codes import with_violation_names
from ticketmart.analysis.places import resolve_locations
from ticketmart.analysis.series import (
    CityVolume,
    divide_or_zero,
    fit_each_series,
    count_monthly_tickets,
    estimate_robust_seasonality,
)
from ticketmart.functions.addresses import has_address
from ticketmart.learning.segmentation import (
    MIN_OPEN_MONTHS,
    MIN_RATIO,
    find_change_points,
)
from ticketmart.session import create_local_dataframe
from ticketmart.storage.scratch import materialize

_SERIES_KEY_COLUMNS = ("scope", "violation", "street")
_CHANGE_POINT_FIELDS = (
    "month_no int, months_before int, months_after int, monthly_before double, "
    "monthly_after double, score double"
)
_DAYS_PER_MONTH = 365.25 / 12


def enforcement_change_points(fact: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per level shift for a ``violation``, a ``street``, their combination, or the ``city``.

    ``scope`` identifies the series type. ``monthly_before`` and ``monthly_after`` are the levels
    before and after ``changed_in``, in tickets per average month. To avoid false positives, each
    series is tested as a share of citywide tickets, which controls for seasonality, partial and
    missing months, and citywide shifts; those shifts are reported only at city scope. Codes with
    the same description are grouped as one violation, and spelling variants as one street.
    """
    monthly_counts = materialize(
        count_monthly_tickets(fact, "infraction_code", "location2")
    )
    location_counts = (
        monthly_counts.filter(has_address())
        .groupBy("location2")
        .agg(F.sum("tickets").alias("tickets"))
    )
    street_lookup = materialize(
        resolve_locations(materialize(location_counts)).select("location2", "street")
    )
    violation_names = materialize(
        with_violation_names(codes).select("infraction_code", "violation")
    )
    city = CityVolume.of(monthly_counts)
    baseline = _Baseline.of(city)

    series = _aggregate_monthly_series(monthly_counts, street_lookup, violation_names)
    series_shifts = fit_each_series(
        series,
        _SERIES_KEY_COLUMNS,
        city,
        baseline.shifts_of_part,
        _CHANGE_POINT_FIELDS,
        ["tickets", "active_days"],
    )
    city_rows = [{"scope": "city", **shift} for shift in baseline.shifts_of_city()]
    shifts = series_shifts.union(
        create_local_dataframe(
            fact.sparkSession, city_rows, series_shifts.schema.toNullable().toDDL()
        )
    )
    level_before = col("monthly_before")
    level_after = col("monthly_after")
    return shifts.select(
        *_SERIES_KEY_COLUMNS,
        expr("make_date(month_no div 12, month_no % 12 + 1, 1) AS changed_in"),
        when(level_after > level_before, "up").otherwise("down").alias("direction"),
        level_before,
        level_after,
        "months_before",
        "months_after",
        "score",
    )


def _aggregate_monthly_series(
    monthly_counts: DataFrame, street_lookup: DataFrame, names: DataFrame
) -> DataFrame:
    """Aggregate tickets and active days by series and month, keeping each series in one partition."""
    aggregates = F.sum("tickets").alias("tickets"), bit_or("day_bits").alias("day_bits")
    city_counts = monthly_counts.groupBy("infraction_code", "month_no").agg(*aggregates)
    # The street lookup has one row per address, so it is too large to broadcast.
    street_counts = monthly_counts.join(
        street_lookup.dropna(subset="street").hint("shuffle_hash"), "location2"
    )
    counts = street_counts.select("street", *city_counts.columns).unionByName(
        city_counts, allowMissingColumns=True
    )
    scopes = when(isnull("street"), lit(["violation"])).otherwise(
        lit(["violation_street", "street"])
    )
    return (
        counts.repartition("street")
        .join(names, "infraction_code", "left")
        .withColumn("scope", explode(scopes))
        .withColumn("violation", when(col("scope") != "street", col("violation")))
        .filter((col("scope") == "street") | isnotnull("violation"))
        .groupBy(*_SERIES_KEY_COLUMNS, "month_no")
        .agg(*aggregates)
        .withColumn("active_days", bit_count("day_bits"))
    )


@dataclass(frozen=True)
class _Baseline:
    """Citywide ``tickets``, ``days`` and exposure (month length times seasonal factor) for months with data."""

    covered: np.ndarray
    months: np.ndarray
    tickets: np.ndarray
    days: np.ndarray
    seasonal: np.ndarray

    @classmethod
    def of(cls, city: CityVolume) -> "_Baseline":
        month_length = city.days / _DAYS_PER_MONTH
        exposure = month_length * estimate_robust_seasonality(
            divide_or_zero(city.tickets, month_length)
        )
        matrices = city.month_numbers, city.tickets, city.days, exposure
        return cls(city.covered, *(matrix[city.covered] for matrix in matrices))

    def shifts_of_city(self) -> list[dict]:
        """Detect citywide level shifts. Seasonality is known, so a segment needs only a few months."""
        shifts = find_change_points(
            self.tickets, self.seasonal, self.months, MIN_OPEN_MONTHS, among=1
        )
        return [
            {"month_no": self.months[index], **shift} for index, shift in shifts.items()
        ]

    def shifts_of_part(
        self, tickets: np.ndarray, active_days: np.ndarray
    ) -> list[dict]:
        """Detect shifts in a series' share of city tickets, splitting the false positive budget by series volume."""
        tickets, exposure = tickets[self.covered], self.tickets / self.tickets.mean()
        factors = self._factors(tickets, active_days[self.covered])
        shifts = find_change_points(
            tickets,
            exposure,
            self.months,
            among=self.tickets.sum() / tickets.sum(),
            factors=factors,
        )
        confirmed_shifts = {
            index: shift
            for index, shift in shifts.items()
            if self._moves_itself(tickets, index, shift)
        }
        return [
            {"month_no": self.months[index], **shift}
            for index, shift in confirmed_shifts.items()
        ]

    def _factors(
        self, tickets: np.ndarray, active_days: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Decompose a series into active days and tickets on those days, with exposures for a constant city share.

        Officers write tickets in bursts, so each factor is much less noisy than their product.
        """
        daily_rate = self.tickets / self.days
        inactive_share = 1 - active_days.sum() / self.days.sum()
        expected_days = self.days * (
            1 - inactive_share ** (daily_rate / daily_rate.mean())
        )
        return [
            (active_days, expected_days),
            (tickets, active_days * self.tickets / expected_days),
        ]

    def _moves_itself(self, tickets: np.ndarray, index: int, shift: dict) -> bool:
        """Check that the series' own volume confirms a shift, since changes in other series also affect its share."""
        segments = [
            slice(index - shift["months_before"], index),
            slice(index, index + shift["months_after"]),
        ]
        ascending_segments = (
            segments
            if shift["monthly_before"] < shift["monthly_after"]
            else reversed(segments)
        )
        low_rate, high_rate = (
            tickets[segment].sum() / self.seasonal[segment].sum()
            for segment in ascending_segments
        )
        return high_rate >= MIN_RATIO**0.5 * low_rate
