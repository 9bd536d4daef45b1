"""Tests for the ML models, using holdout accuracy and synthetic series with injected effects."""

import math
from collections import Counter
from datetime import date
from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    dicts,
    make_fact_df,
    group_rows_by,
    make_raw_df,
    to_spark_rows,
    ticket,
    values,
    write_inputs,
)
from ticketmart.analysis.places import resolve_addresses
from ticketmart.learning import queries
from ticketmart.learning.change_points import enforcement_change_points
from ticketmart.learning.forecast import forecast_monthly_tickets
from ticketmart.learning.hotspots import predict_address_hotspots
from ticketmart.learning.imputation import impute_missing_codes
from ticketmart.learning.profiles import cluster_address_profiles
from ticketmart.learning.segmentation import find_change_points
from ticketmart.marts.dimensions import dim_infraction_codes
from ticketmart.marts.queries import read_tickets
from ticketmart.marts.staging import stage_tickets
from ticketmart.operators.ranking import top_k
from ticketmart.schemas import NATURAL_KEY
from ticketmart.sources.inputs import read_raw

QUERIES = [
    queries.impute_missing_codes,
    queries.forecast_monthly_tickets,
    queries.cluster_address_profiles,
    queries.predict_address_hotspots,
    queries.enforcement_change_points,
]
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture(scope="module")
def tickets(data_dir):
    return dicts(run_sql_definition(data_dir, "placed_tickets"))


def test_imputation_predicts_known_code_for_every_non_training_ticket(
    result_of, tickets
):
    def is_training_row(row):
        return row["infraction_code"] is not None and row["infraction_date"] < NEW_YEAR

    splits = group_rows_by(tickets, is_training_row)
    predictions = dicts(result_of(queries.impute_missing_codes))

    get_natural_key = itemgetter(*NATURAL_KEY)
    assert Counter(map(get_natural_key, predictions)) == Counter(
        map(get_natural_key, splits.get(False, []))
    )
    training_codes = {row["infraction_code"] for row in splits.get(True, [])}
    for row in predictions:
        assert row["predicted_code"] in training_codes and 0 <= row["confidence"] <= 1
        assert row["split"] == ("missing" if row["infraction_code"] is None else "test")


def test_imputation_outperforms_most_frequent_code_per_description(spark, sample_dir):
    result = impute_missing_codes(
        read_tickets(spark, sample_dir, ["infraction_description"]), NEW_YEAR
    )
    predictions = values(
        result.rows.where("split = 'test'"), "infraction_code", "predicted_code"
    )
    summary = result.summary.first()

    assert summary.accuracy == pytest.approx(
        np.mean([actual == predicted for actual, predicted in predictions])
    )
    assert summary.accuracy > summary.baseline_accuracy > 0.8


def test_imputation_uses_replacement_code_and_handles_unseen_values(spark):
    rows = [ticket(f"old{n}", "2018-01-01", 1, "NO PARKING") for n in range(20)]
    rows += [
        ticket(f"new{n}", "2023-12-01", 2, "NO - PARKING (SCHED. B)") for n in range(2)
    ]
    rows += [ticket("hydrant", "2023-12-01", 3, "HYDRANT", "100")]
    rows += [
        ticket("a", code=None),
        ticket("b", code=None, description="?", fine="100"),
    ]
    rows += [ticket("c", "2024-01-01", 9, None, None)]
    predictions = impute_missing_codes(make_fact_df(spark, rows), NEW_YEAR).rows
    assert values(predictions, "tag_number_masked", "predicted_code") == [
        ("a", 2),
        ("b", 3),
        ("c", 2),
    ]


def test_imputation_returns_null_without_training_data(spark):
    predictions = impute_missing_codes(
        make_fact_df(spark, [ticket(code=None)]), NEW_YEAR
    ).rows
    assert values(predictions, "predicted_code", "confidence") == [(None, None)]


def test_forecast_covers_twelve_months_for_every_training_code(result_of, tickets):
    counts = Counter(
        map(
            itemgetter("infraction_code", "infraction_year", "infraction_month"),
            tickets,
        )
    )
    expected = [
        {
            "infraction_code": code,
            "month": month,
            "actual_tickets": counts[code, 2023, month],
            "naive_tickets": counts[code, 2022, month],
        }
        for code in {
            code for code, year, _ in counts if code is not None and year < 2023
        }
        for month in range(1, 13)
    ]
    forecasts = result_of(queries.forecast_monthly_tickets)

    assert_same_rows(forecasts.drop("forecast_tickets"), expected)
    assert all(0 <= value < math.inf for value in values(forecasts, "forecast_tickets"))


def test_forecast_outperforms_seasonal_naive_baseline_without_leakage(
    spark, sample_dir
):
    fact_df = read_tickets(spark, sample_dir)
    result = forecast_monthly_tickets(fact_df, 2023)
    history_only = forecast_monthly_tickets(
        fact_df.where("infraction_year < 2023"), 2023
    )

    assert result.summary.first().forecast_error < result.summary.first().naive_error
    assert_same_rows(
        result.rows.drop("actual_tickets"), history_only.rows.drop("actual_tickets")
    )


def test_address_profiles_are_exact_and_clusters_are_compact(result_of, tickets):
    eligible_rows = [
        row for row in tickets if row["street_address"] and row["time_of_day_bucket"]
    ]
    expected = [
        {
            "street_address": address,
            "tickets": len(rows),
            "weekend_share": np.mean([row["is_weekend"] for row in rows]),
            **{
                f"{bucket.lower()}_share": np.mean(
                    [row["time_of_day_bucket"] == bucket for row in rows]
                )
                for bucket in ("Morning", "Afternoon", "Evening", "Night")
            },
        }
        for address, rows in group_rows_by(
            eligible_rows, itemgetter("street_address")
        ).items()
        if len(rows) >= 20
    ]
    profiles = result_of(queries.cluster_address_profiles)
    assert_same_rows(profiles.drop("cluster_id"), expected)
    assert set(values(profiles, "cluster_id")) <= {0, 1, 2, 3}

    if len(expected) >= 100:
        pdf = profiles.to_pandas()
        points = pdf.filter(like="_share").to_numpy()
        labels = pdf["cluster_id"].to_numpy()
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_identical_profiles_share_cluster_with_fewer_profiles_than_clusters(spark):
    times = {"1 ELM ST": "0930", "2 ELM ST": "0930", "3 ELM ST": "2330"}
    rows = [
        ticket(f"T{n}", time=time, address=address)
        for address, time in times.items()
        for n in range(20)
    ]
    clusters = cluster_address_profiles(make_fact_df(spark, rows)).summary
    assert values(clusters, "addresses", "morning_share", "night_share") == [
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_hotspot_model_scores_every_known_address(result_of, tickets):
    rows_by_address = group_rows_by(
        [row for row in tickets if row["street_address"]], itemgetter("street_address")
    )
    expected = [
        {
            "street_address": address,
            "recent_tickets": sum(row["infraction_year"] == 2023 for row in rows),
            "was_ticketed": any(
                NEW_YEAR <= row["infraction_date"] <= date(2024, 3, 31) for row in rows
            ),
        }
        for address, rows in rows_by_address.items()
        if min(row["infraction_date"] for row in rows) < NEW_YEAR
    ]
    predictions = result_of(queries.predict_address_hotspots)

    assert_same_rows(predictions.drop("probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in values(predictions, "probability")
    )


def test_hotspot_model_outperforms_baselines_without_leakage(spark, sample_dir):
    fact_df = read_tickets(spark, sample_dir)
    result = predict_address_hotspots(fact_df, NEW_YEAR)
    history_only = predict_address_hotspots(
        fact_df.where(col("infraction_date") < lit(NEW_YEAR)), NEW_YEAR
    )
    pdf = result.rows.toPandas()
    summary = result.summary.first()
    pos_scores, neg_scores = [
        pdf.probability[pdf.was_ticketed == label].to_numpy() for label in (True, False)
    ]

    assert summary.auc == pytest.approx(
        (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2, abs=1e-3
    )
    assert summary.auc > summary.recent_tickets_auc
    assert summary.squared_error < summary.constant_squared_error
    probabilities = [
        dict(values(run.rows, "street_address", "probability"))
        for run in (result, history_only)
    ]
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-6)


def test_detects_only_injected_change_points(spark):
    seasonality = [3, 3, 6, 6, 9, 9, 9, 9, 6, 6, 3, 3]
    rows = []
    for day in [
        date(year, month, 15) for year in range(2016, 2024) for month in range(1, 13)
    ]:
        code_change = (1 if day.year < 2020 else 2, "NO PARKING", "1 ELM ST", 12)
        level_shift = (3, "HYDRANT", "2 OAK RD", 1 if day < date(2021, 4, 1) else 3)
        spike = (4, "IDLING", "3 ASH DR", 30 if day == date(2020, 6, 15) else 2)
        is_data_gap = date(2019, 7, 1) < day < date(2019, 10, 1)
        volume = (
            0
            if is_data_gap
            else seasonality[day.month - 1] // (3 if day.year == 2017 else 1)
        )
        for code, description, address, level in (code_change, level_shift, spike):
            rows += [
                ticket(f"T{n}", day, code, description, address=address)
                for n in range(level * volume)
            ]

    codes_df = dim_infraction_codes(stage_tickets(make_raw_df(spark, rows)))
    shifts = enforcement_change_points(make_fact_df(spark, rows), codes_df)

    assert values(
        shifts, "scope", "violation", "street", "changed_in", "direction"
    ) == [
        ("city", None, None, date(2017, 1, 1), "down"),
        ("city", None, None, date(2018, 1, 1), "up"),
        ("street", None, "OAK RD", date(2021, 4, 1), "up"),
        ("violation", "HYDRANT", None, date(2021, 4, 1), "up"),
        ("violation_street", "HYDRANT", "OAK RD", date(2021, 4, 1), "up"),
    ]


def test_detects_campaign_start_and_end_over_baseline_volume(spark, tmp_path):
    days = [
        date(year, month, day)
        for year in range(2018, 2024)
        for month in range(1, 13)
        for day in range(1, 29)
    ]
    baseline = [
        ticket(f"T{n}", day, address=f"{n} ELM ST") for day in days for n in range(4)
    ]
    campaign = [
        ticket(day=day, address="2 OAK RD")
        for day in days
        if date(2020, 3, 1) <= day < date(2021, 9, 1)
    ]
    data_dir = write_inputs(
        tmp_path, parking_tickets_raw=baseline, campaign_tickets=campaign
    )

    assert values(
        queries.campaign_change_points(spark, data_dir),
        "scope",
        "street",
        "changed_in",
        "direction",
    ) == [
        (scope, "OAK RD", *shift)
        for scope in ("street", "violation_street")
        for shift in ((date(2020, 3, 1), "up"), (date(2021, 9, 1), "down"))
    ]


def test_detects_change_points_in_noise_with_few_false_positives():
    rng = np.random.default_rng(5)
    exposure = np.ones(84)
    assert (
        sum(bool(find_change_points(rng.poisson(6, 84), exposure)) for _ in range(2000))
        <= 1
    )

    true_rates = np.repeat([20, 50, 0], [30, 30, 24])
    detections = [
        list(find_change_points(rng.poisson(true_rates), exposure)) for _ in range(100)
    ]
    assert (
        sum(
            change_points == pytest.approx([30, 60], abs=1)
            for change_points in detections
        )
        >= 98
    )


def test_change_points_meet_minimum_magnitude_and_duration(result_of):
    for shift in to_spark_rows(result_of(queries.enforcement_change_points)):
        low, high = sorted([shift.monthly_before, shift.monthly_after])
        assert high >= 1.5 * low
        assert min(shift.months_before, shift.months_after) >= 3
    series = group_rows_by(
        dicts(result_of(queries.enforcement_change_points)),
        itemgetter("scope", "violation", "street"),
    )
    for (scope, *_), shifts in series.items():
        non_final_shifts = sorted(shifts, key=itemgetter("changed_in"))[:-1]
        assert scope == "city" or all(
            shift["months_after"] >= 9 for shift in non_final_shifts
        )


@pytest.mark.parametrize("months", [3, 6, 8])
def test_detects_stop_or_start_near_series_boundaries(months):
    counts = np.repeat([200, 0], [84 - months, months])
    assert list(find_change_points(counts, np.ones(84))) == [84 - months]
    assert list(find_change_points(counts[::-1], np.ones(84))) == [months]


@pytest.mark.parametrize("busy_months", [3, 6, 9])
def test_series_specific_seasonality_is_not_a_change_point_even_at_series_end(
    busy_months,
):
    counts = np.random.default_rng(1).poisson(
        np.tile(np.repeat([10, 80], [12 - busy_months, busy_months]), 7)
    )
    assert find_change_points(counts, np.ones(84)) == {}


def test_detects_halved_street_volume_with_few_false_positives(spark, sample_dir):
    large_dir = str(Path(sample_dir).with_name("sf0.1"))
    fact_df = read_tickets(spark, large_dir)
    codes_df = dim_infraction_codes(stage_tickets(read_raw(spark, large_dir)))
    fact_df = fact_df.join(
        resolve_addresses(fact_df).select("location2", "street"), "location2", "left"
    )
    busiest = values(
        top_k(
            fact_df.dropna(subset="street").groupBy("street").count(),
            "count",
            30,
            "street",
        ),
        "street",
    )
    is_dropped = col("street").isin(busiest) & expr(
        "infraction_date >= '2020-07-01' AND crc32(ticket_id) % 2 = 0"
    )

    shifts = to_spark_rows(
        enforcement_change_points(fact_df.where(~is_dropped.eqNullSafe(True)), codes_df)
    )

    decreases_in_2020 = [
        shift
        for shift in shifts
        if shift.direction == "down" and shift.changed_in.year == 2020
    ]
    assert (
        len(
            {shift.street for shift in decreases_in_2020 if shift.scope == "street"}
            & set(busiest)
        )
        >= 24
    )
    assert (
        len(
            [
                shift
                for shift in shifts
                if shift.scope != "city" and shift.street not in busiest
            ]
        )
        <= 5
    )


def test_hotspot_model_trains_on_nine_months_of_history(spark):
    days = [date(2023, month, 5) for month in range(4, 13)]
    rows = [ticket(day=day, address=f"{n} BUSY ST") for day in days for n in range(5)]
    rows += [ticket(day=days[n % 9], address=f"{n} QUIET ST") for n in range(45)]
    result = predict_address_hotspots(make_fact_df(spark, rows), NEW_YEAR)

    assert result.summary.first().trained_on == date(2023, 10, 1)
    for address, probability in values(result.rows, "street_address", "probability"):
        assert probability > 0.9 if "BUSY" in address else probability < 0.1
