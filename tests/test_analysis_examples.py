"""Test analysis joins, subtotals, rankings and time series against hand-computed results for synthetic tickets."""

from datetime import date, timedelta

import pytest

from tests.support import (
    make_fact_df,
    group_rows_by,
    make_raw_df,
    to_sorted_tuples,
    ticket,
    values,
    write_inputs,
)
from ticketmart.analysis import queries as analysis
from ticketmart.analysis.codes import find_code_successions
from ticketmart.analysis.trends import detect_daily_volume_anomalies
from ticketmart.marts import queries as marts
from ticketmart.marts.dimensions import dim_infraction_codes
from ticketmart.marts.staging import stage_tickets

ELM, OAK = "1 ELM ST", "2 OAK RD"
TICKETS = [
    ticket("A", "2022-01-01", 1, "ONE", "30", address=ELM),
    ticket("A", "2022-01-01", 1, "ONE", "30", address=ELM),
    ticket("B", "2022-01-02", 2, "TWO", "30", address=ELM),
    ticket("C", "2022-01-05", None, "NONE", "30", qualifier=None, address=ELM),
    ticket("D", "2022-01-05", 1, "ONE", None, address=OAK),
    ticket("E", "2023-01-05", 1, "ONE", "40", address=OAK),
    ticket("F", "2023-02-01", 1, "ONE", "-40", address=None),
]
QUERIES = [
    marts.ticket_star_view,
    marts.month_code_address_cube,
    analysis.top_streets_by_year,
    analysis.revenue_by_violation,
    analysis.year_over_year_by_code,
    analysis.address_revisit_gaps,
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("analyses"), parking_tickets_raw=TICKETS
    )


def test_location_join_matches_null_address_but_not_null_qualifier(result_of):
    columns = (
        "tag_number_masked",
        "standard_description",
        "fine_difference",
        "location_display",
        "location_tickets",
    )
    assert values(result_of(marts.ticket_star_view), *columns) == [
        ("A", "ONE", 0, f"NR at {ELM}", 3),
        ("B", "TWO", 0, f"NR at {ELM}", 3),
        ("C", None, None, None, None),
        ("D", "ONE", None, f"NR at {OAK}", 2),
        ("E", "ONE", 10, f"NR at {OAK}", 2),
        ("F", "ONE", -70, "NR", 1),
    ]


def test_cube_distinguishes_subtotals_from_null_values(result_of):
    rows_by_level = group_rows_by(
        to_sorted_tuples(result_of(marts.month_code_address_cube)), lambda row: row[0]
    )
    assert [sum(row[4] for row in rows_by_level[level]) for level in range(8)] == [
        6
    ] * 8
    assert rows_by_level[2] == [
        (2, "2022-01", None, ELM, 3, 90),
        (2, "2022-01", None, OAK, 1, None),
        (2, "2023-01", None, OAK, 1, 40),
        (2, "2023-02", None, None, 1, -40),
    ]
    assert rows_by_level[5] == [
        (5, None, 1, None, 4, 30),
        (5, None, 2, None, 1, 30),
        (5, None, None, None, 1, 30),
    ]
    assert rows_by_level[7] == [(7, None, None, None, 6, 90)]


def test_revenue_ties_rank_by_code_and_zero_total_yields_null_shares(result_of):
    third = pytest.approx(1 / 3)
    two_thirds = pytest.approx(2 / 3)
    assert to_sorted_tuples(result_of(analysis.revenue_by_violation)) == [
        (2022, 1, 1, "ONE", 2, 30, third, third),
        (2022, 2, 2, "TWO", 1, 30, third, two_thirds),
        (2022, 3, None, None, 1, 30, third, 1),
        (2023, 1, 1, "ONE", 2, 0, None, None),
    ]


def test_year_over_year_keeps_discontinued_codes_and_has_null_baseline_for_missing_months(
    result_of,
):
    assert to_sorted_tuples(result_of(analysis.year_over_year_by_code)) == [
        (1, 2022, 1, 2, None, None, 2),
        (1, 2023, 1, 1, 2, -0.5, 1),
        (1, 2023, 2, 1, None, None, 2),
        (2, 2022, 1, 1, None, None, 1),
        (2, 2023, 1, 0, 1, -1, 0),
    ]


def test_top_streets_include_prior_year_rank_and_break_top_code_ties_by_lowest_code(
    result_of,
):
    assert to_sorted_tuples(result_of(analysis.top_streets_by_year)) == [
        (2022, 1, ELM, 3, None, 1),
        (2022, 2, OAK, 1, None, 1),
        (2023, 1, OAK, 1, 2, 1),
    ]


def test_median_of_two_revisit_gaps_is_their_mean(result_of):
    assert to_sorted_tuples(result_of(analysis.address_revisit_gaps)) == [
        (ELM, 3, date(2022, 1, 5), 2, 3, 2),
        (OAK, 2, date(2023, 1, 5), 365, 365, 1),
    ]


def test_volume_at_exactly_twice_or_half_baseline_is_normal(spark):
    daily_counts_by_week = [[1, 1, 4, 4]] * 4 + [[2, 2, 4, 4]] * 4 + [[3, 4, 2, 1]]
    rows = [
        ticket(f"T{n}", date(2023, 1, 2) + timedelta(weeks=week, days=weekday))
        for week, counts in enumerate(daily_counts_by_week)
        for weekday, count in enumerate(counts)
        for n in range(count)
    ]
    _, ticket_counts, means, baselines, statuses = zip(
        *to_sorted_tuples(detect_daily_volume_anomalies(make_fact_df(spark, rows)))
    )

    assert ticket_counts[:8] == (1, 1, 4, 4, 0, 0, 0, 1)
    assert means[26:28] == (None, pytest.approx(40 / 28))
    assert baselines[55:] == (None, 1.5, 1.5, 4, 4)
    assert statuses[55:] == ("unknown", "normal", "high", "normal", "low")


def test_code_successions_tolerate_outlier_ticket_and_exclude_concurrent_codes(spark):
    retired_rows = [ticket(f"T{n}", date(2022, 1 + n % 10, 15), 1) for n in range(1000)]
    successor_rows = [
        ticket(f"T{n}", date(2022, 11 + n % 2, 1), 2, "No parking.", "40")
        for n in range(100)
    ]
    concurrent_rows = [
        ticket(day=date(2022, month, 1), code=3 + month % 2, description="IDLING")
        for month in range(1, 13)
    ]
    staged_df = stage_tickets(
        make_raw_df(
            spark,
            [
                *retired_rows,
                ticket("stray", "2022-11-02", 1),
                *successor_rows,
                *concurrent_rows,
            ],
        )
    )

    assert to_sorted_tuples(
        find_code_successions(staged_df, dim_infraction_codes(staged_df))
    ) == [("NO PARKING", 1, date(2022, 10, 15), 30, 2, date(2022, 11, 1), 40)]
