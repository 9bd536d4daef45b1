"""Test dashboard metrics against hand-computed results for eight synthetic tickets."""

from decimal import Decimal

import pytest

from tests.support import make_fact_df, to_sorted_tuples, ticket, values, write_inputs
from ticketmart.marts.rollups import monthly_totals
from ticketmart.reports import dashboard, queries

ZEBRA = "Zebra crossing"
LADDER = "échelle 100%"
FIRE = "Fire route"
TICKETS = [
    ticket("A", "2022-01-03", 1, ZEBRA, "10.50", "0600"),
    ticket("A", "2022-01-03", 1, ZEBRA, "10.50", "0600"),
    ticket("B", "2022-03-05", 1, ZEBRA, "10.50", "1159"),
    ticket("C", "2023-01-02", 2, LADDER, "20", "0659"),
    ticket("D", "2023-01-02", 2, LADDER, "20", "2400"),
    ticket("E", "2023-01-02", 3, None, None, "2415"),
    ticket("F", "2023-01-09", 4, FIRE, "0", "2459"),
    ticket("G", "2023-02-05", None, "no code", None, "-005"),
    ticket("H", "2023-02-07", None, "no code", "5.25", "-005"),
]
# Maps (search text, sort column, sort direction) to the expected descriptions, in order.
SEARCHES = {
    (None, "description", "asc"): [None, LADDER, FIRE, ZEBRA],
    ("ÉCHELLE", None, None): [LADDER],
    ("echelle", None, None): [],
    ("%", "share", "desc"): [LADDER],
    ("", "fine", "desc"): [LADDER, ZEBRA, FIRE, None],
    ("", "tickets", "asc"): [None, FIRE, LADDER, ZEBRA],
    ("", "tickets", "desc"): [ZEBRA, LADDER, None, FIRE],
}
QUERIES = [
    queries.search_violations,
    queries.year_kpis,
    queries.year_monthly_series,
    queries.time_of_day_share,
    queries.dense_heatmap,
    queries.top_violations,
    queries.flag_modal_fine,
    queries.weekday_profile,
    queries.kpi_summary,
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    columns = "search_id", "search_text", "sort_by", "sort_direction"
    searches = [
        dict(zip(columns, (search_id, *search)))
        for search_id, search in enumerate(SEARCHES)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("dashboard"),
        parking_tickets_raw=TICKETS,
        dashboard_searches=searches,
    )


def test_yearly_revenue_sums_rounded_months_and_grand_total_is_rounded_once(result_of):
    assert to_sorted_tuples(result_of(queries.year_kpis)) == [
        ("2022", 2, 22, 11.0),
        ("2023", 6, 45, 7.5),
        ("all", 8, 66, 8.28),
    ]
    assert to_sorted_tuples(result_of(queries.kpi_summary)) == [(8, 66, 8.28, 4)]


def test_missing_month_does_not_shift_labels_and_averages_round_half_up(result_of):
    assert to_sorted_tuples(result_of(queries.year_monthly_series)) == [
        ("2022", 1, "Jan", 1),
        ("2022", 3, "Mar", 1),
        ("2023", 1, "Jan", 4),
        ("2023", 2, "Feb", 2),
        ("all", 1, "Jan", 3),
        ("all", 2, "Feb", 2),
        ("all", 3, "Mar", 1),
    ]


def test_time_of_day_shares_are_per_year_and_exclude_null_hours(result_of):
    rows = to_sorted_tuples(result_of(queries.time_of_day_share))
    assert [row for row in rows if row[2:] != (0, 0)] == [
        ("2022", "Morning", 2, 100),
        ("2023", "Morning", 1, 25),
        ("2023", "Night", 3, 75),
        ("all", "Morning", 3, 50),
        ("all", "Night", 3, 50),
    ]
    assert len(rows) == 12


def test_out_of_range_hour_can_set_heatmap_peak(result_of):
    rows = to_sorted_tuples(result_of(queries.dense_heatmap))
    assert [row for row in rows if row[2:] != (0, 0.06)] == [
        (1, 6, 2, 0.647),
        (6, 11, 1, 0.353),
    ]
    assert len(rows) == 168


def test_search_matches_literally_and_sort_is_stable(result_of):
    actual = values(
        result_of(queries.search_violations),
        "search_id",
        "row_no",
        "infraction_description",
        "share_pct",
    )
    shares = {ZEBRA: 37.5, LADDER: 25, FIRE: 12.5, None: 12.5}
    assert actual == [
        (search_id, row_no, description, shares[description])
        for search_id, descriptions in enumerate(SEARCHES.values())
        for row_no, description in enumerate(descriptions, start=1)
    ]


def test_top_violations_count_duplicates_and_break_ties_by_code(result_of):
    assert to_sorted_tuples(result_of(queries.top_violations)) == [
        (1, ZEBRA, Decimal("10.50"), 3, 2022, 2022),
        (2, LADDER, 20, 2, 2023, 2023),
        (3, None, None, 1, 2023, 2023),
        (4, FIRE, 0, 1, 2023, 2023),
    ]


def test_modal_fine_flags_all_ties_and_excludes_zero(result_of):
    assert to_sorted_tuples(result_of(queries.flag_modal_fine)) == [
        (5.25, 1, False),
        (10.5, 2, True),
        (20, 2, True),
    ]


def test_weekday_average_ignores_null_fines(result_of):
    assert to_sorted_tuples(result_of(queries.weekday_profile)) == [
        (0, "Sun", 1, None, True),
        (1, "Mon", 5, 12.63, False),
        (2, "Tue", 1, 5.25, False),
        (6, "Sat", 1, 10.5, True),
    ]


def test_year_with_any_missing_month_is_partial(spark):
    rows = [ticket(day=f"2020-{month:02}-01") for month in range(1, 13)]
    rows += [
        ticket(None if month == 6 else "T1", f"2021-{month:02}-01")
        for month in range(1, 13)
    ]
    coverage_df = dashboard.year_coverage(monthly_totals(make_fact_df(spark, rows)))
    assert to_sorted_tuples(coverage_df) == [
        (2020, 12, False, "2020"),
        (2021, 11, True, "2021 (partial)"),
    ]
