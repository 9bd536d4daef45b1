"""Test analyses that are hard to express in SQL against brute-force references or their error bounds."""

import re
from collections import Counter
from itertools import combinations
from operator import itemgetter

import pytest

from tests.brute_force import components, is_one_insertion_apart
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    dicts,
    make_fact_df,
    group_rows_by,
    to_spark_rows,
    ticket,
    values,
)
from ticketmart.analysis import patrols, queries, sketches, trends

QUERIES = [
    queries.address_spelling_clusters,
    queries.patrol_zones,
    queries.seasonal_factors,
    queries.approx_monthly_top_code,
    queries.approx_distinct_addresses,
    queries.approx_heavy_addresses,
    queries.approx_fine_time_quantiles,
]


@pytest.fixture(scope="module")
def tickets(data_dir):
    return dicts(run_sql_definition(data_dir, "placed_tickets"))


def filter_not_null(rows, column):
    return [row for row in rows if row[column] is not None]


def count_by(rows, column) -> Counter:
    return Counter(row[column] for row in filter_not_null(rows, column))


def test_address_spelling_clusters(result_of, tickets):
    counts = count_by(tickets, "street_address")
    house_number_blocks = group_rows_by(
        counts, lambda address: re.match("[0-9]*", address).group()
    ).values()
    edges = [
        pair
        for block in house_number_blocks
        for pair in combinations(block, 2)
        if is_one_insertion_apart(*pair)
    ]
    expected = [
        {
            "street_address": address,
            "tickets": counts[address],
            "canonical_address": max(cluster, key=counts.get),
            "cluster_size": len(cluster),
            "cluster_tickets": sum(map(counts.get, cluster)),
        }
        for cluster in components(counts, edges)
        for address in cluster
    ]
    assert_same_rows(result_of(queries.address_spelling_clusters), expected)


def test_patrol_zones(result_of, data_dir, tickets):
    counts = count_by(tickets, "street")
    runs = group_rows_by(
        dicts(run_sql_definition(data_dir, "tickets_in_runs")),
        itemgetter("officer_tag_number", "run_no"),
    )
    streets_per_run = [sorted(count_by(run, "street")) for run in runs.values()]
    pair_counts = Counter(
        pair for streets in streets_per_run for pair in combinations(streets, 2)
    )
    edges = [pair for pair, count in pair_counts.items() if count >= 3]
    degrees = Counter(street for edge in edges for street in edge)
    expected = [
        {
            "street": street,
            "zone_name": zone[0],
            "zone_streets": len(zone),
            "zone_tickets": sum(map(counts.get, zone)),
            "links": degrees[street],
        }
        for zone in components(counts, edges)
        for street in zone
    ]
    assert_same_rows(result_of(queries.patrol_zones), expected)


def test_seasonal_factors(result_of, tickets):
    observed_months = {
        (row["infraction_year"], row["infraction_month"]) for row in tickets
    }
    expected = {}
    for code, rows in group_rows_by(
        filter_not_null(tickets, "infraction_code"), itemgetter("infraction_code")
    ).items():
        yearly_counts, monthly_counts = count_by(rows, "infraction_year"), count_by(
            rows, "infraction_month"
        )
        factors = {month: 1.0 for _, month in observed_months}
        for _ in range(30):
            levels = {
                y: n / sum(factors[m] for year, m in observed_months if year == y)
                for y, n in yearly_counts.items()
            }
            for m in factors:
                exposure = sum(
                    levels.get(y, 0) for y, month in observed_months if month == m
                )
                factors[m] = monthly_counts[m] / exposure if exposure else 0
        mean = sum(factors.values()) / len(factors)
        expected |= {
            (code, month, monthly_counts[month]): factor / mean
            for month, factor in factors.items()
        }

    actual = {
        tuple(row[:3]): row[3]
        for row in to_spark_rows(result_of(queries.seasonal_factors))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_approx_top_codes_are_within_one_percent(result_of, tickets):
    rows_by_month = group_rows_by(
        filter_not_null(tickets, "infraction_code"),
        itemgetter("infraction_year", "infraction_month"),
    )
    estimates = to_spark_rows(result_of(queries.approx_monthly_top_code))

    assert sorted((row.year, row.month) for row in estimates) == sorted(rows_by_month)
    for row in estimates:
        counts = count_by(rows_by_month[row.year, row.month], "infraction_code")
        true_count = counts[row.top_infraction_code]
        assert row.coded_tickets == counts.total() and true_count > 0
        assert max(counts.values()) - true_count <= 0.01 * counts.total()
        assert abs(row.estimated_tickets - true_count) <= 0.01 * counts.total()


def test_approx_distinct_counts_are_within_five_percent(result_of, data_dir):
    staged_rows = dicts(run_sql_definition(data_dir, "stage_tickets"))
    rows_by_period = {}
    for period_format in ("%Y-%m", "%Y", "all"):
        rows_by_period |= group_rows_by(
            staged_rows, lambda row: row["infraction_date"].strftime(period_format)
        )
    estimates = to_spark_rows(result_of(queries.approx_distinct_addresses))

    assert sorted(row.period for row in estimates) == sorted(rows_by_period)
    for row in estimates:
        rows = rows_by_period[row.period]
        assert row.staged_rows == len(rows)
        assert row.addresses == pytest.approx(
            len(count_by(rows, "location2").keys() - {"NAN"}), rel=0.05
        )
        assert row.officers == pytest.approx(
            len(count_by(rows, "officer_tag_number")), rel=0.05
        )


def test_heavy_hitters_include_all_frequent_addresses_and_no_rare_ones(
    result_of, data_dir
):
    staged_rows = [
        row
        for row in dicts(run_sql_definition(data_dir, "stage_tickets"))
        if row["location2"] != "NAN"
    ]
    estimates_by_year = group_rows_by(
        to_spark_rows(result_of(queries.approx_heavy_addresses)), itemgetter("year")
    )

    for year, rows in group_rows_by(
        staged_rows, lambda row: row["infraction_date"].year
    ).items():
        counts, estimates = count_by(rows, "location2"), estimates_by_year.pop(year, [])
        tolerance = 0.0025 * counts.total()
        heavy_hitters = {
            address for address, count in counts.items() if count >= 2 * tolerance
        }
        assert heavy_hitters <= {row.street_address for row in estimates}
        for row in estimates:
            assert (
                row.year_rows == counts.total()
                and counts[row.street_address] >= tolerance
            )
            assert abs(row.estimated_rows - counts[row.street_address]) <= tolerance
    assert not estimates_by_year


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 500 = 1 THEN 'light' ELSE string(id) END"
    staged_df = spark.range(400_000).selectExpr(
        f"{address_expr} AS location2", "DATE '2023' AS infraction_date"
    )
    [(address, estimate)] = values(
        sketches.find_heavy_hitter_addresses(staged_df),
        "street_address",
        "estimated_rows",
    )
    assert address == "heavy" and abs(estimate - 2000) <= 400


def test_approx_quantile_rank_error_is_within_one_percent(result_of, tickets):
    rows_by_code = group_rows_by(
        filter_not_null(tickets, "infraction_code"), itemgetter("infraction_code")
    )
    estimates = dicts(result_of(queries.approx_fine_time_quantiles))

    assert sorted(row["infraction_code"] for row in estimates) == sorted(rows_by_code)
    for estimate in estimates:
        rows = rows_by_code[estimate.pop("infraction_code")]
        assert estimate.pop("tickets") == len(rows)
        samples = {
            "fine": [
                row["set_fine_amount"]
                for row in filter_not_null(rows, "set_fine_amount")
            ],
            "minute": [
                row["moment"].hour * 60 + row["moment"].minute
                for row in filter_not_null(rows, "moment")
            ],
        }
        for column, quantile in estimate.items():
            measure, percentile = column.split("_p")
            sample = samples[measure]
            assert quantile in sample if sample else quantile is None
            assert 100 * sum(value < quantile for value in sample) <= (
                int(percentile) + 1
            ) * len(sample)
            assert 100 * sum(value <= quantile for value in sample) >= (
                int(percentile) - 1
            ) * len(sample)


def test_patrol_run_spans_midnight_and_splits_on_gap_over_thirty_minutes(spark):
    timestamps = [
        ("03-10", "2315"),
        ("03-10", "2345"),
        ("03-11", "0015"),
        ("03-11", "0046"),
        ("03-11", "0000"),
    ]
    runs_df = patrols.build_patrol_runs(
        make_fact_df(spark, [ticket(day=f"2023-{d}", time=t) for d, t in timestamps])
    )
    actual = values(runs_df, "started_at", "ended_at", "tickets")
    spans = [
        (f"{start:%d %H%M}", f"{end:%d %H%M}", count) for start, end, count in actual
    ]
    assert spans == [("10 2315", "11 0015", 3), ("11 0046", "11 0046", 1)]


def test_oversized_run_from_shared_tag_links_only_streets_shared_by_two_other_runs(
    spark,
):
    oversized_run_tickets = [
        ticket(
            f"T{n}",
            time=f"{1 + n % 23:02d}{n % 60:02d}",
            address=f"1 STREET {n}",
            officer="shared",
        )
        for n in range(20_000)
    ]
    streets_by_officer = {
        "A": (1, 2),
        "B": (1, 2),
        "C": (2, 3),
        "D": (2, 3),
        "E": (4, 5),
    }
    short_run_tickets = [
        ticket(officer, address=f"9 STREET {n}", officer=officer)
        for officer, streets in streets_by_officer.items()
        for n in streets
    ]
    zones_df = patrols.build_patrol_zones(
        make_fact_df(spark, oversized_run_tickets + short_run_tickets)
    )

    assert zones_df.count() == 20_000
    assert values(
        zones_df.filter("zone_streets > 1"), "street", "zone_name", "links"
    ) == [
        ("STREET 1", "STREET 1", 1),
        ("STREET 2", "STREET 1", 2),
        ("STREET 3", "STREET 1", 1),
    ]


def test_fine_reverting_to_previous_value_starts_new_period(spark):
    fines = {"01": "30", "04": "30", "05": "40", "09": "30"}
    fact_df = make_fact_df(
        spark,
        [ticket(day=f"2023-{month}-09", fine=fine) for month, fine in fines.items()],
    )
    history = values(
        trends.build_fine_history(fact_df), "valid_from", "valid_to", "usual_fine"
    )
    periods = [(start.month, end and end.month, fine) for start, end, fine in history]
    assert periods == [(1, 5, 30), (5, 9, 40), (9, None, 30)]
