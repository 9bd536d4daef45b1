"""Tests for the physical plan properties that determine job performance at scale."""

import re
from datetime import date

import pytest

from tests.support import make_raw_df, ticket, values
from ticketmart.marts import queries as marts
from ticketmart.marts.rollups import rpt_tickets_monthly
from ticketmart.operators.prefilter import build_key_prefilter
from ticketmart.reports import queries as reports
from ticketmart.sources import queries as sources
from ticketmart.sources.archives import filter_files_by_id
from ticketmart.sources.inputs import read_input
from ticketmart.storage.raw_table import filter_from_date


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan")[0]
    )


@pytest.mark.parametrize("query", [sources.prepare_raw, marts.enrich_tickets])
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(spark, sample_dir))
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        rpt_tickets_monthly(marts.read_tickets(spark, sample_dir, ["location1"]))
    )
    assert re.search(
        r"Exchange hashpartitioning\(tag.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert plan.count("FileScan") == 1


def test_reports_push_down_filters_and_prune_unused_columns(spark, sample_dir):
    plan = get_executed_plan(reports.annual_trend(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(tag_number_masked)" in plan
    assert not re.search("infraction_description|location1|province|Window", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_summary,
        reports.year_kpis,
        reports.time_of_day_share,
        reports.dense_heatmap,
    ],
)
def test_totals_and_details_share_single_scan(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query", [reports.search_violations, reports.kpi_summary, sources.years_to_load]
)
def test_queries_avoid_cross_joins(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_executed_plan(query(spark, sample_dir))
    )


def test_incremental_run_prunes_earlier_year_partitions(spark, warehouse):
    warehouse.raw.import_rows(make_raw_df(spark, [ticket()]))
    plan = get_executed_plan(filter_from_date(warehouse.raw.read(), date(2023, 2, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*partition_year#\d+ >= 2023", plan)


def test_files_are_prefiltered_by_id_before_shuffle(spark, sample_dir):
    files_df = read_input(spark, sample_dir, "source_files")
    selected_ids = values(files_df, "file_id")[5:50:7]
    ids_df = spark.createDataFrame(
        [(file_id,) for file_id in selected_ids], "file_id long"
    ).hint("merge")
    plan = get_executed_plan(filter_files_by_id(files_df, ids_df))

    assert re.search(
        r"Exchange .*\n.*Filter .*substring.*\n.*\n.*PushedFilters: .*LessThanOrEqual\(file_id",
        plan,
    )
    assert (
        values(files_df.filter(build_key_prefilter("file_id", ids_df)), "file_id")
        == selected_ids
    )
