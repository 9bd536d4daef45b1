"""Test how often jobs shuffle, sort and write rows, which determines their I/O cost on large tables."""

import tracemalloc
from functools import partial
from io import BytesIO
from pathlib import Path

import pytest

from tests.support import make_fact_df, make_raw_df, ticket, values, write_inputs
from ticketmart.analysis.series import count_monthly_tickets
from ticketmart.learning import change_points
from ticketmart.learning.queries import enforcement_change_points
from ticketmart.marts.maintenance import (
    merge_into_fact,
    with_merge_origin,
    refresh_fact,
)
from ticketmart.marts.queries import ticket_star_view
from ticketmart.marts.rollups import month_code_address_cube
from ticketmart.marts.staging import stage_tickets
from ticketmart.operators.spelling import find_single_edit_pairs
from ticketmart.quality import checks
from ticketmart.quality.ticket_audits import find_duplicate_tickets
from ticketmart.sources.members import cut_into_blocks
from ticketmart.storage import files
from ticketmart.storage.tables import Table
from ticketmart.streaming.tables import DAY_COLUMNS, MONTH_COLUMNS, StreamingTables
from ticketmart.streaming.tickets import (
    detect_address_bursts,
    update_monthly_rollup,
    upsert_tickets,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return plan.count("- Exchange ")


def get_plan_before_first_shuffle(plan: str) -> str:
    return plan.rpartition("- Exchange ")[2].partition("\n")[2]


def test_deletion_variants_are_generated_after_single_shuffle(spark):
    texts_df = spark.createDataFrame(
        [(1, "", "ELM ST"), (2, "", "ELN ST"), (3, "", "OAK ST")],
        ["id", "block", "text"],
    )
    pairs_df = find_single_edit_pairs(texts_df)
    plan = get_executed_plan(pairs_df)
    assert count_shuffles(plan) == 1 and "overlay" not in get_plan_before_first_shuffle(
        plan
    )
    assert values(pairs_df, "a", "b") == [(2, 1)]


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plans of all table writes, keyed by table path."""
    original_writer, plans = Table._writer, {}

    def capture_write_plan(table, *args):
        writer = original_writer(table, *args)
        plans[table.path] = plans.get(table.path, "") + get_executed_plan(writer._df)
        return writer

    monkeypatch.setattr(Table, "_writer", capture_write_plan)
    return plans


def test_tickets_are_expanded_into_sliding_windows_after_shuffle(spark):
    bursts_df = detect_address_bursts(
        stage_tickets(make_raw_df(spark, [ticket(time="0010"), ticket(time="")])),
        min_tickets=1,
    )
    plan = get_executed_plan(bursts_df)
    assert count_shuffles(plan) == 1 and "Expand" not in plan
    assert [f"{start:%d %R}" for start in values(bursts_df, "window_start")] == [
        "09 23:30",
        "10 00:00",
    ]


@pytest.mark.parametrize("rebuilt", [False, True])
def test_update_interrupted_between_moves_recovers_without_loss_or_duplicates(
    spark, warehouse, monkeypatch, rebuilt
):
    table = warehouse.table("years", "n long, year int", ("year",))
    original_move = files.move
    df = spark.range(0, 4, 1, 4).selectExpr("id AS n", "2020 AS year")
    table.overwrite(df.selectExpr("n + 10 AS n", "year"))

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", move_then_fail)
        table.update(lambda _: df, rebalance=False)
    if rebuilt:
        table.overwrite(df)
    table.recover()
    assert values(table.read(), "n") == [0, 1, 2, 3]


def test_stored_keys_compress_below_their_hex_length(spark, warehouse):
    table = warehouse.table("keys", "key string")
    table.overwrite(spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS key"))
    assert (
        sum(path.stat().st_size for path in Path(table.path).glob("*.parquet"))
        < 20_000 * 22
    )


def test_merge_applies_corrections_and_records_origin_in_one_shuffle(
    spark, warehouse, written
):
    refresh_fact(
        warehouse.fact,
        make_raw_df(spark, [ticket("A"), ticket("B", code=None), ticket("B", code=0)]),
    )
    written.clear()
    target_table = with_merge_origin(warehouse.fact)
    merge_into_fact(
        target_table,
        spark.createDataFrame(
            make_fact_df(spark, [ticket("B", code=0), ticket("C")]).toArrow()
        ),
    )

    assert count_shuffles(written[target_table.path]) == 1
    assert values(target_table.read(), "tag_number_masked", "origin") == [
        ("A", "kept"),
        ("B", "replaced"),
        ("C", "inserted"),
    ]


def test_batch_upsert_shuffles_once_and_does_not_double_count(
    spark, warehouse, written
):
    tables = StreamingTables(warehouse, MONTH_COLUMNS)
    for batch_id, tags in [(0, "AB"), (1, "BC"), (1, "BC")]:
        written.clear()
        update_monthly_rollup(
            tables,
            upsert_tickets(
                tables, make_raw_df(spark, list(map(ticket, tags))), batch_id
            ),
        )
        assert count_shuffles(written[tables.tickets.path]) == 1

    stored_rows = values(
        tables.tickets.read(), "tag_number_masked", "copies", "last_batch_id"
    )
    assert stored_rows == [("A", 1, 0), ("B", 2, 1), ("C", 1, 1)]
    assert values(tables.monthly.read(), "ticket_count") == [3]


@pytest.mark.parametrize("partitions", [MONTH_COLUMNS, DAY_COLUMNS])
def test_batch_merge_and_write_share_one_sort(
    spark, warehouse, monkeypatch, partitions
):
    merged_dfs = []
    monkeypatch.setattr(
        Table,
        "update",
        lambda table, rewrite, *_: merged_dfs.append(rewrite(table.read())),
    )
    upsert_tickets(
        StreamingTables(warehouse, partitions),
        make_raw_df(spark, [ticket(), ticket("T2")]),
        0,
    )
    plan = get_executed_plan(merged_dfs[0].sortWithinPartitions(*partitions))
    assert count_shuffles(plan) == 1 and plan.count("Sort [") == 1


def test_merge_task_count_scales_with_new_and_existing_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "ticketmart.streaming.tickets.ROWS_PER_MERGE_TASK", 10, raising=False
    )
    tables = StreamingTables(warehouse, MONTH_COLUMNS)
    num_tasks = spark.sparkContext.defaultParallelism + 10
    batches = [
        [ticket(f"T{n}") for n in range(10 * num_tasks)],
        [ticket("T0", fine="20")],
    ]
    for batch_id, rows in enumerate(batches):
        update_monthly_rollup(
            tables, upsert_tickets(tables, make_raw_df(spark, rows), batch_id)
        )
        assert len(tables.tickets.read().inputFiles()) == num_tasks + batch_id
    assert values(tables.monthly.read(), "ticket_count", "total_fines_cad") == [
        (10 * num_tasks, 300 * num_tasks - 10)
    ]


def test_monthly_counts_are_expanded_into_series_after_shuffle(spark):
    schema = "infraction_code int, location2 string, month_no int, tickets long, day_bits long"
    monthly_counts_df = spark.createDataFrame(
        [(5, "1 ELM", 1, 2, 6), (None, "1 ELM", 1, 1, 8), (5, None, 1, 4, 2)], schema
    )
    streets_df = spark.createDataFrame([("1 ELM", "ELM")], ["location2", "street"])
    violations_df = spark.createDataFrame(
        [(5, "IDLING")], "infraction_code int, violation string"
    )
    series_df = change_points._aggregate_monthly_series(
        monthly_counts_df, streets_df, violations_df
    )

    assert "Expand" not in get_executed_plan(series_df)
    assert values(
        series_df, "scope", "violation", "street", "tickets", "active_days"
    ) == [
        ("street", None, "ELM", 3, 3),
        ("violation", "IDLING", None, 6, 2),
        ("violation_street", "IDLING", "ELM", 2, 2),
    ]


def get_last_shuffle_input_column(plan: str) -> str:
    """Return the name of the last column in the first shuffle's input."""
    return (
        get_plan_before_first_shuffle(plan)
        .splitlines()[0]
        .rpartition(" ")[2]
        .partition("#")[0]
    )


def test_rebuild_puts_long_string_columns_last_in_shuffle(spark, warehouse, written):
    refresh_fact(warehouse.fact, make_raw_df(spark, [ticket(), ticket("T2")]))
    assert get_last_shuffle_input_column(written[warehouse.fact.path]) == "location2"


def test_unclosed_quote_does_not_buffer_rest_of_file():
    # The malformed file is synthetic test data.
    content = b'a,b\n"open,1\n' + b"some text,2\n" * 500_000
    tracemalloc.start()
    try:
        assert all(
            block["quoting_off"]
            for block in cut_into_blocks(partial(BytesIO, content), 4096)
        )
        assert tracemalloc.get_traced_memory()[1] < len(content) / 10
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    ("text", "unclosed"),
    [('"a""b"', False), ('a"b,c""', False), ('"a""', True), ('a,"', True)],
)
def test_unclosed_quote_detection_is_independent_of_block_size(text, unclosed):
    for block_size in range(1, 10):
        blocks = cut_into_blocks(partial(BytesIO, f"h\n{text}".encode()), block_size)
        assert {block["quoting_off"] for block in blocks} == {unclosed}


def test_unique_check_compares_only_keys_with_duplicate_hashes(spark, monkeypatch):
    original_check = checks.check_unique
    compared_counts = []
    monkeypatch.setattr(
        checks,
        "check_unique",
        lambda df, keys: compared_counts.append(df.count()) or original_check(df, keys),
    )
    model_df = spark.range(1000).selectExpr(
        "if(id BETWEEN 10 AND 12, NULL, id % 998) AS key"
    )
    report = checks.run_checks(
        {"model": model_df}, {"model": {"key": ["not_null", "unique"]}}
    )
    assert values(report.results, "check_name", "failures") == [
        ("not_null", 3),
        ("unique", 2),
    ]
    assert compared_counts == [4]


def test_import_puts_long_string_columns_last_in_shuffle_and_writes_in_schema_order(
    spark, warehouse, written
):
    table = warehouse.raw.table
    warehouse.raw.import_rows(make_raw_df(spark, [ticket(), ticket("T2")]))
    assert get_last_shuffle_input_column(written[table.path]) == "location2"
    assert spark.read.parquet(table.path).columns == table.columns


def test_import_splits_single_partition_input_across_tasks(spark, warehouse):
    tags_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "md5(string(id)) AS tag_number_masked"
    )
    warehouse.raw.import_rows(
        tags_df.crossJoin(make_raw_df(spark, [ticket()]).drop("tag_number_masked"))
    )
    assert len(warehouse.raw.read().inputFiles()) > 1
    assert warehouse.raw.read().count() == 200_000


def test_change_points_deduplicate_and_aggregate_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_points, "enforcement_change_points", lambda df, _: df)
    tickets_df = enforcement_change_points(
        spark, write_inputs(tmp_path, parking_tickets_raw=[ticket(), ticket()])
    )
    monthly_counts_df = count_monthly_tickets(
        tickets_df, "infraction_code", "location2"
    )
    assert count_shuffles(get_executed_plan(monthly_counts_df)) == 1
    assert values(monthly_counts_df, "tickets") == [1]


def test_duplicates_are_found_and_compared_in_one_shuffle(spark):
    duplicates_df = find_duplicate_tickets(
        stage_tickets(make_raw_df(spark, [ticket(), ticket(fine="40"), ticket("T2")]))
    )
    plan = get_executed_plan(duplicates_df)
    assert count_shuffles(plan) == 1 and "Join" not in plan
    assert values(duplicates_df, "copies", "versions", "differing_columns") == [
        (2, 2, "set_fine_amount")
    ]


def test_star_view_computes_ticket_id_after_joins(spark, tmp_path):
    star_df = ticket_star_view(
        spark, write_inputs(tmp_path, parking_tickets_raw=[ticket(address=None)])
    )
    assert "md5" not in get_executed_plan(star_df).partition("Join")[2]
    assert values(star_df, "location_display") == ["NR"]
    assert values(star_df, "ticket_id") == values(
        make_fact_df(spark, [ticket(address=None)]), "ticket_id"
    )


def test_cube_expands_address_subtotals_after_shuffle(spark):
    cube_df = month_code_address_cube(
        make_fact_df(spark, [ticket(code=None, address=None)])
    )
    assert not [
        line
        for line in get_executed_plan(cube_df).splitlines()
        if "Expand" in line and "location2" in line
    ]
    assert values(cube_df, "rolled_up", "tickets") == [(level, 1) for level in range(8)]


def test_incremental_refresh_does_not_shuffle_ticket_ids(spark, warehouse, written):
    for tags in ("AB", "BC"):
        written.clear()
        refresh_fact(warehouse.fact, make_raw_df(spark, list(map(ticket, tags))))
    plan = written[warehouse.fact.path]
    assert count_shuffles(plan) == 1 and "md5" in plan.partition("- Exchange ")[0]
    assert values(warehouse.fact.read(), "tag_number_masked") == ["A", "B", "C"]
