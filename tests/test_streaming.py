"""Streaming tests, including recovery from injected failures between writing a batch and committing it."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_csv_bytes,
    make_file_rows,
    make_input_df,
    make_raw_df,
    ticket,
    values,
)
from ticketmart.plans.build import build_marts
from ticketmart.storage.tables import Table
from ticketmart.streaming.aggregates import start_code_dimension
from ticketmart.streaming.file_ingest import start_file_ingest
from ticketmart.streaming.runner import read_parquet_stream
from ticketmart.streaming.tables import StreamingTables
from ticketmart.streaming.tickets import (
    start_ticket_upsert,
    update_address_bursts,
    update_monthly_rollup,
)


@pytest.fixture
def tables(warehouse):
    return StreamingTables(warehouse)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Write input rows and run a stream, optionally failing after the named ``Table`` method and restarting."""
    batch_ids = count()

    def run(input_df, start_query, fail_after: str | None = None):
        input_df.write.parquet(str(tmp_path / "inbox" / str(next(batch_ids))))
        stream = read_parquet_stream(spark, str(tmp_path / "inbox"), input_df.schema)
        if fail_after:
            original_write = getattr(Table, fail_after)

            def write_then_fail(*args):
                original_write(*args)
                raise OSError("connection lost")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost"
            ):
                patch.setattr(Table, fail_after, write_then_fail)
                start_query(stream).awaitTermination()
        start_query(stream).awaitTermination()

    return run


def test_upsert_is_idempotent_on_replay_and_keeps_preferred_duplicate(
    spark, tables, deliver
):
    def start_query(stream):
        return start_ticket_upsert(stream, tables, [update_monthly_rollup])

    deliver(
        make_raw_df(spark, [ticket(fine="50"), ticket("other month", "2023-04-01")]),
        start_query,
    )
    april_files = {
        path for path in tables.tickets.read().inputFiles() if "month=4" in path
    }
    deliver(
        make_raw_df(spark, [ticket(fine="20"), ticket(fine="70")]),
        start_query,
        fail_after="update",
    )

    assert values(tables.tickets.read(), "set_fine_amount", "copies") == [
        (20, 3),
        (30, 1),
    ]
    rollup = values(tables.monthly.read(), "month", "ticket_count", "total_fines_cad")
    assert rollup == [(3, 1, 20), (4, 1, 30)]
    assert april_files and april_files < set(tables.tickets.read().inputFiles())


def test_late_tickets_complete_burst_across_year_boundary(spark, tables, deliver):
    after_midnight = [ticket(f"T{n}", "2024-01-01", time="0010") for n in range(3)]
    before_midnight = [ticket(f"T{n}", "2023-12-31", time="2350") for n in range(2)]
    for rows in (
        after_midnight,
        [*before_midnight, ticket("mistyped year", "0223-01-05")],
    ):
        deliver(
            make_raw_df(spark, rows),
            lambda raw: start_ticket_upsert(raw, tables, [update_address_bursts]),
        )

    [(window_start, ticket_count)] = values(
        tables.bursts.read(), "window_start", "tickets"
    )
    assert (f"{window_start:%F %R}", ticket_count) == ("2023-12-31 23:30", 5)


def test_code_dimension_uses_most_frequent_description_across_batches(
    spark, tables, deliver
):
    for descriptions, fail_after in [("AAABB", None), ("CCCBB", "update")]:
        raw_df = make_raw_df(spark, [ticket(description=text) for text in descriptions])
        deliver(raw_df, lambda stream: start_code_dimension(stream, tables), fail_after)
    assert values(tables.codes.read(), "infraction_description", "total_tickets") == [
        ("B", 10)
    ]


@pytest.mark.parametrize("step", ["replace_partitions", "stage", "publish"])
def test_ingests_files_exactly_once_and_quarantines_corrupt_files(
    spark, tables, deliver, step
):
    files = make_file_rows(
        {
            "a.csv": make_csv_bytes("20230101"),
            "b.csv": make_csv_bytes("20230102"),
            "cut.zip": b"PK",
        }
    )
    for rows, fail_after in [(files[:1], None), (files[1:], step)]:
        files_df = make_input_df(spark, "source_files", rows)
        deliver(files_df, lambda stream: start_file_ingest(stream, tables), fail_after)

    assert values(tables.raw.read(), "file_id") == [1, 2]
    assert values(tables.files.read(), "file_id", "status") == [
        (1, "ok"),
        (2, "ok"),
        (3, "error"),
    ]
    assert values(tables.quarantine.read(), "content", "reason") == [
        (b"PK", "an archive cannot be unpacked")
    ]


def test_marts_include_streamed_and_batch_loaded_rows(
    spark, warehouse, tables, deliver
):
    warehouse.raw.import_rows(
        make_raw_df(spark, [ticket("T0", "2023-01-01"), ticket("batch only")])
    )
    files_df = make_input_df(
        spark,
        "source_files",
        make_file_rows({"a.csv": make_csv_bytes("20230101", "20240101")}),
    )
    deliver(files_df, lambda stream: start_file_ingest(stream, tables))

    assert warehouse.raw.read().count() == 4
    assert values(build_marts(warehouse)["fact_tickets"], "tag_number_masked") == [
        "T0",
        "T1",
        "batch only",
    ]


def test_late_row_rewrites_only_its_day_partition(spark, tables, deliver):
    def start_query(stream):
        return start_ticket_upsert(stream, tables, [update_monthly_rollup])

    deliver(
        make_raw_df(
            spark, [ticket(day=f"2023-03-{day}", code=day % 2) for day in range(10, 20)]
        ),
        start_query,
    )
    files_before = set(tables.tickets.read().inputFiles())
    deliver(make_raw_df(spark, [ticket("late", "2023-03-12", code=1)]), start_query)

    [rewritten_file] = files_before - set(tables.tickets.read().inputFiles())
    assert "infraction_day=12" in rewritten_file
    metric_columns = "ticket_count", "unique_infraction_codes", "top_infraction_code"
    assert values(tables.monthly.read(), *metric_columns) == [(11, 2, 1)]


def test_state_partitions_apply_to_stream_without_changing_session_config(
    spark, tables, tmp_path
):
    raw_df = make_raw_df(spark, [ticket()])
    raw_df.write.parquet(str(tmp_path / "inbox"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "inbox"), raw_df.schema, state_partitions=3
    )
    query = start_code_dimension(stream, tables)
    query.awaitTermination()

    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
