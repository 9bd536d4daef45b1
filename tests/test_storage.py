"""Tests for table storage: which partitions a write modifies and how interrupted writes recover."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    assert_same_rows,
    make_fact_df,
    make_input_df,
    make_raw_df,
    make_batch_row,
    ticket,
    values,
)
from ticketmart.marts.maintenance import (
    get_high_water_mark,
    merge_into_fact,
    refresh_fact,
)
from ticketmart.plans.compaction import compact, file_inventory
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.storage import files, scratch
from ticketmart.storage.tables import Table


def list_partition_files(table: Table, year: int) -> set[str]:
    return {path for path in table.read().inputFiles() if f"year={year}/" in path}


def test_replace_years_writes_only_affected_partitions(spark, warehouse):
    raw = warehouse.raw
    raw.import_rows(
        make_raw_df(spark, [ticket(day=date(year, 5, 5)) for year in range(2019, 2023)])
    )
    files_2019 = list_partition_files(raw.table, 2019)
    files_2020 = list_partition_files(raw.table, 2020)
    dates = {2021: "20201231", 2022: "20220101"}
    batches = [
        make_batch_row(year, date_of_infraction=day) for year, day in dates.items()
    ]

    loaded_at = raw.replace_years(
        prepare_raw(make_input_df(spark, "ticket_batches", batches))
    )

    stored = values(raw.read(), "partition_year", "loaded_at")
    assert stored == [(2019, NOON), (2020, NOON), (2020, loaded_at), (2022, loaded_at)]
    assert raw.years() == [2019, 2020, 2022]
    assert list_partition_files(raw.table, 2019) == files_2019
    assert list_partition_files(raw.table, 2020) > files_2020


def test_publish_retry_completes_partial_new_partition_without_overwriting(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("years", "n long, year int", ("year",))
    original_move = files.move

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped")

    with table.staging_folder() as folder:
        spark.range(0, 3, 1, 3).selectExpr("id AS n", "2020 AS year").write.parquet(
            folder, "append", "year"
        )
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(files, "move", move_then_fail)
            table.publish(folder, [2020])
        table.publish(folder, [2020])
        table.publish(folder, [2020])
    assert values(table.read_published(), "n") == [0, 1, 2]


def test_stored_files_are_sorted(spark, warehouse):
    raw_df = make_raw_df(
        spark, [ticket(f"T{n}", date(2022 + n % 2, 12 - n % 12, 1)) for n in range(100)]
    )
    warehouse.raw.import_rows(raw_df)
    refresh_fact(warehouse.fact, raw_df)

    for table in (warehouse.raw.table, warehouse.fact):
        assert table.partition_values() == [2022, 2023]
        for uri in table.read().inputFiles():
            stored = pq.ParquetFile(urlparse(uri).path).read(list(table.sort_by))
            assert stored == stored.sort_by(
                [(name, "ascending") for name in table.sort_by]
            )


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    table = warehouse.table("skewed", "text string, year int", ("year",))
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "md5(string(id)) AS text", "int(id > 0) AS year"
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        table.overwrite(skewed_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert (
        len(list_partition_files(table, 0)) == 1
        and len(list_partition_files(table, 1)) >= 4
    )


@pytest.fixture
def stored_fact(spark, warehouse):
    rows = [
        ticket("old", "2022-01-01"),
        ticket("early", "2023-01-01"),
        ticket("last", "2023-03-10"),
    ]
    refresh_fact(warehouse.fact, make_raw_df(spark, rows))
    return warehouse.fact


@pytest.fixture
def later_raw(spark):
    return make_raw_df(
        spark,
        [
            ticket("late", "2023-03-09"),
            ticket("last", "2023-03-10", fine="99"),
            ticket("new", "2024-01-01"),
        ],
    )


EXPECTED_MERGED_ROWS = [("early", 30), ("last", 99), ("new", 30), ("old", 30)]


def test_incremental_refresh_starts_at_high_water_mark_and_is_idempotent(
    stored_fact, later_raw
):
    files_2022 = list_partition_files(stored_fact, 2022)
    for _ in range(2):
        refresh_fact(stored_fact, later_raw)
        assert (
            values(stored_fact.read(), "tag_number_masked", "set_fine_amount")
            == EXPECTED_MERGED_ROWS
        )
    assert list_partition_files(stored_fact, 2022) == files_2022
    assert get_high_water_mark(stored_fact) == date(2024, 1, 1)


def test_lookback_loads_late_arriving_rows_and_full_refresh_applies_deletes(
    stored_fact, later_raw
):
    refresh_fact(stored_fact, later_raw, lookback_days=1)
    assert values(stored_fact.read(), "tag_number_masked") == [
        "early",
        "last",
        "late",
        "new",
        "old",
    ]
    refresh_fact(stored_fact, later_raw, full_refresh=True)
    assert values(stored_fact.read(), "tag_number_masked") == ["last", "late", "new"]


def test_merge_accepts_corrections_with_mistyped_years(spark, stored_fact):
    batch_df = make_fact_df(
        spark, [ticket("ancient", "0223-01-05"), ticket("distant", "9999-12-31")]
    )
    assert merge_into_fact(stored_fact, batch_df) == [223, 9999]
    assert values(stored_fact.read(), "tag_number_masked") == [
        "ancient",
        "distant",
        "early",
        "last",
        "old",
    ]


def test_partition_lost_during_commit_is_recovered(stored_fact, later_raw, monkeypatch):
    def truncate_partition_and_exit(table, df, **_):
        df.limit(0).drop("infraction_year").write.parquet(
            f"{table.path}/infraction_year=2023", "overwrite"
        )
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Table, "_publish", truncate_partition_and_exit)
        refresh_fact(stored_fact, later_raw)
    assert values(stored_fact.read(), "tag_number_masked") == ["old"]

    refresh_fact(stored_fact, later_raw)
    assert (
        values(stored_fact.read(), "tag_number_masked", "set_fine_amount")
        == EXPECTED_MERGED_ROWS
    )

    stored_fact.update(lambda df: df.withColumn("province", lit("HB")))
    stored_fact.recover()
    assert set(values(stored_fact.read(), "province")) == {"HB"}


def test_failed_update_transform_leaves_table_unchanged(stored_fact):
    rows_before = stored_fact.read().toArrow()
    with pytest.raises(Exception, match="made-up fault"):
        stored_fact.update(
            lambda df: df.filter("assert_true(false, 'made-up fault') IS NULL")
        )
    stored_fact.recover()
    assert_same_rows(stored_fact.read(), rows_before)


def test_temp_folder_cleanup_preserves_existing_files(spark, tmp_path):
    (tmp_path / "precious").touch()
    with files.own_folder(spark, str(tmp_path)) as folder:
        Path(folder, "scratch").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_compaction_preserves_data_after_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    raw = warehouse.raw.with_columns("file_name string")
    for load in range(3):
        raw.append(
            make_raw_df(spark, [ticket(day=date(2023, 9 - load, 1))] * 2).withColumn(
                "file_name", lit("a.csv")
            )
        )
    warehouse.raw.import_rows(
        make_raw_df(spark, [ticket(day="2022-01-01"), ticket(None)])
    )
    rows_before = raw.read().toArrow()
    files_2022 = list_partition_files(raw.table, 2022)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_publish", lambda *_, **__: 1 / 0)
        compact(warehouse.raw)
    assert values(
        compact(warehouse.raw), "partition_year", "row_count", "files_after"
    ) == [(2022, 1, 1), (2023, 7, 1)]
    assert_same_rows(raw.read(), rows_before)
    assert list_partition_files(raw.table, 2022) == files_2022

    compacted_files = list_partition_files(raw.table, 2023)
    compact(warehouse.raw)
    assert list_partition_files(raw.table, 2023) == compacted_files


def test_compaction_splits_large_partition_by_date_range(spark, warehouse):
    for load in range(8):
        rows = [
            ticket(f"T{load}-{n}", date(2023, 1 + n % 12, 1 + n % 28))
            for n in range(2000)
        ]
        warehouse.raw.import_rows(make_raw_df(spark, rows))
    size = file_inventory(warehouse.raw).first()["bytes"]

    assert values(
        compact(warehouse.raw, size // 2 + 1),
        "row_count",
        "files_before",
        "files_after",
    ) == [(16000, 8, 2)]
    paths = [urlparse(uri).path for uri in warehouse.raw.read().inputFiles()]
    first, second = sorted(
        pq.ParquetFile(path).read()["date_of_infraction"].to_pylist() for path in paths
    )
    assert first + second == sorted(first + second)


def test_failed_overwrite_preserves_existing_file(spark, tmp_path):
    target = tmp_path / "report.csv"
    for content in (b"older", b"old"):
        files.concatenate_files(spark, content, [], str(target))
    with pytest.raises(Exception, match="missing"):
        files.concatenate_files(spark, b"new", [str(tmp_path / "missing")], str(target))
    assert target.read_bytes() == b"old" and files.list_names(spark, str(tmp_path)) == [
        "report.csv"
    ]
