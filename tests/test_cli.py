"""Test the CLI jobs and the end-to-end monthly pipeline."""

import json
from datetime import date

import pytest
from tests.support import (
    make_csv_bytes,
    make_file_rows,
    make_catalog_response,
    make_raw_df,
    make_response_rows,
    ticket,
    values,
    write_inputs,
)
from ticketmart.cli import main
from ticketmart.plans import queries
from ticketmart.streaming.tables import StreamingTables


def test_pipeline_runs_end_to_end_from_downloads_to_dashboard(
    spark, warehouse, tmp_path
):
    downloads_dir = write_inputs(
        tmp_path,
        source_files=make_file_rows({"2023": make_csv_bytes("20230101", "20230102")}),
        catalog_responses=make_response_rows(
            make_catalog_response("2023", "2022 never downloaded")
        ),
    )
    exports_dir = tmp_path / "exports"

    def run_job(job, *options):
        return main([job, warehouse.root, *options], spark)

    assert run_job("ingest", "--downloads", downloads_dir, "--full-refresh") == 1
    assert (
        run_job(
            "refresh",
            "--downloads",
            downloads_dir,
            "--exports",
            str(exports_dir),
            "--run-date=2023-06-01",
        )
        == 0
    )
    assert (
        exports_dir / "annual_trend.csv"
    ).read_text() == "year,tickets,revenue_cad\n2023,2,60.00\n"
    assert (
        json.loads((exports_dir / "dashboard.json").read_text())["kpi"]["total_tickets"]
        == 2
    )

    warehouse.raw.import_rows(make_raw_df(spark, [ticket(code=None), ticket(code=0)]))
    assert [
        run_job("build"),
        run_job("check"),
        run_job("dashboard", "--exports", str(exports_dir)),
    ] == [0, 1, 0]
    assert (
        json.loads((exports_dir / "dashboard.json").read_text())["kpi"]["total_tickets"]
        == 4
    )
    assert (
        spark.table("enrich_tickets").count()
        == spark.table("fact_tickets").count()
        == 4
    )
    assert [
        run_job("compact"),
        run_job("query", "--sql", "SELECT * FROM parking_staging.stage_tickets"),
    ] == [0, 0]
    assert values(warehouse.summaries.read().select("figures.overall"), "overall") == [
        "fail",
        "pass",
    ]
    check_history_df = warehouse.check_results.read()
    assert check_history_df.count() == 44
    assert values(
        check_history_df.filter("NOT passed"), "column_name", "check_name"
    ) == [("ticket_id", "unique")]


@pytest.mark.parametrize("job", ["build", "check", "export"])
def test_missing_warehouse_raises_without_creating_files(spark, tmp_path, job):
    options = ["--exports", str(tmp_path)] if job == "export" else []
    with pytest.raises(FileNotFoundError):
        main([job, str(tmp_path / "typo"), *options], spark)
    assert not list(tmp_path.iterdir())


def test_stream_rows_command_runs_all_streams(spark, warehouse, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    make_raw_df(spark, [ticket(f"T{n}") for n in range(5)]).coalesce(2).write.parquet(
        inbox_dir
    )

    assert (
        main(
            [
                "stream-rows",
                warehouse.root,
                "--inbox",
                inbox_dir,
                "--max-batch-bytes=1",
            ],
            spark,
        )
        == 0
    )

    tables = StreamingTables(warehouse)
    assert values(tables.monthly.read(), "ticket_count") == [5]
    assert values(tables.codes.read(), "total_tickets") == [5]
    assert set(values(tables.tickets.read(), "last_batch_id")) == {0, 1}
    assert values(tables.bursts.read(), "tickets") == [5, 5]
    assert values(tables.loads.read(), "load_date", "late_rows") == [
        (date(2024, 1, 1), 5)
    ]
