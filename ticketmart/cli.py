"""Command-line interface: ``python -m ticketmart <job> ...``. Exits with 1 if a year's load or a check fails."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmart.marts.models import read_published_models
from ticketmart.plans.build import build_marts, model_inventory
from ticketmart.plans.compaction import TARGET_FILE_BYTES, compact
from ticketmart.plans.ingest import ingest
from ticketmart.plans.landing import ingest_folder
from ticketmart.plans.publish import register_models
from ticketmart.plans.refresh import monthly_refresh
from ticketmart.quality.checks import record_checks
from ticketmart.reports.document import write_dashboard_document
from ticketmart.reports.export import export_reports
from ticketmart.schemas import RAW_SCHEMA
from ticketmart.session import build_session
from ticketmart.sources.inputs import INPUT_SCHEMAS, read_input
from ticketmart.storage.warehouse import Warehouse
from ticketmart.streaming.aggregates import start_code_dimension, start_load_monitor
from ticketmart.streaming.file_ingest import start_file_ingest
from ticketmart.streaming.runner import await_all, read_parquet_stream
from ticketmart.streaming.tables import StreamingTables
from ticketmart.streaming.tickets import (
    start_ticket_upsert,
    update_address_bursts,
    update_monthly_rollup,
)

SCHEMA_PREFIX = "parking"

_OPTIONS = {
    "--downloads": {
        "required": True,
        "help": "folder with catalog_responses.parquet and source_files.parquet",
    },
    "--folder": {"required": True, "help": "folder of CSV and ZIP files"},
    "--exports": {"required": True, "help": "folder of the exported reports"},
    "--years": {"help": "comma-separated years to load"},
    "--run-date": {"type": date.fromisoformat, "help": "YYYY-MM-DD; today by default"},
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "days before the fact's end to process again",
    },
    "--inbox": {"required": True, "help": "folder in which Parquet files arrive"},
    "--interval": {
        "help": "such as '5 minutes', to keep running; by default, catch up and stop"
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "most input to take in one batch; by default, all there is",
    },
    "--state-partitions": {
        "type": int,
        "help": "of the running counts; fixed at a stream's first start",
    },
    "--target-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "size of a merged file",
    },
    "--sql": {
        "required": True,
        "help": f"such as 'SELECT * FROM {SCHEMA_PREFIX}_marts.rpt_top_streets'",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "redo everything, not just the latest data",
    },
}


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load downloaded files into the raw table by year."""
    downloads = _read_downloads(warehouse, args)
    report = ingest(warehouse, *downloads, args.run_date, args.years, args.full_refresh)
    return not report.failures


def _ingest_folder(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load a folder of files into a new raw table."""
    ingest_folder(warehouse, args.folder).show(truncate=False)
    return True


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Compact the raw table's small files."""
    compact(warehouse.raw, args.target_bytes).show(100, truncate=False)
    return True


def _query(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Show the first hundred rows of a SQL query on the published models."""
    register_models(Warehouse(warehouse.spark, warehouse.root, SCHEMA_PREFIX))
    warehouse.spark.sql(args.sql).show(100, truncate=False)
    return True


def _build(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Update the fact table and rebuild the dimensions and rollups."""
    models = build_marts(
        warehouse, full_refresh=args.full_refresh, lookback_days=args.lookback_days
    )
    model_inventory(models).show(truncate=False)
    return True


def _check(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the not-null and uniqueness checks on the published models."""
    return record_checks(read_published_models(warehouse), warehouse).passed


def _export(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Export the ten reports as CSV files."""
    export_reports(read_published_models(warehouse), args.exports)
    return True


def _dashboard(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Export the reports and assemble the dashboard's JSON document from them."""
    _export(warehouse, args)
    print(write_dashboard_document(warehouse.spark, args.exports))
    return True


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the monthly refresh: ingest, build, check, export and write the dashboard document."""
    downloads = _read_downloads(warehouse, args)
    return monthly_refresh(
        warehouse, *downloads, args.exports, args.run_date, args.full_refresh
    ).succeeded


def _stream_rows(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Stream raw rows into the live tickets, rollup, bursts, code dimension and load metrics."""
    raw_stream = read_parquet_stream(
        warehouse.spark, args.inbox, RAW_SCHEMA, args.max_batch_bytes
    )
    agg_stream = read_parquet_stream(
        warehouse.spark,
        args.inbox,
        RAW_SCHEMA,
        args.max_batch_bytes,
        args.state_partitions,
    )
    tables = StreamingTables(warehouse)
    downstream_updates = [update_monthly_rollup, update_address_bursts]
    await_all(
        start_ticket_upsert(raw_stream, tables, downstream_updates, args.interval),
        start_code_dimension(agg_stream, tables, args.interval),
        start_load_monitor(agg_stream, tables, args.interval),
    )
    return True


def _stream_files(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Stream downloaded files into the raw table, appending each file's rows only once."""
    file_stream = read_parquet_stream(
        warehouse.spark, args.inbox, INPUT_SCHEMAS["source_files"], args.max_batch_bytes
    )
    await_all(start_file_ingest(file_stream, StreamingTables(warehouse), args.interval))
    return True


def _read_downloads(warehouse: Warehouse, args: argparse.Namespace) -> list[DataFrame]:
    table_names = ("catalog_responses", "source_files")
    return [read_input(warehouse.spark, args.downloads, name) for name in table_names]


_JOBS = {
    "ingest": (_ingest, ["--downloads", "--years", "--run-date", "--full-refresh"]),
    "ingest-folder": (_ingest_folder, ["--folder"]),
    "compact": (_compact, ["--target-bytes"]),
    "query": (_query, ["--sql"]),
    "build": (_build, ["--lookback-days", "--full-refresh"]),
    "check": (_check, []),
    "export": (_export, ["--exports"]),
    "dashboard": (_dashboard, ["--exports"]),
    "refresh": (_refresh, ["--downloads", "--exports", "--run-date", "--full-refresh"]),
    "stream-rows": (
        _stream_rows,
        ["--inbox", "--interval", "--max-batch-bytes", "--state-partitions"],
    ),
    "stream-files": (_stream_files, ["--inbox", "--interval", "--max-batch-bytes"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code. Builds a session with the recommended settings if none is given."""
    parser = argparse.ArgumentParser(
        "ticketmart", description="Parking-ticket warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, options) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument("warehouse", help="folder of the warehouse")
        for option in options:
            job_parser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("ticketmart").setLevel(logging.INFO)
    return (
        0 if args.run(Warehouse(spark or build_session(), args.warehouse), args) else 1
    )
