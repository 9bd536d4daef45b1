"""Streaming ingestion of downloaded files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ticketmart.session import run_concurrently
from ticketmart.sources.archives import filter_files_by_id
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.sources.tolerant_csv import (
    validate_loads,
    parse_lines,
    filter_ticket_rows,
)
from ticketmart.storage.raw_table import with_load_metadata
from ticketmart.storage.scratch import temporary_table
from ticketmart.storage.tables import Table
from ticketmart.streaming.runner import start
from ticketmart.streaming.tables import StreamingTables


def start_file_ingest(
    files_df: DataFrame, tables: StreamingTables, interval: str | None = None
) -> StreamingQuery:
    """Stream downloaded files into the raw table with exactly-once semantics, validating each file separately."""
    writer = files_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: ingest_files(tables, batch_df, batch_id)
    )
    return start(writer, tables.files, interval)


def ingest_files(tables: StreamingTables, files_df: DataFrame, batch_id: int) -> None:
    """Record each file's status, append the rows from valid files and quarantine invalid files.

    Rows are staged once per query and batch ID and then moved into the table, so a replay moves only the
    remaining files. Validation results are partitioned by batch ID, so a replay overwrites them.
    """
    raw_table = tables.raw
    spark = files_df.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    staging_folder = f"{raw_table.table.staging_area}/{query_id}-{batch_id}"

    def write_batch_partition(table: Table, df: DataFrame) -> None:
        table.replace_partitions(df.withColumn("batch_id", lit(batch_id)))

    with (
        temporary_table(parse_lines(files_df, ["file_id", "url"])) as lines_df,
        temporary_table(validate_loads(lines_df, "file_id", "url")) as validation_df,
    ):
        invalid_files_df = validation_df.filter("status = 'error'").select(
            "file_id", "reason"
        )
        valid_df = prepare_raw(
            filter_ticket_rows(lines_df).join(invalid_files_df, "file_id", "left_anti")
        )
        run_concurrently(
            spark,
            lambda: raw_table.table.stage(
                with_load_metadata(valid_df, datetime.now(UTC)), staging_folder
            ),
            lambda: write_batch_partition(tables.files, validation_df),
            lambda: write_batch_partition(
                tables.quarantine, filter_files_by_id(files_df, invalid_files_df)
            ),
        )
    raw_table.publish(staging_folder)
