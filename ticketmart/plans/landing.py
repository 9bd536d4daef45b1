"""Ingests a landing folder of CSV and ZIP files that has no catalogue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from ticketmart.functions.measures import money_sum
from ticketmart.session import run_concurrently
from ticketmart.sources.cleaning import prepare_raw
from ticketmart.sources.tolerant_csv import (
    validate_loads,
    parse_lines,
    filter_ticket_rows,
)
from ticketmart.storage.files import list_input_paths
from ticketmart.storage.raw_table import PARTITION_COLUMN
from ticketmart.storage.scratch import temporary_table
from ticketmart.storage.tables import Table
from ticketmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-empty files into the schema used for downloads, keyed by ``file_name``."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            substring_index("path", "/", -1).alias("file_name"),
            col("path").alias("url"),
            lit(None).cast("string").alias("file_format"),
            "content",
        )
    )


def ingest_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Load the folder into a warehouse's empty raw table, and return row counts and fines per file and year.

    Each row is stored with its ``file_name``. A file that yields no rows does not fail the load;
    it is recorded with the reason in the table returned by :func:`get_unloaded_files_table`.
    """
    spark = warehouse.spark
    raw = warehouse.raw.with_columns("file_name string")
    if raw.table.partition_values():
        raise FileExistsError(
            f"{raw.table.path} has been loaded already; a second load would double rows"
        )
    files = read_landing_folder(spark, folder)
    # The scan skips zero-byte files, so take the full set of names from its file listing.
    encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    file_names = list_input_paths(files).select(
        url_decode(encoded_name).alias("file_name")
    )

    with temporary_table(parse_lines(files, ["file_name"])) as lines:
        reason = (
            when(isnull("status"), "the file is empty")
            .when(col("status") == "error", col("reason"))
            .when(col("status") == "skipped", "the file holds no rows")
            .otherwise("no row has a valid date")
        )
        unloaded_files = (
            file_names.join(validate_loads(lines, "file_name"), "file_name", "left")
            .filter(zeroifnull("rows_loaded") == 0)
            .withColumn("reason", reason)
        )
        run_concurrently(
            spark,
            lambda: raw.append(prepare_raw(filter_ticket_rows(lines))),
            lambda: get_unloaded_files_table(warehouse).overwrite(unloaded_files),
        )

    if reason_counts := dict(
        get_unloaded_files_table(warehouse).read().groupBy("reason").count().collect()
    ):
        logger.warning(
            "Files in %s that gave no rows, by reason: %s", folder, reason_counts
        )
    return (
        raw.read()
        .groupBy("file_name", PARTITION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            money_sum("set_fine_amount").alias("total_fines_cad"),
        )
    )


def get_unloaded_files_table(warehouse: Warehouse) -> Table:
    """Return the table of files that yielded no rows in the latest :func:`ingest_folder` run."""
    return warehouse.table("unloaded_files", "file_name string, reason string")
