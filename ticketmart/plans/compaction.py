"""Compacts the small files created by appends to the raw table."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from ticketmart.functions.calendar import utc_date
from ticketmart.functions.measures import money_sum
from ticketmart.storage.raw_table import PARTITION_COLUMN, RawTable
from ticketmart.storage.scratch import materialize

TARGET_FILE_BYTES = 128_000_000


def compact(raw: RawTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each year partition with undersized files into date-sorted files of about the target size.

    Row data is unchanged, and compacted partitions are skipped. If interrupted, the next write finishes the job.
    Returns each year's row count, load count and fines as read back, with file counts before and after.
    """
    raw.table.read_published()
    raw.table.recover()
    before = after = materialize(file_inventory(raw))
    # Compaction reduces the total size, so another pass may lower a partition's file count further.
    while file_counts := _compute_target_file_counts(after, target_bytes):
        partition_filter = col(PARTITION_COLUMN).isin(list(file_counts))
        table = _with_stored_columns(raw).table
        table.update(
            lambda df: df.filter(partition_filter),
            arrange=partial(_repartition_by_date_range, file_counts),
        )
        raw.refresh_name()
        after = materialize(file_inventory(raw))

    summary = (
        raw.read()
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(utc_date("loaded_at")).alias("loads"),
            money_sum("set_fine_amount").alias("total_fines_cad"),
        )
    )
    summary = summary.join(
        before.select(PARTITION_COLUMN, col("files").alias("files_before")),
        PARTITION_COLUMN,
    )
    return summary.join(
        after.toDF(PARTITION_COLUMN, "files_after", "bytes_after"), PARTITION_COLUMN
    )


def file_inventory(raw: RawTable) -> DataFrame:
    """Return the number of data ``files`` and total ``bytes`` per year partition, without opening any file."""
    listing = raw.table.spark.read.format("binaryFile").load(
        raw.table.path, pathGlobFilter="*.parquet"
    )
    year = (
        regexp_extract("path", rf"/{PARTITION_COLUMN}=(-?[0-9]+)/[^/]+$", 1)
        .try_cast("int")
        .alias(PARTITION_COLUMN)
    )
    return listing.groupBy(year).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _compute_target_file_counts(
    inventory: DataFrame, target_bytes: int
) -> dict[int, int]:
    """Return the target file count for each year whose files average under half the target size."""
    return {
        year: math.ceil(total_bytes / target_bytes)
        for year, file_count, total_bytes in inventory.collect()
        if file_count > 1 + 2 * total_bytes // target_bytes
    }


def _with_stored_columns(raw: RawTable) -> RawTable:
    """Extend the schema with any extra stored columns, so a rewrite keeps the lineage some loaders add."""
    schema = raw.table.spark.read.parquet(raw.table.path, mergeSchema=True).schema
    return raw.with_columns(
        StructType(
            [field for field in schema if field.name not in raw.table.columns]
        ).toDDL()
    )


def _repartition_by_date_range(files: dict[int, int], rows: DataFrame) -> DataFrame:
    """Range-partition each year by date, one task per file. The row hash lets a skewed date span several files."""
    keys = "date_of_infraction", xxhash64(*rows.columns)
    year_dfs = [
        rows.filter(col(PARTITION_COLUMN) == year).repartitionByRange(count, *keys)
        for year, count in files.items()
    ]
    return reduce(DataFrame.union, year_dfs)
