"""Top-k selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from ticketmart.storage.scratch import materialize


def top_k(df: DataFrame, measure: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows, ordered by ``measure`` descending and then ``tiebreaker`` ascending."""
    return df.orderBy(desc(measure), tiebreaker).limit(k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, treating null keys as equal.

    Spark plans this filter as a window group limit on both sides of the shuffle, so even a skewed
    group shuffles at most one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def numbered(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group, scaling to groups of any size.

    A ``row_number`` window would sort each group in a single task. Instead, a global sort
    range-partitions the group across tasks, and each row number is the position within the partition
    plus the group's row count in earlier partitions. ``order_by`` must leave no ties.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    ).withColumn("_group", struct(lit(0).alias("_any"), *keys))
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(
            "_group", "_slice", (running_count - col("_last_place")).alias("_offset")
        )
    )
    row_number = col("_place") + col("_offset")
    return sorted_df.join(offsets, ["_group", "_slice"], "left").select(
        *df.columns, row_number.alias(output_column)
    )
