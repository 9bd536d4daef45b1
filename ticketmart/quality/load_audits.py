"""Audits of the raw table's partitions and the effect of loading the pending batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from ticketmart.functions.coercion import parse_amount, parse_compact_date, parse_int
from ticketmart.functions.measures import max_by_weight
from ticketmart.operators.totals import sum_with_grand_total

_PARSERS = {
    "date_of_infraction": parse_compact_date,
    "infraction_code": parse_int,
    "set_fine_amount": parse_amount,
    "time_of_infraction": parse_int,
}


def partition_inventory(raw_df: DataFrame) -> DataFrame:
    """Return the row count, date range and latest load time of each year partition."""
    partitions_df = raw_df.groupBy(
        F.year("date_of_infraction").alias("partition_year")
    ).agg(
        count("*").alias("row_count"),
        F.min("date_of_infraction").alias("first_date"),
        F.max("date_of_infraction").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return partitions_df.orderBy("partition_year")


def load_audit(batches_df: DataFrame) -> DataFrame:
    """Count unparsed rows by load outcome for each ``source_year``, with an ``'all'`` grand total.

    Rows with a missing or invalid date are dropped, and the rest are loaded. Loaded rows include
    those dated outside their batch's year and those with a null tag, which staging filters out.
    """
    is_untagged = isnull("tag_number_masked").alias("untagged")
    counts_df = batches_df.groupBy(
        "source_year", "date_of_infraction", is_untagged
    ).count()
    year = F.year(parse_compact_date(col("date_of_infraction")))
    row_count = col("count")
    measures = {
        "rows_read": row_count,
        "rows_dropped": when(year.isNull(), row_count),
        "rows_loaded": when(year.isNotNull(), row_count),
        "rows_other_year": when(year != col("source_year"), row_count),
        "rows_untagged": when(year.isNotNull() & col("untagged"), row_count),
    }
    return sum_with_grand_total(counts_df, "source_year", "batch", measures)


def coercion_losses(batches_df: DataFrame) -> DataFrame:
    """Return null, parsed and invalid counts and the most common invalid value per year and typed column.

    Values are grouped first so that each distinct value is parsed only once.
    """
    value_counts_df = (
        batches_df.unpivot("source_year", list(_PARSERS), "column_name", "value")
        .groupBy("source_year", "column_name", "value")
        .count()
    )
    value, row_count = col("value"), col("count")
    parse_status = when(value.isNull(), "missing")
    for name, parse in _PARSERS.items():
        parse_status = parse_status.when(
            (col("column_name") == name) & parse(value).isNotNull(), "parsed"
        )
    return (
        value_counts_df.withColumn("fate", parse_status.otherwise("junk"))
        .groupBy("source_year", "column_name")
        .agg(
            *[
                F.sum(when(col("fate") == status, row_count).otherwise(0)).alias(status)
                for status in ("missing", "parsed", "junk")
            ],
            max_by_weight(when(col("fate") == "junk", value), row_count).alias(
                "top_junk"
            ),
        )
    )
