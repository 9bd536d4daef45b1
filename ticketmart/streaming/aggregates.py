"""Stateful streaming aggregations over raw rows. Earlier rows are never reread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    grouping_id,
    isnotnull,
    isnull,
)
from pyspark.sql.streaming import StreamingQuery

from ticketmart.functions.calendar import is_clock_time, utc_date
from ticketmart.marts.dimensions import (
    VARIANT_COLUMNS,
    build_codes_from_variants,
    variant_aggs,
)
from ticketmart.marts.staging import stage_tickets
from ticketmart.streaming.runner import start
from ticketmart.streaming.tables import StreamingTables

# A row is late if it is loaded more than this many days after its infraction date.
LATE_THRESHOLD_DAYS = 31


def start_code_dimension(
    raw_df: DataFrame, tables: StreamingTables, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the infraction dimension from running counts per code and per variant.

    A micro-batch emits only the counts that changed. Counts never decrease, so a code's most frequent
    variant is either among the updates or already stored in the dimension.
    """
    keys = ["infraction_code"]
    tickets_df = stage_tickets(raw_df).filter(isnotnull("infraction_code"))
    counts_df = tickets_df.groupingSets(
        [[*keys, *VARIANT_COLUMNS], keys], *keys, *VARIANT_COLUMNS
    ).agg((grouping_id() == 0).alias("is_variant"), *variant_aggs())

    def merge_counts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        count = col("occurrence_count")
        batch_df = batch_df.withColumns(
            {
                "total_tickets": count,
                "occurrence_count": count * expr("int(is_variant)"),
            }
        )
        top_variants_df = existing_df.withColumnRenamed(
            "standard_fine_amount", "set_fine_amount"
        )
        candidates_df = batch_df.unionByName(top_variants_df, allowMissingColumns=True)
        return build_codes_from_variants(candidates_df, total=F.max("total_tickets"))

    writer = counts_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: tables.codes.update(
            lambda existing_df: merge_counts(existing_df, batch_df)
        )
    )
    return start(writer, tables.codes, interval)


def start_load_monitor(
    raw_df: DataFrame, tables: StreamingTables, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the metrics from :func:`compute_load_metrics`, one row per day."""
    writer = compute_load_metrics(raw_df).writeStream.outputMode("complete")
    return start(
        writer.foreachBatch(lambda batch_df, _: tables.loads.overwrite(batch_df)),
        tables.loads,
        interval,
    )


def compute_load_metrics(raw_df: DataFrame) -> DataFrame:
    """Count rows, nulls, invalid times and late arrivals per UTC load date, along with the maximum delay."""
    delay_days = datediff("load_date", "date_of_infraction")
    return (
        raw_df.withColumn("load_date", utc_date("loaded_at"))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("row_count"),
            count_if(isnull("tag_number_masked")).alias("null_tags"),
            count_if(isnull("infraction_code")).alias("null_codes"),
            count_if(isnull("set_fine_amount")).alias("null_fines"),
            count_if(~is_clock_time(col("time_of_infraction"))).alias("bad_times"),
            count_if(delay_days > LATE_THRESHOLD_DAYS).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
