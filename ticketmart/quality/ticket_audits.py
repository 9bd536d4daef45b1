"""Audits of duplicates, corrections and late-arriving rows between the raw and fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    month,
    struct,
    when,
    year,
)

from ticketmart.functions.calendar import extract_hour, utc_date
from ticketmart.functions.text import concat_matching_names
from ticketmart.marts.fact import repartition_by_date, dedupe_tickets
from ticketmart.marts.staging import stage_tickets, standardize
from ticketmart.schemas import NATURAL_KEY, STAGED_COLUMNS, DEDUPE_ORDER
from ticketmart.storage.raw_table import YearReplacement, filter_by_years
from ticketmart.storage.scratch import materialize

# Columns that can differ between duplicates of a ticket, in reporting order.
_ATTRIBUTES = sorted(DEDUPE_ORDER)


def find_duplicate_tickets(staged_df: DataFrame) -> DataFrame:
    """Return tickets with duplicate rows and the columns in which those rows differ."""

    def has_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    counts_df = repartition_by_date(staged_df).withColumn(
        "copies", count("*").over(Window.partitionBy(*NATURAL_KEY))
    )
    versions_df = counts_df.filter(col("copies") > 1).groupBy(*STAGED_COLUMNS).count()
    return versions_df.groupBy(*NATURAL_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        concat_matching_names({name: has_conflict(name) for name in _ATTRIBUTES}).alias(
            "differing_columns"
        ),
        F.min("set_fine_amount").alias("min_fine"),
        F.max("set_fine_amount").alias("max_fine"),
    )


def layer_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Return monthly row counts for each layer and report to reconcile their totals."""
    tickets_df = (
        standardize(raw_df)
        .groupBy(*NATURAL_KEY)
        .agg(
            count("*").alias("copies"),
            count("location1").alias("located"),
            F.min("set_fine_amount").alias("fine"),
        )
    )
    has_tag = isnotnull("tag_number_masked")
    row_count = col("copies")

    def sum_if(value: Column, condition: Column = has_tag) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    by_month = tickets_df.groupBy(
        year("infraction_date").alias("year"), month("infraction_date").alias("month")
    )
    return by_month.agg(
        F.sum(row_count).alias("raw_rows"),
        sum_if(row_count, ~has_tag).alias("untagged_rows"),
        sum_if(row_count).alias("staged_rows"),
        sum_if(row_count - 1).alias("duplicate_rows"),
        count_if(has_tag).alias("fact_rows"),
        sum_if(row_count, has_tag & isnotnull("infraction_code")).alias(
            "code_dim_rows"
        ),
        sum_if(col("located")).alias("location_dim_rows"),
        count_if(has_tag & extract_hour(col("time_of_infraction")).isNotNull()).alias(
            "heatmap_tickets"
        ),
        count_if(has_tag & (col("fine") > 0)).alias("fined_tickets"),
    )


def republished_year_diff(raw_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the tickets that replacing years with the cleaned batches would add, remove or change."""
    replacement = YearReplacement.of(batches_df)
    existing_df = filter_by_years(raw_df, replacement.touched_years)
    return diff_tickets(
        stage_tickets(existing_df), stage_tickets(replacement.preview(existing_df))
    )


def diff_tickets(old_staged_df: DataFrame, new_staged_df: DataFrame) -> DataFrame:
    """Deduplicate two sets of staged rows and return the added, removed and changed tickets."""

    def prepare_for_diff(staged_df: DataFrame, alias: str) -> DataFrame:
        return dedupe_tickets(staged_df).select(
            "tag_number_masked",
            struct(*NATURAL_KEY).alias("ticket"),
            struct(*_ATTRIBUTES).alias(alias),
        )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in _ATTRIBUTES}
    )
    return (
        prepare_for_diff(old_staged_df, "old")
        .join(
            prepare_for_diff(new_staged_df, "new"),
            ["tag_number_masked", "ticket"],
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "ticket.*",
            change_type.alias("change_type"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            old["set_fine_amount"].alias("old_fine"),
            new["set_fine_amount"].alias("new_fine"),
        )
    )


def incremental_missed_tickets(raw_df: DataFrame) -> DataFrame:
    """Return the tickets that incremental fact table updates after each daily load would miss.

    A load's watermark is the latest infraction date across all earlier loads. Watermarks never
    decrease, so a ticket is permanently missed if it predates the watermark of its first load.
    """
    staged_df = stage_tickets(raw_df, "loaded_at").withColumn(
        "load_date", utc_date("loaded_at")
    )
    # One row per calendar day regardless of data volume, so a single-partition window is safe.
    loads_df = staged_df.groupBy("load_date").agg(
        F.max("infraction_date").alias("latest")
    )
    prior_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks_df = loads_df.select(
        col("load_date").alias("first_load_date"),
        F.max("latest").over(prior_window).alias("mark_date"),
    )
    days_behind = datediff("mark_date", "infraction_date")
    return (
        staged_df.groupBy(*NATURAL_KEY)
        .agg(F.min("load_date").alias("first_load_date"))
        .join(materialize(watermarks_df), "first_load_date")
        .filter(days_behind > 0)
        .select(
            *NATURAL_KEY,
            "first_load_date",
            "mark_date",
            days_behind.alias("days_behind")
        )
    )


def lookback_coverage(missed_df: DataFrame) -> DataFrame:
    """Count the missed tickets that an incremental update would capture for each lookback period in days."""
    counts_df = missed_df.groupBy(col("days_behind").alias("lookback_days")).count()
    running_window = Window.orderBy("lookback_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    captured = F.sum("count").over(running_window)
    total = F.sum("count").over(full_window)
    return counts_df.select(
        "lookback_days",
        captured.alias("tickets_caught"),
        (total - captured).alias("tickets_still_missed"),
        (captured / total).alias("caught_share"),
    )
