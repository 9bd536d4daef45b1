"""Column profiling and drift for the raw table, and revision history for published monthly metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    month,
    trim,
    when,
    year,
    zeroifnull,
)

from ticketmart.functions.calendar import utc_date
from ticketmart.functions.measures import MONEY_TYPE, max_by_weight
from ticketmart.marts.staging import stage_tickets
from ticketmart.schemas import NATURAL_KEY, TICKET_COLUMNS
from ticketmart.storage.scratch import materialize

PROFILED_COLUMNS = [name for name in TICKET_COLUMNS if name != "date_of_infraction"]


def raw_column_profile(raw_df: DataFrame) -> DataFrame:
    """Profile each column by year: null, blank and distinct counts, most common value, and ``drift``.

    Values are compared as strings, without normalization. Drift is the total variation distance from the
    previous year: 0 for identical distributions, 1 if no values overlap, and null if that year is missing.
    """
    string_columns = [col(name).cast("string") for name in PROFILED_COLUMNS]
    values_df = raw_df.select(year("date_of_infraction").alias("year"), *string_columns)
    counts_df = materialize(
        values_df.unpivot("year", PROFILED_COLUMNS, "column_name", "value")
        .groupBy("year", "column_name", "value")
        .count()
    )
    value, count = col("value"), col("count")
    profile_df = materialize(
        counts_df.groupBy("year", "column_name").agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("nulls"),
            F.sum(when(trim(value) == "", count).otherwise(0)).alias("blanks"),
            F.count(value).alias("distinct_values"),
            max_by_weight(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )

    # Shares sum to 1 in both years, so half the sum of absolute differences equals the sum of the increases.
    def prior_year_window(*keys: str):
        return Window.partitionBy(*keys).orderBy("year").rangeBetween(-1, -1)

    shares_df = counts_df.join(profile_df, ["year", "column_name"]).withColumn(
        "share", count / col("row_count")
    )
    share_delta = col("share") - zeroifnull(
        F.max("share").over(prior_year_window("column_name", "value"))
    )
    grouped_gains = shares_df.withColumn(
        "gain", greatest(share_delta, lit(0.0))
    ).groupBy("year", "column_name")
    drift = when(F.count("*").over(prior_year_window("column_name")) > 0, col("gain"))
    joined_df = profile_df.join(
        grouped_gains.agg(F.sum("gain").alias("gain")), ["year", "column_name"]
    )
    return joined_df.select(*profile_df.columns, drift.alias("drift"))


def monthly_revisions(raw_df: DataFrame) -> DataFrame:
    """Return each month's ticket count and total fines as of every load with rows for that month.

    Loads are grouped by the UTC date of ``loaded_at``. Deduplication keeps a ticket's lowest fine so far, so
    each load's delta can be summed over its own tickets without rebuilding earlier snapshots.
    """
    ticket_loads_df = (
        stage_tickets(raw_df, "loaded_at")
        .groupBy(*NATURAL_KEY, utc_date("loaded_at").alias("load_date"))
        .agg(F.min("set_fine_amount").alias("fine"))
    )
    prior_window = (
        Window.partitionBy(*NATURAL_KEY)
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes_df = ticket_loads_df.withColumns(
        {
            "is_new": F.count("*").over(prior_window) == 0,
            "old_fine": F.min("fine").over(prior_window),
        }
    )
    is_new = col("is_new")
    old_fine = col("old_fine")
    new_fine = least("fine", "old_fine")
    load_deltas_df = changes_df.groupBy(
        year("infraction_date").alias("year"),
        month("infraction_date").alias("month"),
        "load_date",
    ).agg(
        count_if(is_new).alias("new_tickets"),
        count_if(~is_new & ~new_fine.eqNullSafe(old_fine)).alias("repriced_tickets"),
        F.sum(new_fine - zeroifnull(old_fine)).alias("added_fines"),
    )
    month_window = Window.partitionBy("year", "month")
    running_window = month_window.orderBy("load_date")
    return load_deltas_df.select(
        "year",
        "month",
        "load_date",
        F.sum("new_tickets").over(running_window).alias("ticket_count"),
        F.sum("added_fines")
        .over(running_window)
        .cast(MONEY_TYPE)
        .alias("total_fines_cad"),
        "new_tickets",
        "repriced_tickets",
        (
            F.sum("new_tickets").over(running_window)
            / F.sum("new_tickets").over(month_window)
        ).alias("completeness"),
    )
