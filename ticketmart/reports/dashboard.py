"""Metrics for the dashboard's filters, charts and search box.

Functions that return a ``year_filter`` column compute results for every filter value at once:
each year as a string, plus ``'all'``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collate,
    collect_list,
    concat_ws,
    contains,
    count,
    explode,
    lit,
    lower,
    make_date,
    map_from_entries,
    monthname,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    year,
    zeroifnull,
)

from ticketmart.functions.measures import MONEY_TYPE, rounded_ratio, round_amount
from ticketmart.marts.rollups import BUCKET_COUNT_COLUMNS
from ticketmart.operators.ranking import top_k
from ticketmart.operators.totals import TOTAL_LABEL, sum_with_grand_total
from ticketmart.reports.summaries import (
    TOP_VIOLATIONS,
    VIOLATION_COLUMNS,
    unpivot_time_buckets,
)

CHARTED_VIOLATIONS = 15
HOURS_PER_DAY = 24

# Heatmap cell opacity in percent: the baseline for an empty cell and the amount added at the peak count.
BASE_INTENSITY, PEAK_INTENSITY = 6, 88


def year_kpis(monthly_df: DataFrame) -> DataFrame:
    """Return the ticket count, revenue and revenue per ticket for each year filter value.

    Yearly revenue sums the monthly totals rounded to whole dollars, matching the monthly report.
    ``'all'`` uses the exact total instead, matching the headline KPIs.
    """
    measures = {
        "tickets": col("ticket_count"),
        "exact": col("total_fines_cad"),
        "shown": round_amount("total_fines_cad"),
    }
    revenue = (
        when(col("year_filter") == TOTAL_LABEL, col("exact"))
        .otherwise(col("shown"))
        .cast(MONEY_TYPE)
    )
    return sum_with_grand_total(monthly_df, "year", "year_filter", measures).select(
        "year_filter",
        "tickets",
        round_amount(revenue).alias("revenue_cad"),
        zeroifnull(rounded_ratio(revenue, col("tickets"), 2)).alias("avg_fine_cad"),
    )


def year_monthly_series(monthly_df: DataFrame) -> DataFrame:
    """Return monthly ticket counts for each year filter value, averaged across years for ``'all'``."""
    year_filter = explode(array(col("year").cast("string"), lit(TOTAL_LABEL)))
    label = monthname(make_date(lit(2000), "month", lit(1))).alias("month_label")
    avg_tickets = rounded_ratio(F.sum("ticket_count"), count("*"), 0).cast("bigint")
    by_month = monthly_df.withColumn("year_filter", year_filter).groupBy(
        "year_filter", "month", label
    )
    return by_month.agg(avg_tickets.alias("tickets"))


def time_of_day_share(monthly_df: DataFrame) -> DataFrame:
    """Return the ticket count and percentage of each time-of-day bucket within each year filter value."""
    measures = {name: col(name) for name in BUCKET_COUNT_COLUMNS.values()}
    share = rounded_ratio(100 * col("tickets"), col("timed"), 1)
    return (
        sum_with_grand_total(monthly_df, "year", "year_filter", measures)
        .select(
            "year_filter", sum(measures.values()).alias("timed"), unpivot_time_buckets()
        )
        .select("year_filter", "bucket", "tickets", share.alias("share_pct"))
    )


def year_coverage(monthly_df: DataFrame) -> DataFrame:
    """Return the year filter options, flagging years with fewer than 12 months as partial."""
    is_partial = col("months_covered") < 12
    label = concat_ws(" ", col("year").cast("string"), when(is_partial, "(partial)"))
    return (
        monthly_df.groupBy("year")
        .agg(count("*").cast("int").alias("months_covered"))
        .withColumns({"is_partial": is_partial, "year_label": label})
        .orderBy("year")
    )


def dense_heatmap(heatmap_df: DataFrame) -> DataFrame:
    """Return the ticket count and colour intensity for all 168 hours of the week.

    Hours above 23 are excluded from the output but can still set the peak used to scale intensities.
    """
    cell_key = struct("day_of_week_num", "infraction_hour")
    week_df = heatmap_df.agg(
        map_from_entries(collect_list(struct(cell_key, "tickets"))).alias("cells"),
        coalesce(F.max("tickets"), lit(1)).alias("peak"),
    )
    peak = col("peak")
    intensity_numerator = BASE_INTENSITY * peak + PEAK_INTENSITY * col("tickets")
    return (
        week_df.withColumn("day_of_week_num", explode(sequence(lit(0), lit(6))))
        .withColumn(
            "infraction_hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
        )
        .withColumn("tickets", zeroifnull(col("cells")[cell_key]))
        .withColumn("intensity", rounded_ratio(intensity_numerator, 100 * peak, 3))
        .drop("cells", "peak")
    )


def flag_modal_fine(distribution_df: DataFrame) -> DataFrame:
    """Flag the most common amount in the fine distribution, including ties."""
    max_count = distribution_df.agg(F.max("ticket_count")).scalar()
    return distribution_df.withColumn("is_modal", col("ticket_count") == max_count)


def weekday_profile(weekdays_df: DataFrame) -> DataFrame:
    """Return the day-of-week report with abbreviated labels and a weekend flag."""
    return weekdays_df.select(
        "day_of_week_num",
        substring("day_of_week_name", 1, 3).alias("day_label"),
        "tickets",
        "avg_fine",
        col("day_of_week_num").isin(0, 6).alias("is_weekend"),
    )


def top_violations(codes_df: DataFrame, k: int = CHARTED_VIOLATIONS) -> DataFrame:
    """Return the top ``k`` codes by ticket count with their rank and first and last years of use."""
    ranked_df = _collect_top_codes(codes_df, k).select(
        posexplode("codes").alias("position", "code")
    )
    return ranked_df.select(
        (col("position") + 1).alias("row_no"),
        *[f"code.{name}" for name in VIOLATION_COLUMNS],
        year("code.first_seen_date").alias("first_year"),
        year("code.last_seen_date").alias("last_year"),
    )


def search_violations(
    searches_df: DataFrame, codes_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Return the violations report rows matching each search, numbered in the requested sort order.

    Searches are case-insensitive literal substring matches on the description. Descriptions sort
    by Unicode collation, and ties keep the report's order. ``share_pct`` is a code's staged row
    count as a percentage of the total ticket count.
    """
    top_codes = _collect_top_codes(codes_df, TOP_VIOLATIONS).scalar()
    search_text = lower(coalesce("search_text", lit("")))

    def get_description(code: Column) -> Column:
        return coalesce(code["infraction_description"], lit(""))

    matching_codes = F.filter(
        "report", lambda code: contains(lower(get_description(code)), search_text)
    )
    matches_df = searches_df.withColumn("report", top_codes).select(
        "search_id",
        "sort_by",
        "sort_direction",
        posexplode(matching_codes).alias("position", "code"),
    )

    sort_by = coalesce("sort_by", lit("tickets"))
    ascending = col("sort_direction").eqNullSafe("asc")
    sort_keys = [
        when(
            sort_by == "description", collate(get_description(col("code")), "UNICODE")
        ),
        when(sort_by == "fine", col("code.standard_fine_amount")),
        when(~sort_by.isin("description", "fine"), col("code.total_tickets")),
    ]
    search_window = Window.partitionBy("search_id").orderBy(
        *[when(ascending, key).asc_nulls_first() for key in sort_keys],
        *[when(~ascending, key).desc_nulls_last() for key in sort_keys],
        "position",
    )
    total_ticket_count = monthly_df.agg(F.sum("ticket_count")).scalar()
    return matches_df.select(
        "search_id",
        row_number().over(search_window).alias("row_no"),
        *[f"code.{name}" for name in VIOLATION_COLUMNS],
    ).withColumn(
        "share_pct", rounded_ratio(100 * col("total_tickets"), total_ticket_count, 2)
    )


def _collect_top_codes(codes_df: DataFrame, k: int) -> DataFrame:
    """Return a single row with the top ``k`` codes by ticket count in a sorted ``codes`` array."""
    entry = struct(
        (-col("total_tickets")).alias("rarity"),
        "infraction_code",
        *VIOLATION_COLUMNS,
        "first_seen_date",
        "last_seen_date",
    )
    top_codes_df = top_k(codes_df, "total_tickets", k, "infraction_code")
    return top_codes_df.agg(sort_array(collect_list(entry)).alias("codes"))
