"""The ten standard reports, each in the order it is exported in.

``monthly`` is the monthly rollup, ``codes`` the infraction dimension and ``fact`` the ticket fact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from ticketmart.functions.measures import money_sum, rounded_ratio, round_amount
from ticketmart.marts.rollups import BUCKET_COUNT_COLUMNS
from ticketmart.operators.ranking import top_k

TOP_VIOLATIONS = 100
VIOLATION_COLUMNS = ("infraction_description", "standard_fine_amount", "total_tickets")


def kpi_summary(monthly: DataFrame, codes: DataFrame) -> DataFrame:
    """One row of headline figures. The average is per ticket, whether it has a fine or not."""
    return monthly.agg(*_kpi_columns()).withColumn(
        "unique_violation_types", codes.agg(count("*")).scalar()
    )


def kpi_summary_from_fact(fact: DataFrame) -> DataFrame:
    """The :func:`kpi_summary` of a fully refreshed fact, in one pass and without the other models."""
    by_code = fact.groupBy("infraction_code").agg(
        count("*").alias("ticket_count"),
        money_sum("set_fine_amount").alias("total_fines_cad"),
    )
    return by_code.agg(
        *_kpi_columns(), count("infraction_code").alias("unique_violation_types")
    )


def _kpi_columns() -> list[Column]:
    tickets = F.sum("ticket_count")
    revenue = money_sum("total_fines_cad")
    return [
        zeroifnull(tickets).alias("total_tickets"),
        round_amount(revenue).alias("total_revenue_cad"),
        rounded_ratio(revenue, tickets, 2).alias("avg_fine_cad"),
    ]


def annual_trend(monthly: DataFrame) -> DataFrame:
    """Tickets and revenue per year."""
    years = monthly.groupBy("year").agg(
        F.sum("ticket_count").alias("tickets"),
        round_amount(money_sum("total_fines_cad")).alias("revenue_cad"),
    )
    return years.orderBy("year")


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """The monthly series of tickets, revenue without cents, and time-of-day counts."""
    return monthly.select(
        "year",
        "month",
        "year_month",
        "ticket_count",
        round_amount("total_fines_cad").alias("total_fines_cad"),
        "avg_fine_cad",
        *BUCKET_COUNT_COLUMNS.values(),
        "weekend_ticket_count",
    ).orderBy("year", "month")


def monthly_seasonality(monthly: DataFrame) -> DataFrame:
    """Tickets per calendar month: the mean over the years that have the month, and the total."""
    months = monthly.groupBy("month").agg(
        rounded_ratio(F.sum("ticket_count"), count("*"), 0).alias(
            "avg_monthly_tickets"
        ),
        F.sum("ticket_count").alias("total_tickets"),
    )
    return months.orderBy("month")


def time_of_day_split(monthly: DataFrame) -> DataFrame:
    """Tickets in each of the four parts of the day."""
    totals = monthly.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in BUCKET_COUNT_COLUMNS.values()]
    )
    return totals.select(unpivot_time_buckets())


def unpivot_time_buckets() -> Column:
    """Generator: a ``bucket`` and ``tickets`` row for each of the four time-of-day counts."""
    pairs = [
        struct(lit(bucket).alias("bucket"), col(name).alias("tickets"))
        for bucket, name in BUCKET_COUNT_COLUMNS.items()
    ]
    return inline(array(*pairs))


def violations(codes: DataFrame, k: int = TOP_VIOLATIONS) -> DataFrame:
    """The ``k`` most used codes, shown by their usual description and fine."""
    leading = top_k(codes, "total_tickets", k, "infraction_code")
    return leading.select(*VIOLATION_COLUMNS, "first_seen_date", "last_seen_date")


def fine_distribution(fact: DataFrame) -> DataFrame:
    """Tickets at each fine above zero."""
    fined = fact.filter(col("set_fine_amount") > 0)
    counts = fined.groupBy("set_fine_amount").agg(count("*").alias("ticket_count"))
    return counts.orderBy("set_fine_amount")


def hour_day_heatmap(fact: DataFrame) -> DataFrame:
    """Tickets per weekday and hour as written, so hours above 23 have rows of their own."""
    return (
        fact.filter(isnotnull("infraction_hour"))
        .groupBy("day_of_week_num", "day_of_week_name", "infraction_hour")
        .agg(count("*").alias("tickets"))
        .orderBy("day_of_week_num", "infraction_hour")
    )


def day_of_week(fact: DataFrame) -> DataFrame:
    """Tickets per weekday, and the mean of the fines that are known."""
    mean_fine = rounded_ratio(F.sum("set_fine_amount"), count("set_fine_amount"), 2)
    return (
        fact.groupBy("day_of_week_num", "day_of_week_name")
        .agg(count("*").alias("tickets"), mean_fine.alias("avg_fine"))
        .orderBy("day_of_week_num")
    )


def top_streets(streets: DataFrame) -> DataFrame:
    """The stored ranking of addresses, busiest first."""
    return streets.orderBy(desc("ticket_count"), "street_address")
