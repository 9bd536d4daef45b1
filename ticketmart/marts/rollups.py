"""Pre-aggregated tables that reports and dashboards read instead of the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    month,
    trunc,
    when,
    year,
)

from ticketmart.functions.calendar import TIME_BUCKETS, year_month
from ticketmart.functions.measures import max_by_weight, money_sum, rounded_ratio
from ticketmart.operators.ranking import top_k
from ticketmart.storage.scratch import materialize

TOP_STREETS = 100
BUCKET_COUNT_COLUMNS = {
    bucket: f"{bucket.lower()}_ticket_count" for bucket in TIME_BUCKETS
}
_BREAKDOWN_COUNT_COLUMNS = ("weekend_ticket_count", *BUCKET_COUNT_COLUMNS.values())
_ADDITIVE_COUNT_COLUMNS = ("ticket_count", "fined_count", *_BREAKDOWN_COUNT_COLUMNS)


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Compute monthly ticket counts and fines, the subset of the monthly rollup that reports use."""
    monthly_df = (
        _rename_month_columns(fact).groupBy("year", "month").agg(*_additive_aggs())
    )
    return monthly_df.select(*_leading_columns(), *_BREAKDOWN_COUNT_COLUMNS)


def rpt_tickets_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate ticket counts, fines, distinct counts and time-of-day counts for each month with tickets.

    ``unique_streets`` counts the distinct ``location1`` qualifiers. A single scan of the fact table
    aggregates each month by code and by qualifier; the exact distinct counts, the top code and the
    totals are all derived from those small partial aggregates.
    """
    return finalize_monthly_rollup(compute_monthly_partials(fact))


def compute_monthly_partials(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate additive measures per month and ``extra_keys``, with grouping sets for code and qualifier."""
    by_code, by_qualifier = (
        ["year", "month", *extra_keys, key] for key in ("infraction_code", "location1")
    )
    return (
        _rename_month_columns(fact)
        .groupingSets([by_code, by_qualifier], *by_code, "location1")
        .agg((grouping("location1") == 1).alias("is_code_cell"), *_additive_aggs())
    )


def merge_monthly_partials(partials: DataFrame) -> DataFrame:
    """Merge finer-grained partial aggregates up to the monthly grain."""
    count_aggs = [F.sum(name).alias(name) for name in _ADDITIVE_COUNT_COLUMNS]
    grouped = partials.groupBy(
        "year", "month", "is_code_cell", "infraction_code", "location1"
    )
    return grouped.agg(
        *count_aggs, money_sum("total_fines_cad").alias("total_fines_cad")
    )


def finalize_monthly_rollup(partials: DataFrame) -> DataFrame:
    """Build the monthly rollup from the output of :func:`compute_monthly_partials`."""

    def from_code_partials(measure: str) -> Column:
        return when(col("is_code_cell"), col(measure))

    monthly_df = partials.groupBy("year", "month").agg(
        *[
            F.sum(from_code_partials(name)).alias(name)
            for name in _ADDITIVE_COUNT_COLUMNS
        ],
        money_sum(from_code_partials("total_fines_cad")).alias("total_fines_cad"),
        count("infraction_code").alias("unique_infraction_codes"),
        count("location1").alias("unique_streets"),
        max_by_weight(col("infraction_code"), col("ticket_count")).alias(
            "top_infraction_code"
        ),
    )
    return monthly_df.select(
        *_leading_columns(),
        "unique_infraction_codes",
        "unique_streets",
        *_BREAKDOWN_COUNT_COLUMNS,
        "top_infraction_code",
    )


def rpt_top_streets(locations: DataFrame, k: int = TOP_STREETS) -> DataFrame:
    """Return the ``k`` most ticketed addresses in the location dimension, summed across qualifiers."""
    addresses = (
        locations.filter(col("location2").isNotNull())
        .groupBy(col("location2").alias("street_address"))
        .agg(F.sum("ticket_count").alias("ticket_count"))
    )
    return top_k(addresses, "ticket_count", k, "street_address")


def month_code_address_cube(fact: DataFrame) -> DataFrame:
    """Build a cube of ticket counts and fines over month, code and address.

    ``rolled_up`` is a bitmask that distinguishes subtotals from null values: 4 if the month is rolled
    up, 2 for the code and 1 for the address. The fact table is aggregated once, at the finest grain.
    Subtotals without an address are derived from the much smaller month and code aggregate.
    """
    sum_aggs = F.sum("tickets").alias("tickets"), money_sum("total_fines_cad").alias(
        "total_fines_cad"
    )
    coarse_keys = ["first_day", "infraction_code"]
    base_df = materialize(
        fact.withColumn("first_day", trunc("infraction_date", "month"))
        .groupBy(*coarse_keys, "location2")
        .agg(
            count("*").alias("tickets"),
            money_sum("set_fine_amount").alias("total_fines_cad"),
        )
    )
    # Each address has at most one row per month and code. Explode into subtotal levels after the shuffle.
    level = col("rolled_up")
    by_address = (
        base_df.repartition("location2")
        .withColumn("rolled_up", explode(lit([2, 4, 6])))
        .withColumn("first_day", when(level == 2, col("first_day")))
        .withColumn("infraction_code", when(level == 4, col("infraction_code")))
        .groupBy("rolled_up", *coarse_keys, "location2")
        .agg(*sum_aggs)
    )
    coarse_cube = base_df.groupBy(coarse_keys).agg(*sum_aggs).cube(coarse_keys)
    cube = (
        base_df.withColumn("rolled_up", lit(0))
        .unionByName(by_address)
        .unionByName(
            coarse_cube.agg((2 * grouping_id() + 1).alias("rolled_up"), *sum_aggs),
            allowMissingColumns=True,
        )
    )
    month_label = year_month(year("first_day"), month("first_day"))
    return cube.select(
        col("rolled_up").cast("int"),
        when(isnotnull("first_day"), month_label).alias("year_month"),
        "infraction_code",
        "location2",
        "tickets",
        "total_fines_cad",
    )


def _rename_month_columns(fact: DataFrame) -> DataFrame:
    return fact.withColumnsRenamed(
        {"infraction_year": "year", "infraction_month": "month"}
    )


def _additive_aggs() -> list[Column]:
    bucket = col("time_of_day_bucket")
    return [
        count("*").alias("ticket_count"),
        count("set_fine_amount").alias("fined_count"),
        money_sum("set_fine_amount").alias("total_fines_cad"),
        count_if("is_weekend").alias("weekend_ticket_count"),
        *[
            count_if(bucket == name).alias(column)
            for name, column in BUCKET_COUNT_COLUMNS.items()
        ],
    ]


def _leading_columns() -> list[Column | str]:
    return [
        "year",
        "month",
        year_month("year", "month").alias("year_month"),
        "ticket_count",
        "total_fines_cad",
        rounded_ratio(col("total_fines_cad"), col("fined_count"), 2).alias(
            "avg_fine_cad"
        ),
    ]
