"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    percentile_approx,
    year,
)

from ticketmart.functions.addresses import address_or_null, has_address
from ticketmart.functions.calendar import minute_of_day, year_month
from ticketmart.operators.totals import TOTAL_LABEL

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
MAX_ITEMS_TRACKED = 3000
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
HEAVY_HITTER_SHARE = 0.005

ACTIVITY_SKETCH_SCHEMA = (
    "year int, month int, staged_rows bigint, addresses binary, officers binary"
)


def build_monthly_activity_sketches(staged: DataFrame) -> DataFrame:
    """Build monthly row counts and HyperLogLog sketches of distinct addresses and officers."""
    by_month = staged.groupBy(
        year("infraction_date").alias("year"), month("infraction_date").alias("month")
    )
    return by_month.agg(
        count("*").alias("staged_rows"),
        hll_sketch_agg(address_or_null(), HLL_PRECISION).alias("addresses"),
        hll_sketch_agg("officer_tag_number", HLL_PRECISION).alias("officers"),
    )


def estimate_distinct_activity(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct addresses and officers per month, per year and overall."""
    periods = array(
        year_month("year", "month"), format_string("%04d", "year"), lit(TOTAL_LABEL)
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("addresses"),
            hll_sketch_estimate(hll_union_agg("officers")).alias("officers"),
        )
    )


def estimate_monthly_top_code(fact: DataFrame) -> DataFrame:
    """Estimate each month's most frequent code and its ticket count."""
    by_month = fact.filter(isnotnull("infraction_code")).groupBy(
        col("infraction_year").alias("year"), col("infraction_month").alias("month")
    )
    summaries = by_month.agg(
        count("*").alias("coded_tickets"),
        F.min("infraction_code").alias("any_code"),
        get(_approx_top_k("infraction_code", 1), 0).alias("top"),
    )
    # The sketch returns no items if every count is below its error bound, so any code is a valid fallback.
    return summaries.select(
        "year",
        "month",
        "coded_tickets",
        coalesce("top.item", "any_code").alias("top_infraction_code"),
        coalesce("top.count", lit(1)).alias("estimated_tickets"),
    )


def find_heavy_hitter_addresses(staged: DataFrame) -> DataFrame:
    """Find addresses that account for at least :data:`HEAVY_HITTER_SHARE` of a year's rows with an address.

    The threshold is lowered to 75% of that share to guarantee no false negatives.
    """
    threshold = HEAVY_HITTER_SHARE * 0.75
    by_year = staged.filter(has_address()).groupBy(
        year("infraction_date").alias("year")
    )
    summaries = by_year.agg(
        count("*").alias("year_rows"),
        _approx_top_k("location2", int(2 / threshold)).alias("top"),
    )
    return summaries.select(
        "year", inline("top").alias("street_address", "estimated_rows"), "year_rows"
    ).filter(col("estimated_rows") >= threshold * col("year_rows"))


def estimate_fine_time_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate each code's fine (p50, p95) and minute-of-day (p10, p50, p90) quantiles."""
    tickets = fact.filter(isnotnull("infraction_code")).select(
        "infraction_code",
        (col("set_fine_amount") * 100).cast("bigint").alias("cents"),
        minute_of_day(col("time_of_infraction")).alias("minute"),
    )
    quantiles = tickets.groupBy("infraction_code").agg(
        count("*").alias("tickets"),
        percentile_approx("cents", [0.5, 0.95], QUANTILE_ACCURACY).alias("cents"),
        percentile_approx("minute", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
            "minutes"
        ),
    )
    return quantiles.selectExpr(
        "infraction_code",
        "tickets",
        "cast(cents[0] * 0.01BD AS decimal(10,2)) AS fine_p50",
        "cast(cents[1] * 0.01BD AS decimal(10,2)) AS fine_p95",
        "minutes[0] AS minute_p10",
        "minutes[1] AS minute_p50",
        "minutes[2] AS minute_p90",
    )


def _approx_top_k(column: str, k: int) -> Column:
    return expr(f"approx_top_k({column}, {k}, {MAX_ITEMS_TRACKED})")
