"""The infraction and location dimensions. Both count staged rows, including duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, lit, struct

from ticketmart.functions.keys import surrogate_key
from ticketmart.marts.fact import ticket_id
from ticketmart.operators.lookup import salted_left_join
from ticketmart.operators.ranking import numbered
from ticketmart.schemas import NATURAL_KEY

VARIANT_COLUMNS = ("infraction_description", "set_fine_amount")


def count_variants(staged: DataFrame) -> DataFrame:
    """Count each description and fine variant per code, with its first and last seen dates."""
    rows_with_code = staged.filter(col("infraction_code").isNotNull())
    return rows_with_code.groupBy("infraction_code", *VARIANT_COLUMNS).agg(
        *variant_aggs()
    )


def variant_aggs() -> list[Column]:
    """Return the aggregate expressions used by :func:`count_variants`."""
    return [
        count("*").alias("occurrence_count"),
        F.min("infraction_date").alias("first_seen_date"),
        F.max("infraction_date").alias("last_seen_date"),
    ]


def rank_code_variants(staged: DataFrame) -> DataFrame:
    """Rank each code's description and fine variants by frequency. The dimension uses rank 1."""
    variants = count_variants(staged).drop("first_seen_date", "last_seen_date")
    ranked = numbered(variants, ["infraction_code"], _variant_order(), "variant_rank")
    rank = col("variant_rank").cast("int")
    return ranked.select("infraction_code", rank, *VARIANT_COLUMNS, "occurrence_count")


def build_codes_from_variants(variants: DataFrame, total: Column) -> DataFrame:
    """Build the infraction dimension from variant counts, with the most frequent variant's ``occurrence_count``.

    ``total`` is the aggregate expression for the number of tickets per code.
    """
    codes = variants.groupBy("infraction_code").agg(
        F.min(struct(*_variant_order())).alias("usual"),
        F.max("occurrence_count").alias("occurrence_count"),
        total.alias("total_tickets"),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    )
    return codes.select(
        surrogate_key(col("infraction_code")).alias("infraction_code_id"),
        "infraction_code",
        "usual.infraction_description",
        col("usual.set_fine_amount").alias("standard_fine_amount"),
        "total_tickets",
        "first_seen_date",
        "last_seen_date",
        "occurrence_count",
    )


def dim_infraction_codes(staged: DataFrame) -> DataFrame:
    """Return one row per code with its most frequent description and fine pair, and its all-time statistics."""
    return build_codes_from_variants(
        count_variants(staged), F.sum("occurrence_count")
    ).drop("occurrence_count")


def dim_locations(staged: DataFrame) -> DataFrame:
    """Return one row per qualifier and address pair, with a surrogate key, display label and row count."""
    location_counts = (
        staged.filter(col("location1").isNotNull())
        .groupBy("location1", "location2")
        .count()
    )
    key = surrogate_key(col("location1"), coalesce("location2", lit("")))
    return location_counts.select(
        key.alias("location_key"),
        "location1",
        "location2",
        concat_ws(" at ", "location1", "location2").alias("location_display"),
        col("count").alias("ticket_count"),
    )


def ticket_star_view(
    fact: DataFrame, codes: DataFrame, locations: DataFrame
) -> DataFrame:
    """Left join every ticket to the two stored or materialized dimensions.

    The large location dimension requires a shuffle, so the ticket key and code columns are added afterwards.
    """
    code_lookup = codes.select(
        "infraction_code",
        "infraction_code_id",
        col("infraction_description").alias("standard_description"),
        "standard_fine_amount",
        "total_tickets",
    )
    with_locations = salted_left_join(
        fact, locations, ["location1", "location2"], "ticket_count", NATURAL_KEY
    )
    with_codes = salted_left_join(
        with_locations, code_lookup, ["infraction_code"], "total_tickets", NATURAL_KEY
    )
    return with_codes.select(
        ticket_id(),
        *NATURAL_KEY,
        "set_fine_amount",
        "infraction_code_id",
        "standard_description",
        "standard_fine_amount",
        (col("set_fine_amount") - col("standard_fine_amount")).alias("fine_difference"),
        "location_key",
        "location_display",
        col("ticket_count").alias("location_tickets"),
    )


def _variant_order() -> list[Column]:
    """Return ascending sort keys that put the most frequent variant first and nulls last."""
    sort_keys = [-col("occurrence_count")]
    for name in VARIANT_COLUMNS:
        sort_keys += [isnull(name), col(name)]
    return sort_keys
