"""Ticket analyses by address and street, including clustering of address spelling variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    isnotnull,
    lag,
    length,
    monotonically_increasing_id,
    row_number,
    struct,
    substr,
    when,
)

from ticketmart.functions.addresses import has_address, extract_house_number, street_of
from ticketmart.functions.measures import max_by_weight, money_sum
from ticketmart.operators.components import connected_components
from ticketmart.operators.lookup import salted_left_join
from ticketmart.operators.pairs import find_frequent_pairs
from ticketmart.operators.ranking import numbered
from ticketmart.operators.spelling import find_single_edit_pairs
from ticketmart.storage.scratch import materialize

TOP_ADDRESSES = 100
MIN_SHARED_VISITS = 2


def filter_tickets_with_address(fact: DataFrame) -> DataFrame:
    """Keep tickets that have an address and rename ``location2`` to ``street_address``."""
    return fact.filter(has_address()).withColumnRenamed("location2", "street_address")


def rank_top_streets_by_year(fact: DataFrame, k: int = TOP_ADDRESSES) -> DataFrame:
    """Return each year's top ``k`` addresses by ticket count, with their top code and previous year's rank."""
    year = col("infraction_year").alias("year")
    code_counts = (
        filter_tickets_with_address(fact)
        .groupBy(year, "street_address", "infraction_code")
        .count()
    )
    address_counts = code_counts.groupBy("year", "street_address").agg(
        F.sum("count").alias("tickets"),
        max_by_weight(col("infraction_code"), col("count")).alias(
            "top_infraction_code"
        ),
    )
    ranked = numbered(
        address_counts, ["year"], [desc("tickets"), col("street_address")], "rank"
    )
    previous_ranks = ranked.select(
        (col("year") + 1).alias("year"),
        "street_address",
        col("rank").alias("previous_rank"),
    )
    # Look up only the top k addresses to avoid shuffling the full ranking again.
    top_addresses = materialize(ranked.filter(col("rank") <= k))
    matched_ranks = previous_ranks.join(
        top_addresses, ["year", "street_address"], "left_semi"
    )
    return top_addresses.join(matched_ranks, ["year", "street_address"], "left").select(
        "year",
        col("rank").cast("int").alias("address_rank"),
        "street_address",
        "tickets",
        "previous_rank",
        "top_infraction_code",
    )


def compute_street_totals(fact: DataFrame) -> DataFrame:
    """Aggregate tickets and fines per street, with its most ticketed address and that address's share."""
    address_totals = (
        filter_tickets_with_address(fact)
        .groupBy("street_address")
        .agg(count("*").alias("count"), money_sum("set_fine_amount").alias("fines"))
    )
    return (
        address_totals.withColumn("street", street_of("street_address"))
        .groupBy("street")
        .agg(
            F.sum("count").alias("tickets"),
            count("street").alias("addresses"),
            money_sum("fines").alias("total_fines_cad"),
            max_by_weight(col("street_address"), col("count")).alias("top_address"),
            (F.max("count") / F.sum("count")).alias("top_address_share"),
        )
        # A filter on the street itself would be pushed down and parse the address of every row.
        .filter(col("addresses") > 0)
    )


def compute_address_revisit_gaps(tickets: DataFrame) -> DataFrame:
    """Compute each address's gaps between ticketed days and its longest streak of consecutive days.

    Duplicates do not affect the result, so the input can be staged rows or the fact table. Rows are
    deduplicated to one per address and day before the window sort.
    """
    address_days = (
        filter_tickets_with_address(tickets)
        .select("street_address", "infraction_date")
        .distinct()
    )
    date, gap = col("infraction_date"), col("gap")
    address_window = Window.partitionBy("street_address")
    date_window = address_window.orderBy(date)
    gap_window = address_window.orderBy(gap.asc_nulls_last())
    streak_start = F.max(when(~gap.eqNullSafe(1), date)).over(date_window)
    # With this many groups, ranking the gaps is several times faster than the median aggregate.
    gap_count = count(gap).over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = (2 * row_number().over(gap_window) - gap_count).between(0, 2)
    return (
        address_days.withColumn("gap", datediff(date, lag(date).over(date_window)))
        .withColumn("streak", datediff(date, streak_start) + 1)
        .withColumn("middle_gap", when(is_median_row, gap))
        .groupBy("street_address")
        .agg(
            count("*").alias("active_days"),
            F.max(date).alias("last_date"),
            avg("middle_gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("streak").alias("longest_streak_days"),
        )
    )


def compute_code_cooccurrence(
    tickets: DataFrame, min_visits: int = MIN_SHARED_VISITS
) -> DataFrame:
    """Find code pairs that co-occur in the same visit, defined as one address on one day.

    ``lift`` is the ratio of observed to expected co-occurrence under independence. The input can be
    staged rows or the fact table.
    """
    visit_key = struct("street_address", "infraction_date").alias("group")
    coded_tickets = filter_tickets_with_address(tickets).filter(
        isnotnull("infraction_code")
    )
    visit_codes = materialize(
        coded_tickets.select(visit_key, col("infraction_code").alias("item")).distinct()
    )
    visit_counts = visit_codes.groupBy("item").count()
    total_visits = visit_codes.agg(count_distinct("group")).scalar()

    pairs = find_frequent_pairs(visit_codes, min_visits).toDF(
        "code_a", "code_b", "visits_both"
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            visit_counts.toDF(f"code_{side}", f"visits_{side}"), f"code_{side}"
        )
    marginal_product = col("visits_a").cast("double") * col("visits_b")
    lift = col("visits_both").cast("double") * total_visits / marginal_product
    return pairs.select(
        "code_a", "code_b", "visits_both", "visits_a", "visits_b", lift.alias("lift")
    )


def cluster_address_spellings(fact: DataFrame) -> DataFrame:
    """Cluster addresses that share a house number and are connected by a chain of single edits.

    The canonical address of a cluster is its most ticketed member.
    """
    address_counts = (
        filter_tickets_with_address(fact)
        .groupBy("street_address")
        .agg(count("*").alias("tickets"))
    )
    addresses = materialize(
        address_counts.withColumn("node", monotonically_increasing_id())
    )
    house_number = extract_house_number("street_address")
    spellings = addresses.select(
        col("node").alias("id"),
        house_number.alias("block"),
        substr("street_address", length(house_number) + 1).alias("text"),
    )
    members = materialize(
        addresses.join(
            connected_components(find_single_edit_pairs(spellings)), "node", "left"
        ).select(
            "street_address", "tickets", coalesce("component", "node").alias("cluster")
        )
    )
    clusters = members.groupBy("cluster").agg(
        max_by_weight(col("street_address"), col("tickets")).alias("canonical_address"),
        count("*").alias("cluster_size"),
        F.sum("tickets").alias("cluster_tickets"),
    )
    enriched_members = salted_left_join(
        members, materialize(clusters), ["cluster"], "cluster_size", ["street_address"]
    )
    return enriched_members.drop("cluster")
