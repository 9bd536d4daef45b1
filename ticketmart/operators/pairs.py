"""Counts item pairs that frequently co-occur in the same groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ticketmart.storage.scratch import materialize

TILE_ITEMS = 1024


def find_frequent_pairs(
    memberships: DataFrame, min_groups: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that share at least ``min_groups`` groups, with the exact ``groups`` count.

    ``memberships`` holds distinct rows of ``group`` and ``item``, and should be materialized.

    Infrequent items are dropped first, and the rest are assigned IDs. Prefix filtering then excludes
    each item from its ``min_groups - 1`` largest groups, since every frequent pair must still co-occur
    in another group. The excluded groups are counted afterwards, for the candidate pairs only. Each
    group's remaining items are split into tiles of about ``tile_items``, which distributes large
    groups across tasks, and co-occurrence counts are partially aggregated before the shuffle.
    """
    unique_id = monotonically_increasing_id()
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_groups)
    )
    items = materialize(frequent_items.select("item", unique_id.alias("item_id")))
    with_item_ids = memberships.join(items, "item")
    groups = materialize(
        with_item_ids.groupBy("group")
        .count()
        .filter("count > 1")
        .withColumn("group_id", unique_id)
    )
    members = materialize(
        with_item_ids.join(groups, "group").select(
            "item_id", struct("count", "group_id").alias("rank")
        )
    )

    size_rank = row_number().over(Window.partitionBy("item_id").orderBy(desc("rank")))
    largest_groups = members.withColumn("place", size_rank).filter(
        col("place") <= min_groups
    )
    cutoffs = largest_groups.groupBy("item_id").agg(
        collect_list(when(col("place") < min_groups, col("rank.group_id"))).alias(
            "sat_out"
        ),
        F.max(when(col("place") == min_groups, col("rank"))).alias("joins_from"),
    )
    cutoffs = materialize(cutoffs.filter(isnotnull("joins_from")))
    prefix_members = (
        members.join(cutoffs, "item_id")
        .filter("rank <= joins_from")
        .select("item_id", "rank.*")
    )
    candidates = materialize(_meetings(prefix_members, tile_items))

    # Any shared group not yet counted is among the excluded groups of the item with the lower cutoff.
    for side in ("a", "b"):
        candidates = candidates.join(
            cutoffs.toDF(side, f"sat_out_{side}", f"joins_from_{side}"), side
        )
    a_has_lower_cutoff = col("joins_from_a") < col("joins_from_b")
    probes = candidates.withColumn(
        "item_id", when(a_has_lower_cutoff, col("b")).otherwise(col("a"))
    ).withColumn(
        "group_id",
        explode_outer(
            when(a_has_lower_cutoff, col("sat_out_a")).otherwise(col("sat_out_b"))
        ),
    )
    pairs = (
        probes.join(
            members.withColumn("group_id", col("rank.group_id")),
            ["item_id", "group_id"],
            "left",
        )
        .groupBy("a", "b")
        .agg((F.max("meetings") + count("rank")).alias("groups"))
        .filter(col("groups") >= min_groups)
    )
    item_pairs = pairs.join(items.toDF("x", "a"), "a").join(items.toDF("y", "b"), "b")
    return item_pairs.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b"), "groups"
    )


def _meetings(members: DataFrame, tile_items: int) -> DataFrame:
    """Count the co-occurrences of each item pair, generating every pair once per group."""
    tiles = (
        members.withColumn("tiles", ceil(col("count") / tile_items))
        .groupBy(
            "group_id", "tiles", pmod(xxhash64("item_id"), col("tiles")).alias("tile")
        )
        .agg(collect_list("item_id").alias("items"))
    )
    intra_tile_pairs = tiles.select(
        "items", posexplode("items").alias("position", "x")
    ).select("x", explode(F.slice("items", 1, col("position"))).alias("y"))

    replicated = tiles.filter("tiles > 1").withColumn(
        "other", explode(sequence(lit(0), col("tiles") - 1))
    )
    left = replicated.filter("tile < other").selectExpr(
        "group_id", "tile AS i", "other AS j", "items AS left"
    )
    right = replicated.filter("other < tile").selectExpr(
        "group_id", "other AS i", "tile AS j", "items AS right"
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode and could trigger a broadcast.
    joined_tiles = left.join(right.hint("merge"), ["group_id", "i", "j"])
    cross_tile_pairs = joined_tiles.withColumn("x", explode("left")).select(
        "x", explode("right").alias("y")
    )

    pair_keys = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return (
        intra_tile_pairs.union(cross_tile_pairs)
        .groupBy(*pair_keys)
        .agg(count("*").alias("meetings"))
    )
