"""Cluster near duplicates as the connected components of the Jaccard similarity join.

A large cluster has too many edges to enumerate, so the join runs in two passes. Each group is first
compared only with the pivots of its prefix tokens, which connects a cluster in linear work. Every
remaining candidate pair between *different* components is then verified, so no edge that could change
a cluster is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    min_by,
    struct,
    xxhash64,
)

from ticketmart.llm.jaccard_join import (
    find_candidate_pairs,
    prepare_jaccard_join,
    passes_size_and_position_filters,
)
from ticketmart.operators.components import connected_components
from ticketmart.storage.scratch import materialize


def cluster_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Cluster documents by Jaccard similarity. ``options`` are passed to :func:`prepare_jaccard_join`.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in the document's connected component. The similarity threshold is inclusive.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate rows get the same
    result. A row whose id is null, or is shared with a different shingle set, matches nothing and
    forms its own component. Other columns are ignored. Empty input yields empty output.
    """
    similarity_join = prepare_jaccard_join(documents, **options)
    members = similarity_join.sets.drop("content").withColumn("team", col("node"))
    members = materialize(
        _merge_clusters(
            members, similarity_join.verified(_generate_pivot_pairs(members))
        )
    )
    cross_cluster_edges = similarity_join.verified(find_candidate_pairs(members))
    members = _merge_clusters(
        members, cross_cluster_edges.select("team_a", "team_b").toDF("a", "b")
    )

    cluster_labels = materialize(
        members.groupBy("team").agg(F.min("node").alias("label"))
    )
    node_labels = members.join(cluster_labels, "team").select("node", "label")
    return similarity_join.membership(node_labels).withColumnRenamed(
        "representative", "component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each cluster from :func:`cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(documents, **options)
    duplicates = materialize(clusters.filter("doc_id != component_id").select("doc_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _merge_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters (``team``) connected by the edges (``a``, ``b``)."""
    joined = members.join(
        connected_components(edges).toDF("team", "merged"), "team", "left"
    )
    return joined.withColumn("team", coalesce("merged", "team")).drop("merged")


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with the leaders (smallest nodes) of its group and of two pivot groups per prefix token.

    One pivot has the largest ``reach``, so it best approximates a cluster's original document. The
    other is sampled by hash, so it comes from a cluster with probability proportional to its size.
    """
    groups = materialize(
        members.groupBy("group", "size", "prefix").agg(F.min("node").alias("leader"))
    )
    postings = groups.select("group", "size", "leader", inline("prefix")).select(
        "token", "group", struct("reach", "size", "leader").alias("own")
    )
    pivot_array = array(F.max("own"), min_by("own", xxhash64("group")))
    pivots = materialize(
        postings.groupBy("token").agg(array_distinct(pivot_array).alias("pivots"))
    )
    candidates = postings.join(pivots, "token").withColumn("pivot", explode("pivots"))
    candidate_leaders = candidates.filter(
        passes_size_and_position_filters("own", "pivot")
    ).select("group", "pivot.leader")
    candidate_leaders = candidate_leaders.union(
        groups.select("group", "leader")
    ).distinct()
    pairs = members.join(candidate_leaders, "group").filter("node != leader")
    return pairs.select(
        greatest("node", "leader").alias("a"), least("node", "leader").alias("b")
    ).distinct()
