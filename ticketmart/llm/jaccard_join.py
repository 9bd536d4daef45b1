"""An exact Jaccard self-join over word shingles: the grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must have overlapping prefixes. Sets
with the same size and prefix get the same result from every filter, so they are filtered as one
group. Only the group pairs that pass are expanded into member pairs and verified.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from ticketmart.llm.inputs import select_id_and_text
from ticketmart.llm.shingle_sets import find_shared_tokens, summarise_sets
from ticketmart.storage.scratch import materialize

# Target rows per salt when spreading a prefix token's groups, or a group's members, across tasks.
SALT_GROUP_SIZE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for the join by :func:`prepare_jaccard_join`, as three materialized tables.

    ``rows`` holds the ``digest`` of each document's set. ``originals`` holds each distinct set's ``digest``
    and ``node``, the smallest document id with that set. ``sets`` holds the nodes that could be similar
    to another, with their ``size``, ``content``, ``prefix`` and ``group``.
    """

    rows: DataFrame
    originals: DataFrame
    sets: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets as nodes ``a`` < ``b``.

        ``shared`` and ``united`` are the intersection and union sizes. Identical sets are not paired;
        see :meth:`membership`. The output is quadratic in the size of a near-duplicate cluster, so
        compute clusters instead when the individual pairs are not needed.
        """
        members = self.sets.drop("content")
        salt_counts = materialize(
            members.groupBy("group").agg(
                ceil(count("*") / SALT_GROUP_SIZE).alias("lanes")
            )
        )
        salted_key = xxhash64("group", pmod(xxhash64("node"), "lanes"))
        members = materialize(
            members.join(salt_counts, "group").withColumn("team", salted_key)
        )
        components = members.select("team", "node")
        internal_pairs = (
            components.toDF("team", "a")
            .join(components.toDF("team", "b"), "team")
            .filter("a < b")
        )
        pairs = (
            find_candidate_pairs(members)
            .select("a", "b")
            .union(internal_pairs.drop("team"))
        )
        return self.verified(
            pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        )

    def membership(self, labels: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (its set's node) for each input row.

        Nodes present in ``labels`` (``node``, ``label``) are represented by their label instead.
        """
        nodes = self.originals.select("digest", "node")
        if labels is not None:
            nodes = nodes.join(labels, "node", "left").select(
                "digest", coalesce("label", "node").alias("node")
            )
        representative = when(col("takes_part"), col("node")).otherwise(col("doc_id"))
        return self.rows.join(nodes, "digest", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            representative.alias("representative"),
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``a``, ``b`` that meet the similarity threshold.

        Adds the intersection size as ``shared`` and the union size as ``united``.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        joined = pairs
        contents = self.sets.select("node", "size", "content")
        for side in ("b", "a"):
            joined = joined.join(
                contents.toDF(side, f"size_{side}", f"content_{side}"), side
            )
        return (
            joined.withColumn(
                "shared", arrow_udf(_count_overlaps, "long")("content_a", "content_b")
            )
            .withColumn("united", col("size_a") + col("size_b") - col("shared"))
            .filter(col("shared") * denominator >= col("united") * numerator)
            .select(*pairs.columns, "shared", "united")
        )


def prepare_jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    bucket_shingles: int = 1_500_000,
) -> JaccardJoin:
    """Prepare a self-join of documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. The threshold is inclusive.
    ``bucket_shingles`` is the approximate number of shingles that a task holds at a time.

    Null and empty texts match nothing, and long texts are not truncated. Duplicate rows get the same
    result. A row whose id is null, or is shared with a different set, matches nothing and is its own
    representative. Other columns are ignored. Empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_id_and_text(documents)
    summaries = materialize(summarise_sets(texts, shingle_words))
    ambiguous_ids = materialize(
        summaries.groupBy("doc_id")
        .agg((F.min("digest") != F.max("digest")).alias("unfit"))
        .filter("unfit")
    )
    is_eligible = expr("doc_id is not null and unfit is null and size > 0")
    rows = summaries.join(ambiguous_ids, "doc_id", "left").withColumn(
        "takes_part", is_eligible
    )
    distinct_sets = materialize(
        rows.filter("takes_part")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("node"))
    )

    texts = texts.filter("doc_id is not null").join(
        ambiguous_ids, "doc_id", "left_anti"
    )
    tokens = find_shared_tokens(texts, summaries, shingle_words, bucket_shingles)
    sets = materialize(_group_sets_by_prefix(tokens, distinct_sets, exact_threshold))
    return JaccardJoin(rows, distinct_sets, sets, exact_threshold)


def find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Find node pairs ``a``, ``b`` in different components (``team_a``, ``team_b``) whose groups pass the filters.

    ``members`` is a materialized table of sets. Its ``team`` column identifies a component whose members
    need not be compared with each other. A ``cell`` is the subset of a group within one component. A
    token's largest component is excluded from the probe side, so it is never joined with itself.
    """
    subgroups = members.select("group", "team", "size", "prefix").distinct()
    postings = subgroups.select("group", "team", "size", inline("prefix"))
    postings = materialize(
        postings.join(materialize(_find_cross_component_tokens(postings)), "token")
        .filter("size <= longest_reach and reach >= least_size")
        .select(
            "token",
            "lanes",
            "largest",
            struct("group", "team", "size", "reach").alias("cell"),
        )
    )
    probes = postings.filter("cell.team != largest").select(
        "token",
        explode(sequence(lit(0), col("lanes") - 1)).alias("lane"),
        col("cell").alias("probe"),
    )
    salted_postings = postings.withColumn("lane", pmod(xxhash64("cell"), "lanes"))
    pairs = (
        probes.join(salted_postings, ["token", "lane"])
        .filter("cell.team = largest or probe.team < cell.team")
        .filter(passes_size_and_position_filters("probe", "cell"))
        .select(least("probe", "cell").alias("a"), greatest("probe", "cell").alias("b"))
        .select("a.group", "a.team", "b.group", "b.team")
        .toDF("group_a", "team_a", "group_b", "team_b")
        .distinct()
    )
    for side in ("a", "b"):
        join_keys = [f"group_{side}", f"team_{side}"]
        pairs = pairs.join(
            members.select("group", "team", "node").toDF(*join_keys, side), join_keys
        )
    return pairs.select("a", "b", "team_a", "team_b")


def passes_size_and_position_filters(left: str, right: str) -> Column:
    """Build the size and positional filter for two struct columns with a ``size`` and a shared token's ``reach``."""
    return expr(f"{left}.size <= {right}.reach and {right}.size <= {left}.reach")


def _group_sets_by_prefix(
    tokens: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sets with a shared prefix token: ``node``, ``size``, ``content``, ``prefix``, ``group``.

    The overlap of two sets is bounded by the size of either suffix starting at their first shared
    token. A token's ``reach`` is the largest size of the other set for which that bound still meets
    the threshold, so it encodes both the size filter and the positional filter in one number.
    """
    numerator, denominator = threshold.as_integer_ratio()
    frequency_window = Window.partitionBy("node").orderBy(
        desc("frequency"), desc("token")
    )
    with_sizes = tokens.withColumnRenamed("doc_id", "node").join(
        distinct_sets.select("node", "size"), "node"
    )
    ranked = with_sizes.withColumn("rest", F.sum("weight").over(frequency_window))
    entry = struct(
        "token",
        expr(f"rest * {numerator + denominator} div {numerator} - size").alias("reach"),
    )
    in_prefix = col("rest") * denominator >= col("size") * numerator
    sets = ranked.groupBy("node", "size").agg(
        collect_list(struct("token", "weight")).alias("content"),
        sort_array(collect_list(when(in_prefix, entry))).alias("prefix"),
    )
    group_key = unhex(md5(to_json(struct("size", "prefix"))))
    return sets.filter(size("prefix") > 0).withColumn("group", group_key)


def _find_cross_component_tokens(postings: DataFrame) -> DataFrame:
    """Find prefix tokens that span multiple components, with their ``largest`` component and filter bounds."""
    component_stats = postings.groupBy("token", "team").agg(
        count("*").alias("cells"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    token_stats = component_stats.groupBy("token").agg(
        count("*").alias("teams"),
        max_by("team", "cells").alias("largest"),
        ceil(F.sum("cells") / SALT_GROUP_SIZE).alias("lanes"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("longest_reach"),
    )
    return token_stats.filter("teams > 1")


def _count_overlaps(left: pa.Array, right: pa.Array) -> pa.Array:
    sides = []
    for contents in (left, right):
        tokens, weights = (field.to_numpy() for field in contents.flatten().flatten())
        end_offsets = np.cumsum(contents.value_lengths().to_numpy())
        sides.append(
            zip(np.split(tokens, end_offsets)[:-1], np.split(weights, end_offsets))
        )
    overlaps = [
        weights[np.isin(tokens, other_tokens, assume_unique=True, kind="sort")].sum()
        for (tokens, weights), (other_tokens, _) in zip(*sides)
    ]
    return pa.array(overlaps, pa.int64())
