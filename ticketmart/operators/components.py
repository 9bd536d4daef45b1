"""Connected components of an undirected graph, using only DataFrame operations."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ticketmart.storage.scratch import materialize, temporary_table

# A low-diameter component contracts to its minimum node within a few passes of one hash order.
# Only long chains need a new seed.
PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``a``, ``b`` with the representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each pass merges every node into
    the neighbour with the lowest hash, until no edges remain. This removes a constant fraction of
    the nodes regardless of graph topology, so long chains take a logarithmic number of passes.
    Self-loops and edges with a null endpoint are ignored. Intermediate tables are deleted on exit.
    """
    with ExitStack() as stack:

        def write_temp_table(df: DataFrame) -> DataFrame:
            return stack.enter_context(temporary_table(df))

        mappings = []
        edges = write_temp_table(_normalize_edges(edges))
        while not edges.isEmpty():
            mappings.append(
                write_temp_table(
                    _find_min_neighbours(edges, seed=len(mappings) // PASSES_PER_ORDER)
                )
            )
            for endpoint in ("a", "b"):
                mapped_edges = edges.withColumnRenamed(endpoint, "node").join(
                    mappings[-1], "node"
                )
                edges = mapped_edges.drop("node").withColumnRenamed("into", endpoint)
            edges = write_temp_table(_normalize_edges(edges))

        labels = edges.toDF("node", "component").limit(0)
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.withColumnRenamed("node", "into"), "into", "left"
            )
            labels = joined.select(
                "node", coalesce("component", "into").alias("component")
            )
        return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter("a != b").distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``: itself or a neighbour, whichever has the lowest hash."""
    a_is_lower = xxhash64("a", lit(seed)) <= xxhash64("b", lit(seed))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_is_lower, col("a")).otherwise(col("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(
        min_by("lower", xxhash64("lower", lit(seed))).alias("into")
    )
