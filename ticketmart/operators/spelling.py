"""Finds strings at edit distance 1 without pairwise comparisons."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    left,
    lit,
    overlay,
    sequence,
    sha2,
    substr,
    when,
    xxhash64,
)

CHUNK_CHARS = 48
# Each task sorts one entry per character; this many entries fit in task memory.
CHARS_PER_TASK = 1_000_000
_DIGEST_CHARS = 64


def delete_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based ``position`` from ``text``."""
    return overlay(text, lit(""), position, 1)


def find_single_edit_pairs(df: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Return edges ``a``, ``b`` between the ``id`` values of strings one edit apart within a ``block``.

    Each ``text`` is indexed by its own value and by all of its single-character deletion variants.
    Strings that share a variant at the same position differ by a substitution, and a string that
    equals another's variant differs from it by an insertion. Each group of matches emits an edge
    from every member to one representative, so the edge count scales with characters rather than
    pairs, while yielding the same connected components as the full set of pairs.

    Strings are split into two chunks, or more if they are long. An edit within a chunk leaves its
    prefix and suffix unchanged, so only the chunks are shuffled, keyed by that context. Variants are
    generated after the shuffle, and only for chunks that share a context. ``df`` is read twice.
    """
    text = col("text")
    start = col("start")
    width = col("width")
    # Split an intact string at the same boundaries as strings that are one character longer.
    length_offset = col("intact").cast("int")
    length = F.length(text) + length_offset
    chunks = (
        df.withColumn("intact", explode(lit([False, True])))
        .filter(length > 0)
        .withColumn("width", least(lit(chunk_chars), ceil(length / 2).cast("int")))
        .withColumn("start", explode(sequence(lit(1), length, width)))
        .select(
            "id",
            "block",
            "intact",
            length.alias("length"),
            _hash_if_long(left(text, start - 1)).alias("before"),
            substr(text, start, width - length_offset).alias("piece"),
            _hash_if_long(substr(text, start + width - length_offset)).alias("after"),
        )
    )

    total_chars = df.agg(F.sum(F.length(text))).first()[0] or 0
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_chars / CHARS_PER_TASK),
    )
    context_keys = ["block", "length", "before", "after"]
    # Position 0 represents the unmodified chunk.
    positions = when(col("intact"), lit([0])).otherwise(
        sequence(lit(1), F.length("piece"))
    )
    variant = when(col("intact"), col("piece")).otherwise(
        delete_char_at(col("piece"), col("position"))
    )
    # A leading hash key speeds up each window's sort.
    context_window = Window.partitionBy("hash", *context_keys)
    variants = (
        chunks.repartition(num_partitions, *context_keys)
        .withColumn("hash", xxhash64(*context_keys))
        .withColumn(
            "shared",
            (count("*").over(context_window) > 1)
            & ~F.min("intact").over(context_window),
        )
        .filter("shared")
        .withColumn("position", explode(positions))
        .withColumn("rest", variant)
        .withColumn("hash", xxhash64("hash", "rest"))
    )

    variant_window = Window.partitionBy("hash", *context_keys, "rest").orderBy(
        "position", "id"
    )
    running_window = variant_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    insertion_match_id = F.min(when(col("intact"), col("id"))).over(running_window)
    substitution_match_id = F.min("id").over(
        Window.partitionBy("hash", *context_keys, "rest", "position")
    )
    matches = variants.withColumn("b", insertion_match_id).withColumn(
        "b", coalesce("b", substitution_match_id)
    )
    return matches.select(col("id").alias("a"), "b").filter("a != b")


def _hash_if_long(text: Column) -> Column:
    return when(F.length(text) < _DIGEST_CHARS, text).otherwise(sha2(text, 256))
