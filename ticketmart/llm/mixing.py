"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and packed into blocks with a fixed
word count. Slot ``i`` of the mix maps to the van der Corput point of ``i`` (its bit reversal) and is
assigned to the source whose interval of the cumulative targets contains that point. Every contiguous
range of slots then closely matches the target proportions, which random sampling only achieves on
average. A source's n-th slot receives its n-th block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ticketmart.llm.arrays import iter_text_chunks, slice_by_text_size, to_utf8_bytes
from ticketmart.llm.inputs import document_key
from ticketmart.llm.words import Words
from ticketmart.storage.scratch import materialize

# Number of leading bits used as the equi-join key when matching points to sources.
CELL_BITS = 12
_SEGMENT_COLUMNS = ["slot", "offset", "source", "epoch", "first_word", "n_words"]


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document segments to the slots of a mix.

    ``sources`` lists each ``source`` with its ``source_size`` and ``target``. Each row of ``pieces`` is a
    document segment: ``n_words`` words from ``first_word``, placed at word ``offset`` of the block in
    ``slot``. Slots are numbered consecutively from 0. Only a source's last block may be partial.
    """

    sized: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        doc_usage = self.sized.join(words_taken, "row", "left").fillna({"taken": 0})
        return doc_usage.join(self.sources.drop("source"), "stream").select(
            "key.doc_id", "stream.source", "size", "source_size", "target", "taken"
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the segments with their ``doc_id`` and ``text``. Sort by slot and offset to get the mix order."""
        doc_segments = self.pieces.groupBy("key", "row").agg(
            collect_list(struct(*_SEGMENT_COLUMNS)).alias("pieces")
        )
        unique_docs = documents.select(
            document_key().alias("key"), "text"
        ).dropDuplicates(["key"])
        schema = self.pieces.select(
            "key.doc_id", *_SEGMENT_COLUMNS, lit("").alias("text")
        ).schema.toNullable()
        return (
            doc_segments.join(unique_docs, "key")
            .select("key.doc_id", "text", "pieces")
            .mapInArrow(_extract_segments, schema)
        )


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialise each row's word count (``size``) and source (``stream.source``) for :func:`plan_mix`.

    Words are split on ASCII whitespace. Null and empty texts have size 0, and long texts are not
    truncated. Duplicate rows and rows with a null id count as separate documents. Other columns are ignored.
    """

    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            Words.split(to_utf8_bytes(texts[rows])).counts
            for rows in slice_by_text_size(texts)
        ]
        return pa.chunked_array(counts, pa.int64()).combine_chunks()

    doc_sizes = documents.select(
        document_key().alias("key"),
        struct(col("source").alias("source")).alias("stream"),
        arrow_udf(count_words, "long")("text").alias("size"),
    )
    return materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight.
    Each source contributes its target rounded to the nearest word, and no document is sampled more than
    ``max_epochs`` times. The mix is deterministic for given rows and ``seed``, regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and a
    source with several weights uses the highest. Empty input yields an empty mix. Only the sources table,
    with one row per weight, is ever sorted in a single partition.
    """
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, budget, max_epochs, block_words)
    )
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    blocks = _pack_blocks(doc_sizes, sources, block_words, seed)
    segments = blocks.join(_assign_block_slots(sources, num_slots), ["stream", "block"])
    return MixPlan(
        doc_sizes,
        sources,
        segments.withColumn("source", col("stream.source")).select(
            "row", "key", *_SEGMENT_COLUMNS
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute targets by water-filling: equal words per unit of weight, up to each source's cap.

    Sources are sorted in saturation order. Each yields a candidate level by assuming that the preceding
    sources are capped and the rest share the remaining budget. The true level is the maximum candidate,
    so no iterative redistribution is needed.
    """
    source_weights = weights.groupBy(
        struct(col("source").alias("source")).alias("stream")
    )
    source_weights = source_weights.agg(
        F.max("weight").cast("double").alias("weight")
    ).filter("weight > 0")
    sources = (
        doc_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "stream", "left")
    )

    cap = col("source_size") * max_epochs
    saturation_window = Window.orderBy(cap / col("weight"), "stream")
    reverse_window = Window.orderBy(desc(cap / col("weight")), desc("stream"))
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = _exclusive_running_sum(
        when(col("weight").isNotNull(), cap), saturation_window
    )
    level = (budget * F.sum("source_size").over(full_window) - capped_words) / F.sum(
        "weight"
    ).over(reverse_window)
    allocation = F.max("level").over(full_window) * col("weight")
    return (
        sources.withColumn("level", level)
        .select(
            "stream",
            "stream.source",
            "source_size",
            least(coalesce(allocation, lit(0.0)), cap).alias("target"),
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) div {block_words}"))
        .withColumn(
            "first_point",
            _exclusive_running_sum(col("blocks"), Window.orderBy("stream")),
        )
    )


def _exclusive_running_sum(value: Column, window) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _assign_block_slots(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each ``stream``.

    The first ``2 ** bits`` points are a permutation of ``range(2 ** bits)``, so every source gets exactly
    one slot per block. Points beyond the last source's interval are skipped.
    """
    bits = max(num_slots - 1, 1).bit_length()
    shift = max(bits - CELL_BITS, 0)
    reversed_bits = [
        shiftleft(getbit("id", lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    ]
    points = sources.sparkSession.range(1 << bits).select(
        sum(reversed_bits).alias("point")
    )

    start = col("first_point")
    end = col("first_point") + col("blocks")
    cells = explode(sequence(shiftright(start, shift), shiftright(end - 1, shift)))
    intervals = sources.filter("blocks > 0").select(
        "stream", "first_point", "blocks", cells.alias("cell")
    )
    candidates = points.withColumn("cell", shiftright("point", shift)).join(
        intervals, "cell"
    )
    return candidates.filter(col("point").between(start, end - 1)).select(
        "stream",
        (
            _count_earlier_points_below(end, bits)
            - _count_earlier_points_below(start, bits)
        ).alias("block"),
        _count_earlier_points_below(lit(num_slots), bits).alias("slot"),
    )


def _count_earlier_points_below(limit: Column, bits: int) -> Column:
    """Count the points below ``limit`` that precede the row's ``point`` in the sequence, without sorting.

    Each set bit of the point corresponds to an arithmetic progression of earlier points: those with the
    same lower bits and this bit unset.
    """
    counts = []
    for bit in range(bits):
        low_bits = col("point") % (1 << bit)
        num_points = shiftright(limit - low_bits + ((2 << bit) - 1), bit + 1)
        counts.append(getbit("point", lit(bit)) * num_points)
    return sum(counts)


def _pack_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack document segments into each ``block`` of each ``stream``, up to the stream's quota.

    The running total over a shuffled epoch is computed per shard, where a shard is a range of the shuffle
    hash. This spreads the largest source across all tasks and keeps results independent of the shard count.
    """
    shard_bits = (
        int(
            doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 1
    )
    needed_epochs = sequence(lit(0), expr("(quota - 1) div source_size"))
    epoch_docs = (
        doc_sizes.filter("size > 0")
        .join(
            sources.filter("quota > 0").select("stream", "source_size", "quota"),
            "stream",
        )
        .withColumn("epoch", explode(needed_epochs))
        .withColumn("lot", xxhash64("key", "epoch", lit(seed)))
        .withColumn("shard", shiftright("lot", 64 - shard_bits))
    )
    shard_keys = ["stream", "epoch", "shard"]
    shard_offset = _exclusive_running_sum(
        col("size"), Window.partitionBy("stream", "epoch").orderBy("shard")
    )
    shard_starts = (
        epoch_docs.groupBy(shard_keys)
        .agg(F.sum("size").alias("size"))
        .select(*shard_keys, shard_offset.alias("origin"))
    )
    offset_in_shard = _exclusive_running_sum(
        col("size"), Window.partitionBy(shard_keys).orderBy("lot", "key", "row")
    )

    block_start = col("block") * block_words
    segment_start = greatest("start", block_start)
    segment_end = least("end", block_start + block_words)
    return (
        epoch_docs.join(shard_starts, shard_keys)
        .withColumn(
            "start", col("epoch") * col("source_size") + col("origin") + offset_in_shard
        )
        .filter("start < quota")
        .withColumn("end", least(col("start") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
            ),
        )
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": segment_start - col("start"),
                "n_words": segment_end - segment_start,
            }
        )
    )


def _extract_segments(batches):
    for chunk in iter_text_chunks(batches):
        words = Words.split(to_utf8_bytes(chunk["text"]))
        segments = chunk["pieces"].flatten()
        rows = np.repeat(
            np.arange(len(chunk)), chunk["pieces"].value_lengths().to_numpy()
        )
        segment_starts = words.bounds[rows] + segments.field("first_word").to_numpy()
        texts = pa.array(
            words.passages(segment_starts, segments.field("n_words").to_numpy()),
            pa.binary(),
        )
        columns = [
            chunk["doc_id"].take(rows),
            *segments.flatten(),
            texts.view(pa.string()),
        ]
        yield pa.record_batch(columns, names=["doc_id", *_SEGMENT_COLUMNS, "text"])
