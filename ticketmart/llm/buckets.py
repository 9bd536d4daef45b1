"""Bucketed shuffle that groups records by key when a corpus produces one record per word.

Shuffling a row per word would move many times the size of the text. Instead, keys are hashed into
evenly sized buckets, and each text chunk sends one compressed block per destination ``address``.
With more than ``FAN_OUT`` buckets, blocks would be too small to be efficient. An address then covers
a range of buckets, and each additional shuffle round narrows the range, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ticketmart.llm.arrays import (
    HashSet,
    splitmix64,
    run_start_mask,
    iter_text_chunks,
    slice_by_text_size,
)

# Maximum number of destination addresses per chunk.
FAN_OUT = 1024

# Load is estimated by sampling one key in this many. Sampling affects partitioning, never results.
SAMPLE_INTERVAL = 251
MAX_HOT_KEYS = 1 << 20
MIN_HOT_KEY_SAMPLES = 8
HOT_KEY_BUCKET_SHARE = 1 / 16
MIN_BUCKET_RECORDS = 10_000

ZSTD_LEVEL = 6
_SHUFFLE_BLOCK_SCHEMA = "address long, content binary"


@dataclass(frozen=True)
class BucketPlan:
    """The number of buckets, and the hot keys too frequent for a single bucket with their estimated counts."""

    count: int
    hot: HashSet
    hot_counts: np.ndarray

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each key."""
        return splitmix64(keys) % self.count


def plan_buckets(probes: DataFrame, capacity: int) -> BucketPlan:
    """Plan buckets of about ``capacity`` records from a materialized sample of every ``SAMPLE_INTERVAL``-th ``key``.

    The plan holds at most the ``MAX_HOT_KEYS`` most frequent keys, so it can be sent to every task
    regardless of corpus size. Omitting a hot key only makes its bucket larger.
    """
    num_records = probes.count() * SAMPLE_INTERVAL
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        1,
        math.ceil(num_records / capacity),
        min(2 * num_partitions, num_records // MIN_BUCKET_RECORDS),
    )
    min_samples = max(
        MIN_HOT_KEY_SAMPLES,
        HOT_KEY_BUCKET_SHARE * num_records / num_buckets / SAMPLE_INTERVAL,
    )
    frequent_keys = probes.groupBy("key").count().filter(col("count") >= min_samples)
    hot_keys = (
        frequent_keys.orderBy(desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )
    return BucketPlan(
        num_buckets,
        HashSet(hot_keys["key"].to_numpy()),
        hot_keys["count"].to_numpy() * SAMPLE_INTERVAL,
    )


def apply_in_buckets(
    texts: DataFrame,
    plan: BucketPlan,
    records_of: Callable[[pa.RecordBatch], dict],
    apply: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Convert text chunks to records, and call ``apply`` once per bucket with all of its records.

    ``records_of`` returns a dict of columns that includes ``bucket``. ``apply`` returns rows matching
    ``schema`` and must not depend on record order.
    """
    first_span, *remaining_spans = get_shuffle_round_spans(plan.count)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield serialize_blocks(pa.table(records_of(chunk)), first_span)

    def repartition_blocks(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_size(batch["content"]):
                yield serialize_blocks(
                    deserialize_blocks(batch["content"][row_slice]), span
                )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        result = apply(deserialize_blocks(bucket["content"]))
        # Workers are reused and would otherwise retain the memory allocated for their largest bucket.
        pa.default_memory_pool().release_unused()
        return result

    blocks = texts.mapInArrow(build_blocks, _SHUFFLE_BLOCK_SCHEMA)
    for span in remaining_spans:
        # Unlike groupBy, rebalancing can split a large bucket range across as many tasks as needed.
        rebalanced = blocks.hint("rebalance", "address").sortWithinPartitions("address")
        blocks = rebalanced.mapInArrow(
            partial(repartition_blocks, span), _SHUFFLE_BLOCK_SCHEMA
        )
    return blocks.groupBy("address").applyInArrow(process_bucket, schema)


def get_shuffle_round_spans(num_buckets: int) -> list[int]:
    """Return the number of consecutive buckets per address for each shuffle round. The last is always 1."""
    num_rounds = 1
    while FAN_OUT**num_rounds < num_buckets:
        num_rounds += 1
    fan_out = math.ceil(num_buckets ** (1 / num_rounds))
    return [fan_out**rounds_left for rounds_left in reversed(range(num_rounds))]


def serialize_blocks(records: pa.Table, span: int) -> pa.RecordBatch:
    """Serialize records into one compressed block per non-empty range of ``span`` consecutive buckets."""
    addresses = records["bucket"].to_numpy() // span
    order = np.argsort(addresses, kind="stable")
    records = records.take(order)
    addresses = addresses[order]
    starts = np.flatnonzero(run_start_mask(addresses))
    groups = map(records.slice, starts, np.diff(starts, append=len(order)))
    blocks = pa.array(map(_compress_records, groups), pa.binary())
    return pa.record_batch({"address": addresses[starts], "content": blocks})


def deserialize_blocks(blocks: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Deserialize one or more compressed blocks into a single table of records."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(block.as_py(), options=options).read_all()
        for block in blocks
    )


def _compress_records(records: pa.Table) -> bytes:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", ZSTD_LEVEL), use_threads=False
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()
