"""Build the word shingle set of each document and reduce it to the shingles shared with other documents.

A shingle unique to one document contributes to no intersection, so it only counts toward the set size.
Shingles that occur in exactly the same documents are interchangeable and are merged into one *token*,
weighted by the number of merged shingles. The resulting sets are a small fraction of the text size, and
the weights of two sets' shared tokens sum to their exact intersection size. Shingles are 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from ticketmart.llm.arrays import (
    to_list_array,
    splitmix64,
    offsets,
    duplicate_mask,
    run_start_mask,
    sorted_distinct,
    iter_text_chunks,
    to_utf8_bytes,
)
from ticketmart.llm.buckets import (
    SAMPLE_INTERVAL,
    BucketPlan,
    apply_in_buckets,
    plan_buckets,
)
from ticketmart.llm.words import Words, ngram_hashes


def summarise_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size``, 128-bit ``digest`` and load samples (``probes``)."""
    schema = "doc_id long, size long, digest binary, probes array<long>"
    return texts.mapInArrow(partial(_summarise_batches, shingle_words), schema)


def find_shared_tokens(
    texts: DataFrame, summaries: DataFrame, shingle_words: int, shingles_per_bucket: int
) -> DataFrame:
    """Return ``doc_id``, ``token``, document ``frequency`` and ``weight``, partitioned by document.

    Among documents with identical shingle sets, only the one with the smallest id is guaranteed to appear.
    """
    plan = plan_buckets(
        summaries.select(explode("probes").alias("key")), shingles_per_bucket
    )
    tokens = apply_in_buckets(
        texts,
        plan,
        records_of=partial(_build_postings, shingle_words, plan),
        apply=partial(_assign_bucket_tokens, plan),
        schema="doc_id long, token long, frequency long, weight long",
    )
    tokens_by_doc = tokens.repartition("doc_id")
    return tokens_by_doc.groupBy("doc_id", "token", "frequency").agg(
        F.sum("weight").alias("weight")
    )


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = Words.split([text.lower() for text in to_utf8_bytes(texts)])
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, shingle_words)
    return [
        (
            sorted_distinct(shingles[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def _summarise_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = _build_shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        sample_offsets = -(-offsets(sizes) // SAMPLE_INTERVAL)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "probes": to_list_array(
                    sample_offsets, np.concatenate(shingle_sets)[::SAMPLE_INTERVAL]
                ),
            }
        )


def _build_postings(
    shingle_words: int, plan: BucketPlan, chunk: pa.RecordBatch
) -> dict:
    """Build postings for each distinct set in a chunk, bucketed by shingle, or by document for hot shingles."""
    chunk = chunk.sort_by([("doc_id", "descending")])
    packed_sets = (
        shingles.tobytes()
        for shingles in _build_shingle_sets(chunk["text"], shingle_words)
    )
    min_id_by_set = dict(zip(packed_sets, chunk["doc_id"].to_pylist()))
    shingles = np.frombuffer(b"".join(min_id_by_set), np.int64)
    doc_ids = np.repeat(
        list(min_id_by_set.values()), [len(packed) // 8 for packed in min_id_by_set]
    )
    bucket_keys = np.where(plan.hot.find(shingles) >= 0, doc_ids, shingles)
    return {
        "bucket": plan.bucket_of(bucket_keys),
        "doc_id": doc_ids,
        "shingle": shingles,
    }


def _assign_bucket_tokens(plan: BucketPlan, bucket: pa.Table) -> pa.Table:
    """Assign each shared shingle a token by hashing its document ids.

    A hot shingle is its own token, because a bucket holds only some of its postings.
    """
    doc_ids = bucket["doc_id"].to_numpy()
    shingles = bucket["shingle"].to_numpy()
    indices = np.flatnonzero(duplicate_mask(shingles) | (plan.hot.find(shingles) >= 0))
    indices = indices[np.lexsort((doc_ids[indices], shingles[indices]))]
    indices = indices[run_start_mask(shingles[indices], doc_ids[indices])]
    doc_ids = doc_ids[indices]
    shingles = shingles[indices]

    run_starts = np.flatnonzero(run_start_mask(shingles))
    doc_counts = np.diff(run_starts, append=len(indices))
    tokens = np.add.reduceat(splitmix64(doc_ids), run_starts)
    frequencies = doc_counts.copy()
    hot_indices = plan.hot.find(shingles[run_starts])
    is_hot = hot_indices >= 0
    tokens[is_hot], frequencies[is_hot] = (
        shingles[run_starts[is_hot]],
        plan.hot_counts[hot_indices[is_hot]],
    )

    keys = {
        "doc_id": doc_ids,
        "token": tokens.repeat(doc_counts),
        "frequency": frequencies.repeat(doc_counts),
    }
    token_counts = (
        pa.table(keys)
        .group_by(list(keys), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return token_counts.select([*keys, "count_all"]).rename_columns([*keys, "weight"])
