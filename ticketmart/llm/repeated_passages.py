"""Remove passages that occur earlier in the corpus, using super-k-mer partitioning.

The method comes from k-mer counting (Li et al., 2013; Deorowicz et al., 2015). The minimiser of a
word window is its short phrase with the lowest hash. Identical windows have the same minimiser, so
they are partitioned into the same bucket. Adjacent windows usually share a minimiser and are shuffled
as one string, a super-k-mer, which cuts shuffle volume from twenty times the text size to three times.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, when, xxhash64

from ticketmart.llm.arrays import (
    to_list_array,
    merge_spans,
    offsets,
    duplicate_mask,
    run_start_mask,
    iter_text_chunks,
    to_utf8_bytes,
)
from ticketmart.llm.buckets import (
    SAMPLE_INTERVAL,
    BucketPlan,
    apply_in_buckets,
    plan_buckets,
)
from ticketmart.llm.inputs import select_id_and_text
from ticketmart.llm.words import Words, ngram_hashes
from ticketmart.storage.scratch import temporary_table

MINIMISER_WORDS = 4
_MAX_RANK = np.iinfo(np.int64).max
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 20, bucket_windows: int = 400_000
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Earlier means a smaller ``doc_id``, or an earlier start position in the same document. Words are
    split on ASCII whitespace and compared byte for byte. Windows are matched against the original input.
    ``bucket_windows`` is the approximate number of windows a task holds in memory at a time.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its whitespace preserved,
    ``n_words`` of the input, ``n_removed``, and the ``removed`` half-open spans of zero-based word indices.

    Null, empty and short texts are returned unchanged, as are rows with a null id, which are excluded
    from matching. Long texts are not truncated. Rows that share an id count as one document: neither
    precedes the other, and a span found in one is removed from all. Other columns are ignored. Empty
    input yields empty output.
    """
    spans = find_repeated_spans(documents, window_words, bucket_windows)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    # Rows with a null id get no spans. Salt their join key with the text hash to avoid skew.
    join_key = when(col("doc_id").isNull(), xxhash64("text")).otherwise(col("doc_id"))
    joined = select_id_and_text(documents).join(
        spans_by_doc.toDF("lane", "spans"), join_key == col("lane"), "left"
    )
    valid_spans = when(col("doc_id").isNotNull(), col("spans")).alias("spans")
    schema = f"doc_id long, text string, n_words long, n_removed long, removed {_SPANS_SCHEMA}"
    return joined.select("doc_id", "text", valid_spans).mapInArrow(
        _remove_spans, schema
    )


def find_repeated_spans(
    documents: DataFrame, window_words: int, bucket_windows: int
) -> DataFrame:
    """Return the word spans (``doc_id``, ``start``, ``end``) covered by repeated windows. Spans may overlap."""
    texts = select_id_and_text(documents).filter("doc_id is not null")
    phrase_words = min(MINIMISER_WORDS, window_words)
    with temporary_table(
        texts.mapInArrow(partial(_sample_phrase_hashes, phrase_words), "key long")
    ) as sampled_keys:
        plan = plan_buckets(sampled_keys, bucket_windows)

    # Sort so that a retried task builds the same chunks, since duplicates are resolved within each chunk.
    return apply_in_buckets(
        texts.sortWithinPartitions("doc_id", "text"),
        plan,
        records_of=partial(_extract_super_kmers, window_words, phrase_words, plan),
        apply=partial(_find_repeats_in_bucket, window_words),
        schema="doc_id long, start long, end long",
    )


def _sample_phrase_hashes(
    phrase_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        phrase_hashes = ngram_hashes(
            Words.split(to_utf8_bytes(chunk["text"])).hashes(), phrase_words
        )
        yield pa.record_batch({"key": phrase_hashes[::SAMPLE_INTERVAL]})


def _extract_super_kmers(
    window_words: int, phrase_words: int, plan: BucketPlan, chunk: pa.RecordBatch
) -> dict:
    """Build one super-k-mer per run of windows that share a minimiser, bucketed by that minimiser.

    Duplicates within a chunk are resolved map-side. They are emitted without text and bucketed by
    document id, so a very frequent passage is sent to its minimiser's bucket only once per chunk.
    """
    words = Words.split(
        [b" ".join(text.split()) for text in to_utf8_bytes(chunk["text"])]
    )
    rows, window_starts = words.windows(window_words)
    keys = _compute_minimisers(
        words.hashes(), window_starts, window_words, phrase_words, plan
    )
    run_starts = np.flatnonzero(run_start_mask(rows, keys))
    lengths = np.diff(run_starts, append=len(keys)) + window_words - 1
    rows = rows[run_starts]
    window_starts = window_starts[run_starts]
    keys = keys[run_starts]

    doc_ids = chunk["doc_id"].to_numpy()[rows]
    starts = window_starts - words.bounds[rows]
    super_kmers = pa.array(words.passages(window_starts, lengths), pa.binary())
    is_known_duplicate = _flag_duplicates(super_kmers, doc_ids, starts)
    return {
        "bucket": plan.bucket_of(np.where(is_known_duplicate, doc_ids, keys)),
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
        "text": pc.if_else(is_known_duplicate, b"", super_kmers),
    }


def _compute_minimisers(
    hashes: np.ndarray,
    window_starts: np.ndarray,
    window_words: int,
    phrase_words: int,
    plan: BucketPlan,
) -> np.ndarray:
    """Return each window's partition key: its lowest non-hot phrase hash, or the window hash if all are hot."""
    min_hashes = ngram_hashes(hashes, phrase_words)
    min_hashes[plan.hot.find(min_hashes) >= 0] = _MAX_RANK
    covered = 1
    num_phrases = window_words - phrase_words + 1
    while covered < num_phrases:
        step = min(covered, num_phrases - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    keys = min_hashes[window_starts]
    if (all_hot := keys == _MAX_RANK).any():
        keys[all_hot] = ngram_hashes(hashes, window_words)[window_starts[all_hot]]
    return keys


def _flag_duplicates(
    strings: pa.Array, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that have a byte-identical match earlier in (doc_id, start) order."""
    string_ids = strings.dictionary_encode().indices.to_numpy()
    order = np.lexsort((starts, doc_ids, string_ids))
    earliest = order[run_start_mask(string_ids[order])][string_ids]
    return (doc_ids != doc_ids[earliest]) | (starts != starts[earliest])


def _find_repeats_in_bucket(window_words: int, bucket: pa.Table) -> pa.Table:
    """Find a bucket's repeated spans by discarding windows with a unique hash and comparing the rest exactly."""
    doc_ids, starts, lengths = (
        bucket[column].to_numpy() for column in ("doc_id", "start", "length")
    )
    words = Words.split(to_utf8_bytes(bucket["text"]))
    rows, window_starts = words.windows(window_words)
    is_candidate = duplicate_mask(
        ngram_hashes(words.hashes(), window_words)[window_starts]
    )
    rows = rows[is_candidate]
    window_starts = window_starts[is_candidate]
    positions = starts[rows] + window_starts - words.bounds[rows]
    windows = pa.array(words.passages(window_starts, window_words), pa.large_binary())
    is_duplicate = _flag_duplicates(windows, doc_ids[rows], positions)

    is_known_duplicate = words.counts == 0
    spans = merge_spans(
        np.concatenate([doc_ids[is_known_duplicate], doc_ids[rows[is_duplicate]]]),
        np.concatenate([starts[is_known_duplicate], positions[is_duplicate]]),
        np.concatenate(
            [
                (starts + lengths)[is_known_duplicate],
                positions[is_duplicate] + window_words,
            ]
        ),
    )
    return pa.table(list(spans), names=["doc_id", "start", "end"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        texts = to_utf8_bytes(chunk["text"])
        words = Words.split(texts)
        rows = np.repeat(
            np.arange(len(texts)),
            chunk["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            field.to_numpy() for field in chunk["spans"].flatten().flatten()
        )
        ends = np.minimum(ends, words.counts[rows])
        rows, starts, ends = merge_spans(
            *(column[starts < ends] for column in (rows, starts, ends))
        )
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))

        # Remove bytes from a span's first word through its last, preserving the surrounding whitespace.
        word_offsets = words.bounds[rows]
        byte_offsets = offsets([len(text) for text in texts])[rows]
        byte_spans = (
            rows,
            words.starts[word_offsets + starts] - byte_offsets,
            words.ends[word_offsets + ends - 1] - byte_offsets,
        )
        for row in np.flatnonzero(np.diff(bounds)):
            _, byte_starts, byte_ends = (
                column[bounds[row] : bounds[row + 1]].tolist() for column in byte_spans
            )
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip([0, *byte_ends], [*byte_starts, None])
            )

        null_mask = chunk["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
                "n_words": words.counts,
                "n_removed": np.diff(offsets(ends - starts)[bounds]),
                "removed": to_list_array(
                    bounds, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
                ),
            }
        )
