"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. Any text span that contains
enough of that set must contain one of its few rarest shingles, called the prefix (Chaudhuri, Ganti
and Kaushik, 2006), so documents are joined on prefix shingles only. The offset of a match aligns
the window with the document; if the window is within bounds, the words are compared.

Windows, frequencies and prefixes stay distributed across the executors. Only size-bounded Bloom
filters are sent to every task, to discard most document shingles before the joins.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from ticketmart.llm import arrays
from ticketmart.llm.arrays import iter_text_chunks, to_utf8_bytes
from ticketmart.llm.inputs import document_key, select_id_and_text
from ticketmart.llm.words import Words, build_char_classes, ngram_hashes
from ticketmart.storage.scratch import materialize, temporary_table

ALPHANUMERIC = build_char_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
SHINGLE_WORDS = 3
MAX_BATCH_ROWS = 20_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the words in each document that fall within a match of a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    A window is ``window_words`` consecutive words of an item (``item_id``, ``text``), or the whole item
    if it is shorter. It matches where at least a ``containment`` fraction of its shingles appear at their
    expected offsets; 1 requires an exact match. Documents are scanned twice, regardless of benchmark size.
    Each Bloom filter uses at most ``block_bytes``; a smaller filter only lets more shingles into the joins.

    Returns one row per input row: ``doc_id``, the text ``fingerprint``, ``n_words``, ``n_hit``, the
    zero-based word indices ``hit_words``, the sorted ``item_ids`` as strings, and ``contaminated``, which
    is true when at least one word and at least ``min_hit_percent`` percent of the words are flagged.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents and those
    without an ID are evaluated independently. Duplicate items count once, and an item without an ID
    flags words but is not listed. Other columns are ignored. An empty benchmark produces no matches.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    texts = select_id_and_text(documents).select(document_key().alias("key"), "text")
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, containment)
    )
    counts_by_size = dict(
        windows.groupBy("shingle_words").agg(F.sum(F.size("shingles"))).collect()
    )
    sizes = list(counts_by_size)
    filter_bytes = min(block_bytes, 2 * sum(counts_by_size.values()))

    shingles = windows.select(
        "window", "width", posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = _count_corpus_shingles(
        texts, _ShingleBloomFilter(shingles, filter_bytes), sizes
    )
    postings = materialize(
        _select_prefix_shingles(shingles, frequencies).join(
            windows.drop("shingles", "item_ids"), "window"
        )
    )
    with temporary_table(
        _scan_candidate_shingles(
            texts, _ShingleBloomFilter(postings, filter_bytes), sizes, window_words
        )
    ) as candidates:
        hits = materialize(
            _aggregate_hits(
                materialize(_verify_prefix_matches(candidates, postings)), windows
            )
        )
        word_counts = materialize(
            candidates.filter("n_words is not null").select("key", "n_words")
        )

    array_columns = {
        column: coalesce(column, array()) for column in ("hit_words", "item_ids")
    }
    doc_hits = word_counts.join(hits, "key", "left").withColumns(array_columns)
    n_hit = F.size("hit_words").cast("long")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    return doc_hits.select(
        "key.*",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array("hit_words").alias("hit_words"),
        sort_array("item_ids").alias("item_ids"),
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    contaminated = find_contamination(documents, benchmark, **options).filter(
        "contaminated"
    )
    contaminated_keys = materialize(
        contaminated.select(struct("doc_id", "fingerprint").alias("key"))
    )
    return documents.join(
        contaminated_keys, document_key() == contaminated_keys["key"], "left_anti"
    )


class _ShingleBloomFilter:
    """A blocked Bloom filter over the ``shingle`` column. Each shingle sets three bits in one 64-bit cell."""

    SHIFTS = (40, 46, 52)

    def __init__(self, shingles: DataFrame, max_bytes: int):
        self.cells = np.zeros(1 << max(max_bytes.bit_length() - 4, 0), np.int64)
        cell = col("shingle").bitwiseAND(len(self.cells) - 1).alias("cell")
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in self.SHIFTS
            )
        )
        cell_masks = shingles.groupBy(cell).agg(bit_or(bitmask).alias("bits")).toArrow()
        self.cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def passing(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles that pass the filter, which may include false positives."""
        indices = np.arange(len(shingles))
        cells = self.cells[shingles & (len(self.cells) - 1)]
        for shift in self.SHIFTS:
            passed = np.flatnonzero((cells >> ((shingles >> shift) & 63)) & 1)
            indices = indices[passed]
            cells = cells[passed]
            shingles = shingles[passed]
        return indices


def _tokenize(texts: pa.Array) -> Words:
    return Words.split([text.lower() for text in to_utf8_bytes(texts)], ALPHANUMERIC)


def _iter_column_batches(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), MAX_BATCH_ROWS):
        yield [column[start : start + MAX_BATCH_ROWS] for column in columns]


def _slices_to_list_array(
    values: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return arrays.to_list_array(
        arrays.offsets(ends - starts),
        values.take(arrays.concat_ranges(starts, ends - starts)),
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return each distinct ``window`` with its item IDs, required shingle count (``needed``) and prefix ``width``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = _tokenize(chunk["text"])
            hashes = words.hashes()
            tokens = words.to_arrow().cast(pa.binary())
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                size = min(SHINGLE_WORDS, length)
                shingles = pa.array(ngram_hashes(hashes, size))
                window_rows, window_starts = words.windows(length)
                length_mask = lengths[window_rows] == length
                for row_indices, starts in _iter_column_batches(
                    window_rows[length_mask], window_starts[length_mask]
                ):
                    yield pa.record_batch(
                        {
                            "item_id": chunk["item_id"].take(row_indices),
                            "words": _slices_to_list_array(
                                tokens, starts, starts + length
                            ),
                            "shingles": _slices_to_list_array(
                                shingles, starts, starts + length - size + 1
                            ),
                        }
                    )

    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    windows = items.mapInArrow(
        extract_windows, "item_id string, words array<binary>, shingles array<long>"
    )
    min_overlap = greatest(
        lit(1), ceil(F.round(F.size("shingles") * float(containment), 9))
    ).cast("int")
    window_columns = {
        "window": monotonically_increasing_id(),
        "shingle_words": F.size("words") - F.size("shingles") + 1,
        "needed": min_overlap,
        "width": F.size("shingles") - min_overlap + 1,
    }
    return (
        windows.groupBy("words", "shingles")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(window_columns)
    )


def _count_corpus_shingles(
    texts: DataFrame, bloom_filter: _ShingleBloomFilter, sizes: list[int]
) -> DataFrame:
    """Compute the corpus ``frequency`` of each ``shingle`` of the given sizes that passes the Bloom filter."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes = _tokenize(chunk["text"]).hashes()
            for size in sizes:
                shingles = ngram_hashes(hashes, size)
                distinct_shingles, counts = np.unique(
                    shingles[bloom_filter.passing(shingles)], return_counts=True
                )
                yield pa.record_batch({"shingle": distinct_shingles, "count": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, count long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that every match must contain at least one."""
    with_frequency = shingles.join(frequencies, "shingle", "left").fillna(
        {"frequency": 0}
    )
    by_frequency = sort_array(collect_list(struct("frequency", "offset", "shingle")))
    ranked = with_frequency.groupBy("window", "width").agg(by_frequency.alias("ranked"))
    return ranked.select("window", inline(F.slice("ranked", 1, col("width")))).drop(
        "frequency"
    )


def _scan_candidate_shingles(
    texts: DataFrame,
    bloom_filter: _ShingleBloomFilter,
    sizes: list[int],
    window_words: int,
) -> DataFrame:
    """In a single pass, emit one ``n_words`` row per text and one row per ``shingle`` that passes the filter.

    Each shingle row holds its word offset in the text (``place``), the context words that a window
    could cover (``around``) and the offset of the first context word (``start``).
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        dtypes = dict.fromkeys(["n_words", "shingle", "place", "start"], pa.int64()) | {
            "around": pa.list_(pa.binary())
        }

        def build_batch(keys: pa.Array, **columns) -> pa.RecordBatch:
            null_columns = {
                name: pa.nulls(len(keys), dtype) for name, dtype in dtypes.items()
            }
            return pa.record_batch({"key": keys} | null_columns | columns)

        for chunk in iter_text_chunks(batches):
            words = _tokenize(chunk["text"])
            hashes = words.hashes()
            tokens = words.to_arrow().cast(pa.binary())
            yield build_batch(chunk["key"], n_words=words.counts)
            for size in sizes:
                shingles = ngram_hashes(hashes, size)
                candidates = bloom_filter.passing(shingles)
                for row_indices, positions in _iter_column_batches(
                    words.text_of(candidates), candidates
                ):
                    text_starts = words.bounds[row_indices]
                    starts = np.maximum(positions + size - window_words, text_starts)
                    ends = np.minimum(
                        positions + window_words, words.bounds[row_indices + 1]
                    )
                    yield build_batch(
                        chunk["key"].take(row_indices),
                        shingle=shingles[positions],
                        place=positions - text_starts,
                        start=starts - text_starts,
                        around=_slices_to_list_array(tokens, starts, ends),
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_words long, shingle long, place long, start long, around array<binary>"
    return texts.mapInArrow(extract_candidates, schema)


def _verify_prefix_matches(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Verify prefix matches byte for byte, and return each valid match's ``first`` and ``last`` word index."""
    first = col("place") - col("offset")
    length = F.size("words")
    size = col("shingle_words")
    context_offset = (first - col("start")).cast("int")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("around"))
    matching_positions = F.filter(
        sequence(lit(1), length - size + 1),
        lambda position: F.slice("around", context_offset + position, size)
        == F.slice("words", position, size),
    )
    is_match = (
        when(~in_bounds, False)
        .when(
            col("width") == 1,
            F.slice("around", context_offset + 1, length) == col("words"),
        )
        .otherwise(F.size(matching_positions) >= col("needed"))
    )
    matches = candidates.join(postings, "shingle").filter(is_match)
    return matches.select(
        "key", "window", first.alias("first"), (first + length - 1).alias("last")
    )


def _aggregate_hits(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """Collect the ``hit_words`` and ``item_ids`` of each text with at least one match."""
    words = matches.select("key", explode(sequence("first", "last")).alias("word"))
    items = matches.select("key", "window").distinct().join(windows, "window")
    hits = words.unionByName(
        items.select("key", explode("item_ids").alias("item_id")),
        allowMissingColumns=True,
    )
    return hits.groupBy("key").agg(
        collect_set("word").alias("hit_words"), collect_set("item_id").alias("item_ids")
    )
