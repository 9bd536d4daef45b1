"""Test the vectorized routines against their scalar equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ticketmart.llm import buckets
from ticketmart.llm.arrays import HashSet, merge_spans, slice_by_weight
from ticketmart.llm.words import Words, ngram_hashes

texts = st.lists(st.text("ab \t\n\x00é\u00a0", max_size=40).map(str.encode), max_size=6)
property_test_settings = settings(database=None, deadline=None, max_examples=200)


@property_test_settings
@given(texts)
def test_split_matches_builtin_and_hashes_match_only_for_equal_words(batch):
    words = Words.split(batch)
    expected = [word for text in batch for word in text.split()]
    assert words.to_arrow().to_pylist() == expected
    assert words.counts.tolist() == [len(text.split()) for text in batch]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_hashes_depend_on_every_byte_and_on_word_order():
    variants = [b"a" * pos + b"b" + b"a" * (99 - pos) for pos in range(100)]
    assert len(set(Words.split(variants).hashes())) == 100
    assert len(set(ngram_hashes(Words.split([b"a b a"]).hashes(), 2))) == 2


@property_test_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 30), st.integers(1, 8))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ]
    assert covered == sorted(
        {
            (doc_id, start + offset)
            for doc_id, start, length in spans
            for offset in range(length)
        }
    )
    assert all(
        prev[0] != curr[0] or prev[2] < curr[1]
        for prev, curr in zip(merged, merged[1:])
    )


@property_test_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-5, 5)))
def test_hash_set_finds_only_its_members(members, extra_keys):
    indices = HashSet(np.array(members, np.int64)).find(
        np.array(members + extra_keys, np.int64)
    )
    sorted_keys = sorted(set(members))
    assert indices.tolist() == [
        sorted_keys.index(key) if key in sorted_keys else -1
        for key in members + extra_keys
    ]


def test_slice_by_weight_covers_each_row_once_without_splitting_oversized_rows():
    assert list(slice_by_weight(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(slice_by_weight(np.array([], np.int64), 10)) == []


@pytest.mark.parametrize(("span", "addresses"), [(1, [2, 6, 7]), (4, [0, 1])])
def test_block_serialization_round_trip(span, addresses):
    records = pa.table(
        {
            "bucket": [7, 2, 7, 6],
            "number": [1, -2, 3, 4],
            "text": [b"a\nb", b"", b"", b"\xff"],
        }
    )
    blocks = buckets.serialize_blocks(records, span)
    assert blocks["address"].to_pylist() == addresses
    assert buckets.deserialize_blocks(blocks["content"]).sort_by(
        "number"
    ) == records.sort_by("number")


@pytest.mark.parametrize("count", [1, 1024, 1025, 2**20, 2**20 + 1, 10**9])
def test_shuffle_rounds_respect_fan_out_limit(count):
    spans = buckets.get_shuffle_round_spans(count)
    assert spans[-1] == 1 and buckets.FAN_OUT ** (len(spans) - 1) <= count
    assert all(
        prev_span <= span * buckets.FAN_OUT
        for prev_span, span in zip([count, *spans], spans)
    )
