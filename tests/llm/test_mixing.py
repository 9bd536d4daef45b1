"""Test source mix targets against iterative redistribution, and the schedule against a bit-reversal sequence."""

from collections import Counter

import pytest

from tests.llm.corpus import make_documents_df, generate_text, words
from tests.support import assert_same_rows, dicts, group_rows_by, read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.mixing import compute_document_sizes, plan_mix


def compute_redistributed_targets(source_sizes: dict):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_usage_matches_targets(usage, rows):
    assert values(usage, "size") == sorted(len(words(row["text"])) for row in rows)
    usage_by_source = group_rows_by(dicts(usage), lambda row: row["source"])
    source_sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in usage_by_source.items()
    }
    for source, target in compute_redistributed_targets(source_sizes).items():
        assert (
            abs(sum(row["taken"] for row in usage_by_source[source]) - target) <= 0.501
        )
        for row in usage_by_source[source]:
            assert (row["source_size"], row["target"]) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert 0 <= row["taken"] <= 2 * row["size"]


def test_sample_matches_reference(spark, sample_dir):
    assert_usage_matches_targets(
        queries.source_mix(spark, sample_dir).toArrow(),
        read_rows(sample_dir, "documents"),
    )


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a b",
        "a b",
        generate_text(1, 300),
        generate_text(2, 50),
        generate_text(3, 9),
        generate_text(4, 70),
        generate_text(5, 400_000),
    ]
    sources = ["empty", "a", "a", "a", None, "Z", "\U0001f600", "\uff21", "long"]
    docs = make_documents_df(spark, texts, [1, 2, 3, 3, 3, None, None, 4, 5], sources)
    mix = queries.plan_training_mix(docs)
    usage = mix.usage().toArrow()
    assert_usage_matches_targets(usage, dicts(docs))
    assert sum(len(words(text)) for text in values(mix.texts(docs), "text")) == sum(
        values(usage, "taken")
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    docs = make_documents_df(spark, texts)
    mix = queries.plan_training_mix(docs)
    assert values(mix.usage(), "target", "taken") == [(0, 0)] * len(texts)
    assert mix.texts(docs).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        " ".join(f"{n}:{position}" for position in range(n % 60)) for n in range(900)
    ]
    sources = [
        ("big", "big", "big", "mid", "small", "off")[n % 7 % 6] for n in range(900)
    ]
    return make_documents_df(spark, texts, sources=sources)


def build_mix_plan(docs, **options):
    rows = [
        ("big", 1.0),
        ("mid", 2.0),
        ("small", 0.5),
        ("small", 0.1),
        ("off", 0.0),
        ("absent", 9.0),
    ]
    weights = docs.sparkSession.createDataFrame(rows, "source string, weight double")
    return plan_mix(
        compute_document_sizes(docs), weights, budget=0.8, block_words=4, **options
    )


def test_schedule_uses_bit_reversal_order_and_fixed_size_blocks(corpus):
    chunks = dicts(build_mix_plan(corpus).texts(corpus).orderBy("slot", "offset"))
    slots = group_rows_by(chunks, lambda chunk: chunk["slot"])
    slot_sources = [block[0]["source"] for block in slots.values()]
    assert list(slots) == list(range(len(slots))) and set(slot_sources) == {
        "big",
        "mid",
        "small",
    }

    n_bits = (len(slots) - 1).bit_length()
    sorted_sources = sorted(slot_sources)
    bit_reversed_indices = [int(f"{i:0{n_bits}b}"[::-1], 2) for i in range(2**n_bits)]
    assert slot_sources == [
        sorted_sources[index] for index in bit_reversed_indices if index < len(slots)
    ]

    block_size_counts = Counter(
        sum(chunk["n_words"] for chunk in block) for block in slots.values()
    )
    assert max(block_size_counts) == 4 and block_size_counts[4] >= len(slots) - 3
    for chunk in chunks:
        positions = range(chunk["first_word"], chunk["first_word"] + chunk["n_words"])
        assert chunk["text"] == " ".join(
            f"{chunk['doc_id']}:{position}" for position in positions
        )
    usage_counts = Counter(
        (chunk["epoch"], word) for chunk in chunks for word in chunk["text"].split()
    )
    assert set(usage_counts.values()) == {1} and {
        epoch for epoch, _ in usage_counts
    } == {0, 1}


def test_mix_depends_on_seed_but_not_partitioning(spark, corpus):
    baseline = build_mix_plan(corpus).usage().toArrow()
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert_same_rows(build_mix_plan(corpus.repartition(7)).usage(), baseline)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert values(build_mix_plan(corpus, seed=1).usage(), "doc_id", "taken") != values(
        baseline, "doc_id", "taken"
    )
