"""Test the grouped prefix join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    find_near_duplicate_groups,
    generate_text,
    build_shingle_sets,
)
from tests.support import read_rows, values
from ticketmart.llm import buckets, queries
from ticketmart.llm.jaccard_join import JaccardJoin, prepare_jaccard_join
from ticketmart.llm.near_duplicates import cluster_near_duplicates

COLUMNS = "doc_id", "n_shingles", "component_id"


def test_sample_matches_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    assert values(
        queries.near_duplicates(spark, sample_dir), *COLUMNS
    ) == find_near_duplicate_groups(texts)


@pytest.mark.parametrize(("length", "percent", "fan_out"), [(5, 75, 3), (1, 60, 1024)])
def test_handles_clusters_transitive_chains_and_common_passage(
    spark, monkeypatch, length, percent, fan_out
):
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    common_passage = generate_text("shared", 12)
    edit_chain = [generate_text("chain", 90)]
    for step in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    cluster_texts = [
        apply_random_edits(generate_text(n % 7, 30 + 15 * (n % 7)), n, n % 6)
        for n in range(350)
    ]
    small_vocab_texts = [
        generate_text(n, 1 + n % 14, vocabulary=2 if length > 1 else 25)
        for n in range(250)
    ]
    texts = (
        edit_chain
        + small_vocab_texts
        + [f"{text} {common_passage}" for text in cluster_texts]
    )
    texts += [
        f"{common_passage} {generate_text(n, n % 5, vocabulary=300)}"
        for n in range(1500)
    ]

    result = cluster_near_duplicates(
        make_documents_df(spark, texts),
        shingle_words=length,
        threshold=percent / 100,
        bucket_shingles=3000,
    )
    assert values(result, *COLUMNS) == find_near_duplicate_groups(
        dict(enumerate(texts)), length, percent
    )


def test_returns_all_edges_between_distinct_shingle_sets_with_exact_overlap(spark):
    texts = [
        apply_random_edits(generate_text(n % 5, 60), n, n % 4) for n in range(120)
    ] + [None, ""]
    texts += [f"{generate_text('one large group', 30)} own{n}" for n in range(300)]
    shingle_sets = build_shingle_sets(dict(enumerate(texts)))
    representatives = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    pairs = combinations(sorted(representatives.values()), 2)
    overlaps = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]

    join = prepare_jaccard_join(make_documents_df(spark, texts))
    assert values(join.links(), "a", "b", "shared", "united") == [
        row for row in overlaps if 4 * row[2] >= 3 * row[3]
    ]
    assert values(join.membership(), "doc_id", "representative") == [
        (n, representatives.get(shingle_sets[n], n)) for n in shingle_sets
    ]


def test_edge_case_rows(spark):
    long_text = generate_text("long", 400_000)
    cases = [
        (1, None, 0, 1),
        (2, " \n", 0, 2),
        (3, "Two Words", 1, 3),
        (4, "two\twords ", 1, 3),
        (4, "two\twords ", 1, 3),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, "a b c d e f g", 3, -8),
        (-8, "a b c d e f g h", 4, -8),
        (9, "a b c d e f", 2, 9),
        (10, long_text, 399_996, 10),
        (11, f"first {long_text}", 399_997, 10),
        (0, "two words", 1, 0),
        (0, "another text", 1, 0),
        (None, "two words", 1, None),
    ]
    ids, texts, *_ = zip(*cases)
    result = values(
        cluster_near_duplicates(make_documents_df(spark, texts, ids)), *COLUMNS
    )
    assert sorted(result, key=str) == sorted(
        [(case[0], *case[2:]) for case in cases], key=str
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    original_verify = JaccardJoin.verified
    candidate_counts = []

    def spy_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "verified", spy_verify)
    base_tokens = generate_text("family", 150).split()
    texts = [
        " ".join([*base_tokens[: n % 150], f"own{n}", *base_tokens[n % 150 + 1 :]])
        for n in range(6000)
    ]
    assert set(
        values(cluster_near_duplicates(make_documents_df(spark, texts)), "component_id")
    ) == {0}
    assert sum(candidate_counts) < 10 * len(texts)
