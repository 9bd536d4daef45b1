"""Test the prefix-filtered join against a brute-force lookup of every n-gram in every document."""

from hashlib import sha256

import pytest

from tests.llm.corpus import (
    find_benchmark_hits,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.decontamination import drop_contaminated, find_contamination


def test_sample_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    items = [tuple(item.values()) for item in read_rows(sample_dir, "benchmark")]
    expected = [
        (
            row["doc_id"],
            n_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            0 < n_words <= 20 * len(hits),
        )
        for row, (n_words, hits, ids) in zip(
            rows, find_benchmark_hits([row["text"] for row in rows], items)
        )
    ]
    result = queries.benchmark_contamination(spark, sample_dir)
    assert values(result, *result.columns) == sorted(expected)
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_short_duplicate_and_overlapping_benchmark_items(spark, block_bytes):
    items = [(n, generate_text(n, 30)) for n in range(12)] + [
        (n, generate_text(n, n % 17, vocabulary=2)) for n in range(20, 50)
    ]
    items += [
        (100, generate_text(2, 30)),
        (3, generate_text(3, 30)),
        (3, "Solo"),
        (None, "no id"),
        (101, None),
        (102, "?!"),
    ]
    items += [(103, "ÉTÉ_chaud"), (104, "la " * 20)]
    texts = [
        f"{generate_text(-n, n % 9)} {apply_random_edits(generate_text(n % 12, 30), n, n % 3)}"
        for n in range(1, 100)
    ]
    texts += [generate_text(n, n, vocabulary=2) for n in range(60)]
    texts += [
        None,
        "",
        "SOLO!",
        "solos",
        "no-id",
        "no",
        "id",
        "ÉtÉ chaud",
        "été chaud",
        "la " * 3000,
        "la " * 12,
    ]
    texts += [generate_text("long", 400_000) + "," + generate_text(5, 13)]

    result = find_contamination(
        make_documents_df(spark, texts),
        table(spark, "benchmark", items),
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *row) for doc_id, row in enumerate(find_benchmark_hits(texts, items))
    ]
    assert values(result, "doc_id", "n_words", "hit_words", "item_ids") == expected


def test_large_benchmark_is_not_collected_and_adds_no_extra_scans(spark, monkeypatch):
    items = [(n, generate_text(n, 60)) for n in range(100)]
    texts = [
        f"{generate_text(-n, 20)} {apply_random_edits(generate_text(n, 60), n, 2)}"
        for n in range(1, 11)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    collected_tables = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    docs = make_documents_df(spark, texts)
    original_to_arrow = type(docs).toArrow
    with monkeypatch.context() as patch:
        patch.setattr(type(docs), "toArrow", spy_to_arrow)
        benchmark = table(spark, "benchmark", items)
        result = find_contamination(
            docs.mapInArrow(count_rows, docs.schema), benchmark, block_bytes=4096
        )

    assert (
        sum(arrow_table.nbytes for arrow_table in collected_tables)
        < 5 * 4096
        < sum(len(text) for _, text in items)
    )
    expected = [
        (doc_id, *row) for doc_id, row in enumerate(find_benchmark_hits(texts, items))
    ]
    assert values(result, "doc_id", "n_words", "hit_words", "item_ids") == expected
    assert rows_read.value == 2 * len(texts)


def test_five_percent_threshold_is_inclusive_and_applied_per_row(spark):
    texts = [
        "hit " + "clean " * 19,
        "hit " + "clean " * 20,
        "hit",
        "hit",
        "clean",
        None,
    ]
    docs = make_documents_df(spark, texts, [1, 1, None, None, None, 2])
    filtered_df = drop_contaminated(docs, table(spark, "benchmark", [(1, "hit")]))
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, None),
        (None, "clean"),
    ]


def test_lower_containment_threshold_tolerates_any_single_word_substitution(spark):
    item_tokens = generate_text("item", 13).split()
    texts = [
        " ".join([*item_tokens[:n], "other", *item_tokens[n + 1 :]]) for n in range(13)
    ] + [generate_text("item", 7) + " x" * 6]
    result = find_contamination(
        make_documents_df(spark, texts),
        table(spark, "benchmark", [(1, " ".join(item_tokens))]),
        containment=8 / 11,
    )
    assert values(result, "doc_id", "n_hit") == [*((n, 13) for n in range(13)), (13, 0)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), table(spark, "benchmark", [(1, "a")])
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, ["a b"]), table(spark, "benchmark", [])
    )
    assert values(result, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
