"""Test substring deduplication against a single-pass reference that tracks all windows in a set."""

import pytest

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    remove_repeated_spans,
    words,
)
from tests.support import assert_same_rows, run_sql_definition, dicts, values
from ticketmart.llm import buckets, queries
from ticketmart.llm.repeated_passages import remove_repeated_passages


def test_matches_sql_definition_on_sample(spark, sample_dir):
    assert_same_rows(
        queries.repeated_passages(spark, sample_dir),
        run_sql_definition(sample_dir, "repeated_passages"),
    )


@pytest.mark.parametrize(("length", "fan_out"), [(1, 1024), (3, 1024), (20, 4)])
def test_matches_reference_on_skewed_repetitive_and_long_texts(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(buckets, "FAN_OUT", fan_out)
    passage = generate_text("passage", 40)
    line = generate_text("line", 6)
    texts = [
        f"{generate_text(n, n % 30)} {passage}\n{generate_text(-n, n % 7)}"
        for n in range(4000)
    ]
    texts += [
        f"{generate_text(n, 15)}\t{line}  {generate_text(-n, 15)}"
        for n in range(4000, 7000)
    ]
    texts += [apply_random_edits(generate_text(n % 3, 200), n, 4) for n in range(30)]
    texts += [generate_text(n, 300, vocabulary=2) for n in range(20)] + [
        "la " * 5000,
        "tra la " * 30,
    ]
    texts += [generate_text("long", 400_000) + " " + generate_text("long", 25)]
    ids = [(n * 7919) % 10007 - 5000 for n in range(len(texts))]

    actual = dicts(
        remove_repeated_passages(
            make_documents_df(spark, texts, ids), length, bucket_windows=20_000
        )
    )
    assert {
        row["doc_id"]: words(row["text"]) for row in actual
    } == remove_repeated_spans(dict(zip(ids, texts)), length)
    assert all(
        row["n_words"] - row["n_removed"] == len(words(row["text"])) for row in actual
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    ids = [1, 1, 2, 3, 4, 5, 6, 6, None]
    texts = [
        "a b c",
        "a b c",
        "é\nA b c\n\na  b\tc end ",
        None,
        "",
        "a b",
        "x a b c",
        "y z",
        "a b c",
    ]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts, ids), window_words=3
    )
    assert values(result_df, "doc_id", "text", "n_words", "n_removed") == [
        (1, "a b c", 3, 0),
        (1, "a b c", 3, 0),
        (2, "é\nA b c\n\n end ", 8, 3),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, "a b", 2, 0),
        (6, "x ", 4, 3),
        (6, "y ", 2, 1),
        (None, "a b c", 3, 0),
    ]
    assert values(result_df.filter("doc_id = 2"), "removed") == [
        [{"start": 4, "end": 7}]
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_removes_nothing_when_input_has_no_windows(spark, texts):
    assert values(
        remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
    ) == [0] * len(texts)
