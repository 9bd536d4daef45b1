"""Test the predefined queries on null and empty text against hand-computed results."""

from hashlib import sha256

import pytest

from tests.llm.corpus import make_documents_df, table
from tests.support import to_sorted_tuples
from ticketmart.llm import queries

QUERIES = [
    queries.source_mix,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.exact_duplicates,
]


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [None, "", " One\ttwo ", "a b c d e f"]
    sources = ["z", "z", None, "Z"]
    make_documents_df(spark, texts, sources=sources).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "benchmark", [(9, "one"), (10, "TWO!"), (11, None)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_null_and_empty_text_hash_as_empty_string(result_of):
    assert to_sorted_tuples(result_of(queries.repeated_passages))[:3] == [
        (0, 0, 0, sha256_hex("")),
        (1, 0, 0, sha256_hex("")),
        (2, 2, 0, sha256_hex("One two")),
    ]


def test_benchmark_item_ids_are_sorted_as_strings(result_of):
    assert to_sorted_tuples(result_of(queries.benchmark_contamination))[:3] == [
        (0, 0, 0, 0, sha256_hex(""), False),
        (1, 0, 0, 0, sha256_hex(""), False),
        (2, 2, 2, 2, sha256_hex("10,9"), True),
    ]


def test_exact_duplicates_treats_null_as_empty_and_does_not_trim(result_of):
    assert to_sorted_tuples(result_of(queries.exact_duplicates))[:3] == [
        (0, 0, 2, True, sha256_hex("")),
        (1, 0, 2, False, sha256_hex("")),
        (2, 2, 1, True, sha256_hex(" One two ")),
    ]


def test_source_mix_redistributes_shares_of_empty_and_capped_sources(result_of):
    assert to_sorted_tuples(result_of(queries.source_mix)) == [
        (0, 0, 0, 0, 0, "z"),
        (1, 0, 0, 0, 0, "z"),
        (2, 2, 2, 4, 4, None),
        (3, 6, 6, pytest.approx(8), 8, "Z"),
    ]
