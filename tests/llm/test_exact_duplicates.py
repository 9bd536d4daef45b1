"""Test the extendible hash index against a reference that groups directly by normalized text."""

import re
from hashlib import sha256

import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, run_sql_definition, group_rows_by, values
from ticketmart.llm import exact_duplicates, queries
from ticketmart.llm.exact_duplicates import (
    Bucket,
    BucketDirectory,
    TextIndex,
    find_exact_duplicate_groups,
)
from ticketmart.storage import files

COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def expected_rows(texts):
    groups = group_rows_by(
        range(len(texts)), lambda n: re.sub(r"[\x20\x09-\x0D]+", " ", texts[n] or "")
    )
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_sample_matches_reference(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_sql_definition(sample_dir, "exact_duplicates"),
    )


@pytest.mark.parametrize(("hash_bits", "least_buckets"), [(2, 2), (63, 16)])
def test_handles_bucket_splits_hash_collisions_and_skew(
    spark, tmp_path, hash_bits, least_buckets
):
    texts = [
        generate_text(n % 400, 20) if n % 2 else "the  hot text" for n in range(2000)
    ]
    texts += [None, "", " ", "\t\n", "a b", "a\r\n\x0b\x0cb", " a b", "a\u00a0b", "A b"]
    texts += [generate_text("long", 400_000) + suffix for suffix in ("", "", "!")]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=8000, hash_bits=hash_bits)

    assert values(
        index.add(make_documents_df(spark, texts)), *COLUMNS, "text_sha256"
    ) == expected_rows(texts)
    assert len(index.directory().buckets) >= least_buckets
    pages_df = spark.read.parquet(*map(str, (tmp_path / "pages").iterdir()))
    assert pages_df.selectExpr("max(size(doc_ids))").first()[0] < 300


def test_bucket_is_subpartitioned_at_max_directory_depth(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "MAX_DEPTH", 1)
    texts = [generate_text(n % 400, 20) for n in range(410)]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=4000)
    index.add(make_documents_df(spark, texts[:400]))

    result = index.add(make_documents_df(spark, texts[400:], range(400, 410)))
    assert values(result, *COLUMNS, "text_sha256") == expected_rows(texts)[400:]
    assert index.directory().depth == 1
    for pages_path in (tmp_path / "pages").iterdir():
        assert (
            max(
                values(
                    spark.read.parquet(str(pages_path))
                    .groupBy("bucket", "lane")
                    .count(),
                    "count",
                )
            )
            < 70
        )


def test_null_ids_and_duplicate_rows(spark):
    result = find_exact_duplicate_groups(
        make_documents_df(spark, list("aaaabc"), [2, 2, 3, None, None, 2])
    )
    assert values(result, *COLUMNS) == [
        (2, 2, 1, True),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (None, 2, 4, False),
        (None, None, 1, False),
    ]


def test_empty_input(spark):
    assert find_exact_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_deduplicates_across_batches_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=4000)

    open_index().add(
        make_documents_df(
            spark, [generate_text(n, 20) for n in range(50)], range(1000, 1050)
        )
    )
    initial_directory = open_index().directory()
    second_batch = make_documents_df(spark, [generate_text(n, 20) for n in range(300)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *_: 1 / 0)
        open_index().add(second_batch)

    expected = [
        (n, 1000 + n, 2, False) if n < 50 else (n, n, 1, True) for n in range(300)
    ]
    assert values(open_index().add(second_batch), *COLUMNS) == expected
    expanded_directory = open_index().directory()
    assert expanded_directory.depth > initial_directory.depth

    assert values(
        open_index().add(make_documents_df(spark, [generate_text(7, 20)], [5])),
        *COLUMNS,
    ) == [(5, 1007, 3, False)]
    assert (
        len(set(open_index().directory().buckets) - set(expanded_directory.buckets))
        == 1
    )


def test_directory_doubles_only_when_required():
    directory = BucketDirectory([Bucket(0, 0, None)])
    for bucket_id, expected_slots in [
        (0, [0, 1]),
        (0, [0, 2, 1, 1]),
        (1, [0, 2, 1, 3]),
    ]:
        directory.split(bucket_id)
        assert directory.slots.tolist() == expected_slots
