"""Test line deduplication against a reference that counts distinct sites exactly."""

import pytest

from tests.llm.corpus import make_documents_df, remove_frequent_lines
from tests.support import read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.boilerplate_lines import remove_boilerplate_lines
from ticketmart.storage import scratch


def test_sample_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    result = queries.without_boilerplate(spark, sample_dir).toArrow()
    expected = zip((row["doc_id"] for row in rows), remove_frequent_lines(rows, 8))
    assert values(result, "doc_id", "text") == sorted(expected)
    assert sum(values(result, "n_removed_lines")) > 100


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_threshold_is_exact_despite_sketch_error(spark, sketch_bits):
    site_counts = [1, 300, *range(590, 610), 1500]
    rows = [
        {
            "source": f"site {n}",
            "text": "\n".join(
                f"on {n_sites} sites" for n_sites in site_counts if n < n_sites
            ),
        }
        for n in range(1500)
    ]
    docs = make_documents_df(
        spark, [row["text"] for row in rows], sources=[row["source"] for row in rows]
    )
    result = remove_boilerplate_lines(docs, min_sites=600, sketch_bits=sketch_bits)
    assert values(result, "doc_id", "text") == list(
        enumerate(remove_frequent_lines(rows, 600))
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(100_000))
    cases = [
        (1, "a", "menu\nown\n\nown\n menu\r", "own\n\nown", 5, 2),
        (2, "", "menu", "", 1, 1),
        (2, "", "menu", "", 1, 1),
        (2, "", "first\n\nmenu", "first\n", 3, 1),
        (3, None, "own\nmenu", "own", 2, 1),
        (4, "b", None, None, 0, 0),
        (5, "b", "", "", 1, 0),
        (6, "a", f"{long_text}\nmenu", long_text, 100_001, 1),
        (None, "a", "Menu\nmenu", "Menu", 2, 1),
    ]
    ids, sources, texts, *_ = zip(*cases)
    docs = make_documents_df(spark, texts, ids, sources)
    result = remove_boilerplate_lines(docs, min_sites=2).toArrow()
    assert values(result, "doc_id", "text", "n_lines", "n_removed_lines") == [
        (case[0], *case[3:]) for case in cases
    ]
    assert result.column_names == [*docs.columns, "n_removed_lines"]
    assert set(values(result, "key", "row", "lines")) == {("extra",) * 3}


def test_empty_input(spark):
    assert remove_boilerplate_lines(make_documents_df(spark, [])).count() == 0


def test_preserves_near_duplicates_without_materializing_their_shingles(
    spark, monkeypatch
):
    article = "\n".join(
        " ".join(f"w{line}x{word}" for word in range(60)) for line in range(2)
    )
    texts = [f"menu\n{article}"] * 3 + [
        f"menu\n{article} edited",
        "menu\nsomething else altogether",
    ]
    original_save = scratch._saved
    shingle_set_counts = []

    def spy_save(df, folder):
        saved_df = original_save(df, folder)
        if "array<bigint>" in dict(saved_df.dtypes).values():
            shingle_set_counts.append(saved_df.count())
        return saved_df

    monkeypatch.setattr(scratch, "_saved", spy_save)
    result = remove_boilerplate_lines(
        make_documents_df(spark, texts, sources=list("abcde")),
        min_sites=3,
        spare_copies=True,
    )
    assert values(result, "doc_id", "text") == list(
        enumerate([*texts[:4], "something else altogether"])
    )
    assert shingle_set_counts == [1]
