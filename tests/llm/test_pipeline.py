"""Test each pipeline stage on the previous stage's output. The toxic text is synthetic test data."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    find_benchmark_hits,
    make_documents_df,
    find_near_duplicate_groups,
    generate_text,
    remove_frequent_lines,
    words,
)
from tests.support import assert_same_rows, dicts, read_rows, values
from ticketmart.llm import queries
from ticketmart.llm.inputs import read_table
from ticketmart.storage.scratch import materialize


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df)
    assert all(
        result.dtypes == read_table(spark, data_dir, "documents").dtypes
        for result in results[:-1]
    )
    return [result.toArrow() for result in results]


def test_each_stage_matches_reference_on_sample(spark, sample_dir):
    results = collect_stage_results(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    non_toxic, stripped, deduplicated, decontaminated, mix = map(dicts, results)

    toxic_ids = set(
        values(
            queries.toxicity_scores(spark, sample_dir).filter("predicted = 1"), "doc_id"
        )
    )
    assert_same_rows(
        non_toxic,
        [
            row
            for row in read_rows(sample_dir, "documents")
            if row["doc_id"] not in toxic_ids
        ],
    )

    texts = remove_frequent_lines(non_toxic, 8)
    assert_same_rows(
        stripped,
        [
            row | {"text": t, "n_chars": len(t)}
            for row, t in zip(non_toxic, texts)
            if t.strip()
        ],
    )

    canonical_ids = {
        component
        for *_, component in find_near_duplicate_groups(
            {row["doc_id"]: row["text"] for row in stripped}
        )
    }
    assert_same_rows(
        deduplicated, [row for row in stripped if row["doc_id"] in canonical_ids]
    )

    benchmark_items = [
        tuple(item.values()) for item in read_rows(sample_dir, "benchmark")
    ]
    hits = find_benchmark_hits([row["text"] for row in deduplicated], benchmark_items)
    assert_same_rows(
        decontaminated,
        [
            row
            for row, (n, hit, _) in zip(deduplicated, hits)
            if not 0 < n <= 20 * len(hit)
        ],
    )
    assert toxic_ids and len(stripped) > len(deduplicated) > len(decontaminated)

    text_by_id = {row["doc_id"]: row["text"] for row in decontaminated}
    assert all(chunk["text"] in text_by_id[chunk["doc_id"]] for chunk in mix)
    total_words = sum(len(words(text)) for text in text_by_id.values())
    assert sum(len(words(chunk["text"])) for chunk in mix) == pytest.approx(
        1.5 * total_words, abs=10
    )
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), mix)


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    long_text = generate_text("long", 400_000)
    texts = [
        None,
        "",
        "twice",
        "twice",
        "You stupid idiot",
        long_text,
        f"{long_text} more",
        benchmark_text,
        "no id",
    ]
    texts += [f"menu\nown {n}" for n in range(7)] + ["menu"]
    ids = [1, 2, 3, 3, 4, 5, 6, 7, None, *range(10, 18)]
    docs_df = make_documents_df(spark, texts, ids, [None] * 9 + list("abcdefgh"))

    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [4, 17, 6, 7]):
        assert values(stage(spark, docs_df, sample_dir), "doc_id") == [
            n for n in values(docs_df, "doc_id") if n != dropped_id
        ]
    assert set(
        values(corpus_pipeline.mix_sources(spark, docs_df, sample_dir), "doc_id")
    ) == set(ids) - {1, 2}


def test_keeps_one_copy_of_article_duplicated_across_sources(spark, sample_dir):
    exact, signed, revised, quoted = (
        "\n".join(generate_text(f"{name}{n}", 40) for n in range(4)) for name in "abcd"
    )
    unique_texts = [generate_text(f"own {n}", 300) for n in range(20)]

    def edit_lines(text, line_numbers):
        return "\n".join(
            line + " too" * (n in line_numbers)
            for n, line in enumerate(text.split("\n"))
        )

    groups = [
        [exact] * 8 + [edit_lines(exact, {0, 1})],
        [f"{signed}\nposted by {n}" for n in range(25)],
        [revised]
        + [
            edit_lines(revised, {n % 4, (n + 1) % 4}).replace("too", f"e{n}")
            for n in range(16)
        ],
        [quoted] * 8,
        [f"{quoted}\n{text}" for text in unique_texts[:10]]
        + [f"menu\n{text}" for text in unique_texts[10:]]
        + ["menu"],
    ]
    rows = [
        (text, 100 * g + n, f"site {n}")
        for g, group in enumerate(groups)
        for n, text in enumerate(group)
    ]
    *_, decontaminated, mix = collect_stage_results(
        spark, make_documents_df(spark, *zip(*rows)), sample_dir
    )

    expected = [
        (0, exact),
        (100, groups[1][0]),
        (200, revised),
        (300, quoted),
        *enumerate(unique_texts, 400),
    ]
    assert values(decontaminated, "doc_id", "text") == expected
    assert set(values(mix, "doc_id")) >= {0, 100, 200, 300}


def test_empty_input(spark, sample_dir):
    assert [
        result.num_rows
        for result in collect_stage_results(
            spark, make_documents_df(spark, []), sample_dir
        )
    ] == [0] * 5
