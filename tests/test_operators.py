"""Compare the generic operators with brute-force results, using low thresholds to exercise skew handling."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import desc

from tests.brute_force import components, is_one_insertion_apart
from tests.support import dicts, group_rows_by, values
from ticketmart.operators import pairs
from ticketmart.operators.components import connected_components
from ticketmart.operators.lookup import salted_left_join
from ticketmart.operators.pairs import find_frequent_pairs
from ticketmart.operators.ranking import numbered
from ticketmart.operators.spelling import find_single_edit_pairs


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so these small shuffles are not merged into a single partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("keys", [["key"], []])
def test_group_row_numbers_are_consecutive_across_partitions(spark, many_tasks, keys):
    rows = [
        (None if n % 7 == 0 else "hot" if n % 5 else f"k{n % 3}", n) for n in range(500)
    ]
    result_df = numbered(
        spark.createDataFrame(rows, "key string, n int"), keys, [desc("n")], "place"
    )

    groups = group_rows_by(
        dicts(result_df), lambda row: tuple(row[key] for key in keys)
    )
    assert sum(map(len, groups.values())) == len(rows)
    for group_rows in groups.values():
        row_numbers = [
            row["place"] for row in sorted(group_rows, key=lambda row: -row["n"])
        ]
        assert row_numbers == list(range(1, len(group_rows) + 1))


@pytest.mark.parametrize("rows_per_salt", [10, 10_000])
def test_salted_left_join_does_not_drop_or_duplicate_rows(spark, rows_per_salt):
    keys = ["hot"] * 200 + [None] * 50 + ["rare", "unknown"]
    fact_df = spark.createDataFrame(list(enumerate(keys)), "n int, key string")
    labels = {"hot": "H", None: "N", "rare": "R"}
    dim_df = spark.createDataFrame(
        [(key, label, keys.count(key)) for key, label in labels.items()],
        ["key", "label", "uses"],
    )
    joined_df = salted_left_join(fact_df, dim_df, ["key"], "uses", ["n"], rows_per_salt)
    assert values(joined_df, "n", "key", "label") == [
        (n, key, labels.get(key)) for n, key in enumerate(keys)
    ]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(200, n) for n in range(201, 260)]
    edges = (
        chain
        + star
        + [(300, 301), (301, 302), (302, 300), (301, 300), (300, 300), (400, 401)]
    )
    labels = dicts(connected_components(spark.createDataFrame(edges, "a long, b long")))

    rows_by_component = group_rows_by(labels, lambda row: row["component"])
    assert sorted(
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    ) == components([], edges)


def test_connected_components_is_empty_without_edges(spark):
    assert (
        connected_components(spark.createDataFrame([], "a string, b string")).count()
        == 0
    )


@pytest.mark.parametrize("piece_chars", [1, 3, 48])
def test_single_edit_pairs_yield_same_components_as_brute_force(spark, piece_chars):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("a|😀", repeat=length)
    ]
    entries = [
        ("x", ""),
        ("x", "a"),
        *random.Random(1).sample(list(product("yz", words)), 220),
    ]
    texts_df = spark.createDataFrame(
        [(n, *entry) for n, entry in enumerate(entries)], ["id", "block", "text"]
    )
    brute_force_pairs = {
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(entries), 2)
        if first[0] == second[0] and is_one_insertion_apart(first[1], second[1])
    }

    edges = values(find_single_edit_pairs(texts_df, piece_chars), "a", "b")

    assert {tuple(sorted(edge)) for edge in edges} <= brute_force_pairs
    assert components([], edges) == components([], brute_force_pairs)


def test_detects_single_edit_at_any_position_in_long_text(spark):
    text = "".join(random.Random(2).choices("ABC", k=5000))
    variants = [
        text,
        text[1:],
        text + "X",
        text[:2400] + "X" + text[2401:],
        "XX" + text,
        text[:-2] + "YY",
    ]
    texts_df = spark.createDataFrame(
        [(n, "", v) for n, v in enumerate(variants)], ["id", "block", "text"]
    )
    assert components([], values(find_single_edit_pairs(texts_df), "a", "b")) == [
        [0, 1, 2, 3]
    ]


@pytest.mark.parametrize(
    ("min_groups", "tile_items"), [(1, 4), (2, 4), (3, 4), (3, 100)]
)
def test_frequent_pairs_are_exact_with_skewed_groups(spark, min_groups, tile_items):
    rng = random.Random(min_groups)
    groups = [
        rng.sample(range(40), size) for size in [40, 25, 25, 12, 5, *[4, 3, 2, 1] * 15]
    ]
    memberships = [
        (group, item) for group, items in enumerate(groups) for item in items
    ]
    counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(memberships, "group int, item int"),
        min_groups,
        tile_items,
    )

    assert values(pairs_df, "a", "b", "groups") == sorted(
        (*p, n) for p, n in counts.items() if n >= min_groups
    )


@pytest.mark.parametrize("visits", [1, 2])
def test_infrequent_items_are_pruned_before_pair_generation(spark, monkeypatch, visits):
    original, counts = pairs._meetings, []
    monkeypatch.setattr(
        pairs,
        "_meetings",
        lambda df, tile_size: counts.append(df.count()) or original(df, tile_size),
    )
    memberships_df = spark.range(20_000 * visits).selectExpr(
        "id div 1000 AS group", "string(id % 20000) AS item"
    )
    assert (find_frequent_pairs(memberships_df, 3).count(), counts) == (0, [0])
