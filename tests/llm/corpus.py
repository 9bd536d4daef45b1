"""Test corpus builders and plain-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

from ticketmart.llm.inputs import SCHEMAS
from ticketmart.session import create_local_dataframe

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key row size lane line lines numbers site node component label score n_words n_lines bucket "
    "digest stream target weight spans host rule team word"
).split()


def make_documents_df(spark, texts, ids=None, sources=None):
    """Build a three-partition documents DataFrame that includes the conflicting extra columns."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        for doc_id, text, source in zip(ids, texts, sources)
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["documents"])
    ).repartition(3)


def table(spark, name, rows):
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    return with_conflicting_columns(
        create_local_dataframe(
            spark, [dict(zip(columns, row)) for row in rows], SCHEMAS[name]
        )
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(4)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(tokens, length):
    return [
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    ]


def build_shingle_sets(texts: dict, length=5):
    tokens_by_id = {doc_id: words(ascii_lower(text)) for doc_id, text in texts.items()}
    return {
        doc_id: frozenset(windows(tokens, min(length, len(tokens)) or 1))
        for doc_id, tokens in tokens_by_id.items()
    }


def find_near_duplicate_groups(texts: dict, length=5, threshold_pct=75):
    """Return (doc_id, shingle count, component ID) for each document, using all-pairs Jaccard similarity."""
    shingle_sets = build_shingle_sets(texts, length)
    component_by_id = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = component_by_id[a] is not component_by_id[b] and len(
            shingles_a & shingles_b
        )
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = component_by_id[a] | component_by_id[b]
            component_by_id.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(component_by_id[doc_id]))
        for doc_id in shingle_sets
    )


def remove_repeated_spans(texts: dict, length=20):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, duplicate_positions = words(text), set()
        for start, ngram in enumerate(windows(tokens, length)):
            if ngram in seen:
                duplicate_positions.update(range(start, start + length))
            seen.add(ngram)
        deduplicated[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def find_benchmark_hits(texts: list, items: list, length=13):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(tokenize(text), min(length, len(tokenize(text))) or 1):
            item_ids_by_ngram[ngram].update([] if item_id is None else [str(item_id)])
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for tokens in map(tokenize, texts):
        hit_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), sorted(hit_positions), sorted(matched_item_ids)


def remove_frequent_lines(rows: list[dict], min_sites):
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if line.encode().strip() and row["source"] is not None:
                sites_by_line[line.encode().strip()].add(row["source"])
    return [
        row["text"]
        and "\n".join(
            line
            for line in row["text"].split("\n")
            if len(sites_by_line[line.encode().strip()]) < min_sites
        )
        for row in rows
    ]
