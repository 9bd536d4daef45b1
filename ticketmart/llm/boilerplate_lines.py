"""Remove lines that appear on many different sites, such as menus, licences and other boilerplate.

A single site may repeat its own lines, so detection uses the distinct site count, not raw frequency.
HyperLogLog sketches estimate that count in fixed space per line and are merged before the shuffle.
Only lines whose estimate is within the error margin of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ticketmart.llm.inputs import document_key
from ticketmart.storage.scratch import materialize, temporary_table

# An estimate is trusted when it is this many standard errors away from the threshold.
SKETCH_ERROR_MARGIN = 6
# Similarity threshold and shingle size for detecting copies, matching near-duplicate detection.
COPY_SHARE, SHINGLE_WORDS = 0.75, 5
_WORD_PATTERN = r"\S+"
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate_lines(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = 8,
    sketch_bits: int = 10,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove every line that occurs with at least ``min_sites`` distinct values of ``site_col``.

    Text is split on line feeds, and lines are compared by a 128-bit hash after trimming whitespace.
    Each sketch has ``2 ** sketch_bits`` registers; using fewer only means more lines are counted exactly.

    If an article is syndicated to that many sites, all of its lines are frequent. With ``spare_copies``,
    its copies and their near duplicates are left intact so that deduplication can keep one of them.

    Returns every input row with its columns, the cleaned ``text``, the original line count ``n_lines``
    and ``n_removed_lines``. Input columns with those two names are overwritten.

    Blank lines are always kept. Null text stays null and has no lines, empty text has one line, and long
    texts are not truncated. A null site is not counted, but its rows are still cleaned. Duplicate rows
    add no sites and are all returned, as are rows with a null or duplicate ``doc_id``. Empty input
    produces empty output.
    """
    # Prefix a colon because sketches skip empty strings. Compute the key before the explode, once per document.
    prefixed_site = concat(lit(":"), col(site_col).cast("string")).alias("site")
    lines = (
        documents.select(document_key().alias("key"), prefixed_site, "text")
        .select(
            "key", "site", posexplode(split("text", "\n")).alias("number", "content")
        )
        .withColumn("content", btrim("content", lit(_WHITESPACE_CHARS)))
    )
    size_columns = {
        "size": length("content"),
        "words": regexp_count("content", lit(_WORD_PATTERN)),
    }
    line_columns = {"line": unhex(md5("content"))} | (
        size_columns if spare_copies else {}
    )
    hashed = lines.filter("content != ''").withColumns(line_columns).drop("content")
    with temporary_table(hashed) as occurrences:
        frequent_lines = occurrences.join(
            find_frequent_lines(occurrences, min_sites, sketch_bits),
            "line",
            "left_semi",
        )
        if spare_copies:
            removals = _find_removals_excluding_copies(
                documents, occurrences, materialize(frequent_lines)
            )
        else:
            removals = materialize(_group_lines_to_remove(frequent_lines))

    keyed_rows = documents.select(struct("*").alias("row"), document_key().alias("key"))
    joined = keyed_rows.join(removals, "key", "left")
    if "model_shingles" in removals.columns:
        joined = _exempt_near_duplicates(joined)
    joined = joined.withColumn("lines", split("row.text", "\n"))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "numbers")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    updates = {
        "text": when(col("numbers").isNull(), col("row.text")).otherwise(cleaned_text),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_removed_lines": coalesce(array_size("numbers"), lit(0)).cast("long"),
    }
    columns = [
        updates.pop(name.lower(), col("row")[name]).alias(name)
        for name in documents.columns
    ]
    return joined.select(
        *columns, *(value.alias(name) for name, value in updates.items())
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct non-empty sites in the materialized occurrences."""
    line_sites = occurrences.select("line", "site").filter("site is not null")
    margin = 1 + min_sites * SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits)
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    estimates = line_sites.groupBy("line").agg(approx_site_count.alias("sites"))
    with temporary_table(
        estimates.filter(col("sites") >= min_sites - margin)
    ) as candidates:
        above_margin = col("sites") > min_sites + margin
        borderline = line_sites.join(
            candidates.filter(~above_margin), "line", "left_semi"
        )
        exact_counts = borderline.groupBy("line").agg(
            count_distinct("site").alias("sites")
        )
        confirmed = exact_counts.filter(col("sites") >= min_sites)
        return materialize(
            candidates.filter(above_margin).union(confirmed).select("line")
        )


def _group_lines_to_remove(frequent_lines: DataFrame) -> DataFrame:
    return frequent_lines.groupBy("key").agg(collect_set("number").alias("numbers"))


def _find_removals_excluding_copies(
    documents: DataFrame, occurrences: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` to remove from each document that is not a copy.

    If copies exist, documents with enough words to match their reference copy also get its ``model_shingles``.
    """
    doc_sizes = occurrences.groupBy("key").agg(
        F.sum("size").alias("total"), F.sum("words").alias("words")
    )
    removal_stats = frequent_lines.groupBy("key").agg(
        F.sum("size").alias("lost"),
        xxhash64(sort_array(collect_set("line"))).alias("line_set"),
        F.min("site").alias("first_site"),
        F.max("site").alias("last_site"),
    )
    doc_stats = materialize(
        removal_stats.join(doc_sizes, "key").withColumn(
            "share", col("lost") / col("total")
        )
    )
    copies = materialize(_find_copied_documents(doc_stats))
    if copies.isEmpty():
        return materialize(_group_lines_to_remove(frequent_lines))

    pairs = materialize(_match_reference_copies(frequent_lines, copies))
    texts = documents.select(document_key().alias("model"), "text")
    ref_texts = texts.join(
        materialize(pairs.select("model").distinct()), "model", "left_semi"
    ).dropDuplicates(["model"])
    ref_shingles = materialize(
        _with_shingles(ref_texts, col("text")).select(
            "model", col("shingles").alias("model_shingles")
        )
    )
    candidates = pairs.join(doc_stats.select("key", "words"), "key").join(
        ref_shingles, "model"
    )
    length_filtered = candidates.filter(
        col("words") >= COPY_SHARE * size("model_shingles")
    )
    removals = materialize(
        _group_lines_to_remove(frequent_lines.join(copies, "key", "left_anti"))
    )
    return removals.join(length_filtered.select("key", "model_shingles"), "key", "left")


def _find_copied_documents(doc_stats: DataFrame) -> DataFrame:
    """Return the ``key`` of each document in which frequent lines make up at least ``COPY_SHARE`` of the text.

    A line set that mostly surrounds longer content is a page template, such as a menu. A page with little
    else is not a copy, unless those lines are its entire content and that of a page on another site.
    """
    share = col("share")
    all_frequent = share == 1
    line_sets = doc_stats.groupBy("line_set").agg(
        (2 * count_if(share < 0.5) > count("*")).alias("frame"),
        (
            F.min(when(all_frequent, col("first_site")))
            < F.max(when(all_frequent, col("last_site")))
        ).alias("stands_alone"),
    )
    candidates = doc_stats.filter(share >= COPY_SHARE).join(
        materialize(line_sets), "line_set"
    )
    return candidates.filter(
        ~col("frame") | (all_frequent & col("stands_alone"))
    ).select("key")


def _match_reference_copies(frequent_lines: DataFrame, copies: DataFrame) -> DataFrame:
    """Map each non-copy document's ``key`` to a reference copy (``model``), chosen by the rarest shared line."""
    labelled = frequent_lines.join(
        copies.withColumn("model", col("key")), "key", "left"
    )
    line_refs = labelled.groupBy("line").agg(
        count("*").alias("count"), F.min("model").alias("model")
    )
    matches = frequent_lines.join(copies, "key", "left_anti").join(
        materialize(line_refs.filter("model is not null")), "line"
    )
    return matches.groupBy("key").agg(
        F.min(struct("count", "model"))["model"].alias("model")
    )


def _exempt_near_duplicates(joined: DataFrame) -> DataFrame:
    """Return each ``row`` with the line ``numbers`` to remove, or null for a near duplicate of its reference copy.

    Removing a near duplicate's unedited lines would make it look like a unique document.
    """
    shingled = _with_shingles(
        joined, when(isnotnull("model_shingles"), col("row.text"))
    )
    union_size = array_size(array_union("shingles", "model_shingles"))
    is_near_duplicate = (
        array_size("shingles") + array_size("model_shingles")
        >= (1 + COPY_SHARE) * union_size
    )
    # Unlike a plain column, an exploded column is not recomputed for each downstream filter on it.
    line_numbers = explode(
        array(when(is_near_duplicate, None).otherwise(col("numbers")))
    )
    return shingled.select("row", line_numbers.alias("numbers"))


def _with_shingles(df: DataFrame, text: Column) -> DataFrame:
    """Add a ``shingles`` column of distinct shingle hashes, which is null for null text."""
    starts = sequence(lit(1), greatest(size("words") - SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda start: xxhash64(F.slice("words", start, SHINGLE_WORDS))
    )
    tokenized = df.withColumn(
        "words", regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    )
    return tokenized.withColumn(
        "shingles", when(isnotnull("words"), array_distinct(shingles))
    )
