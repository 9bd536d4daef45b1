"""Queries that apply the corpus operators to full input tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    lit,
    regexp_replace,
    row_number,
    sha2,
    size,
    trim,
)

from ticketmart.llm.boilerplate_lines import remove_boilerplate_lines
from ticketmart.llm.decontamination import find_contamination
from ticketmart.llm.exact_duplicates import find_exact_duplicate_groups
from ticketmart.llm.html_text import extract_main_text
from ticketmart.llm.inputs import read_table
from ticketmart.llm.mixing import MixPlan, compute_document_sizes, plan_mix
from ticketmart.llm.near_duplicates import cluster_near_duplicates
from ticketmart.llm.quality import fit_quality
from ticketmart.llm.repeated_passages import remove_repeated_passages
from ticketmart.llm.toxicity import ToxicityModel, fit_toxicity
from ticketmart.llm.training import assign_fold
from ticketmart.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from ticketmart.session import create_local_dataframe

URL_RULES = [
    {"host": "org", "path": "/", "action": ALLOW},
    {"host": "example.org", "path": "/es/", "action": BLOCK},
    {"host": "example.org", "path": "/en/1", "action": BLOCK},
    {"host": "com", "path": "/fr/", "action": ALLOW},
    {"host": "com", "path": "/de/", "action": BLOCK},
]
TOXIC_SCORE, GOOD_SCORE = 0.5, 0.7
SOURCE_WEIGHT_CYCLE = [3, 1, 2]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, and block the aliases of blocked pages."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, RULE_SCHEMA),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by 20-word window deduplication, and hash the remainder."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents")).fillna(
        {"text": ""}
    )
    # The pattern skips single spaces, which avoids nearly all regex replacements.
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return _predict_holdout(
        documents, _is_toxicity_holdout(), model.assess("text")["score"], TOXIC_SCORE
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold(4) == 2
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(documents, is_holdout, model.score("text"), GOOD_SCORE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching items."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines of each document that appear in eight or more sources."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`plan_training_mix` samples from each document."""
    usage = plan_training_mix(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on all labels outside the holdout fold."""
    return fit_toxicity(documents, labels.filter(~_is_toxicity_holdout()))


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling through ``SOURCE_WEIGHT_CYCLE`` over the sorted sources."""
    doc_sizes = compute_document_sizes(documents)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(SOURCE_WEIGHT_CYCLE)[source_index % len(SOURCE_WEIGHT_CYCLE)]
    weights = doc_sizes.select("stream.source").distinct().withColumn("weight", weight)
    return plan_mix(doc_sizes, weights, budget=1.5, max_epochs=2)


def _is_toxicity_holdout() -> Column:
    return assign_fold(5) == 0


def _predict_holdout(
    documents: DataFrame, is_holdout: Column, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
