"""Training data sampling and fold assignment for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, make_valid_utf8, xxhash64

from ticketmart.llm.inputs import select_id_and_text


def assign_fold(num_folds: int) -> Column:
    """Return each row's zero-based fold: the CRC-32 of its ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents, sampled by id hash.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Labels other than
    0 and 1 are ignored. Duplicates resolve to the highest label and the text that sorts first.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.min(make_valid_utf8("text")).alias("text")
    )
