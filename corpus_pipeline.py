"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except the last
returns the ``documents`` schema. As a script, it takes an input directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ticketmart.llm.boilerplate_lines import remove_boilerplate_lines
from ticketmart.llm.decontamination import drop_contaminated
from ticketmart.llm.inputs import read_table
from ticketmart.llm.near_duplicates import drop_near_duplicates
from ticketmart.llm.queries import TOXIC_SCORE, train_toxicity_model, plan_training_mix
from ticketmart.llm.toxicity import drop_toxic
from ticketmart.session import build_session
from ticketmart.storage.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the clause grammar, using a lexicon learned from the labels.

    Each row is scored independently on its full text, so null and empty texts are kept and duplicate rows
    get the same result. As in every stage, extra columns are dropped and empty input yields empty output.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return drop_toxic(
        docs,
        train_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
        TOXIC_SCORE,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources and recompute ``n_chars`` for modified documents.

    Documents duplicated across many sources are left intact so that the next stage can keep one copy.
    A document is dropped only if it consists entirely of boilerplate found around other texts. Null and
    empty input texts pass through unchanged, and duplicate rows are cleaned identically.
    """
    cleaned_df = remove_boilerplate_lines(
        docs.select(DOCUMENT_COLUMNS), spare_copies=True
    )
    is_modified = col("n_removed_lines") > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return cleaned_df.filter(~is_modified | col("text").rlike(r"\S")).withColumn(
        "n_chars", n_chars
    )[DOCUMENT_COLUMNS]


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows with no words or a null ID are never treated as duplicates. All rows that share a retained ID
    are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text.

    Each row is evaluated independently on its full text, so null and empty texts are kept and duplicate
    rows get the same result.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as document chunks with their text, to be read in (slot, offset) order.

    Texts with no words produce no chunks. Null sources and duplicate rows get no special treatment.
    """
    return plan_training_mix(docs).texts(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the training mix in read order (slot, then offset)."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and mix a corpus for training."
    )
    parser.add_argument(
        "inputs",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the mix, which must not exist yet")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.inputs).orderBy(
        "slot", "offset"
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
