"""Corpus input tables. Each is a Parquet file or folder named ``<name>.parquet`` in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` (as long) and ``text`` (as string) to avoid conflicts with other columns."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("fingerprint"))
