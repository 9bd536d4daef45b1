"""A low-cost prefilter for operations that only apply to duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ticketmart.storage.scratch import materialize


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives.

    Only 64-bit hashes of the keys are counted. A hash collision can cause a false positive, which
    exact grouping downstream resolves, but never a false negative.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return hashed_df.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
