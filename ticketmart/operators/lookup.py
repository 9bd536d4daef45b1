"""A many-to-one join that salts hot keys to mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    xxhash64,
)

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 250_000


def salted_left_join(
    df: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    frequency_column: str,
    salt_columns: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``df`` to a dimension that has one row per key, using null-safe equality.

    The dimension may be of any size. Its ``frequency_column`` estimates the row count of each key.
    Hot keys are salted in proportion to that estimate, with rows assigned to salts by a hash of
    ``salt_columns``. The dimension is read twice, so it should be a stored table or
    materialized.
    """
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    left = df
    right = dimension.withColumnsRenamed(key_aliases)
    left_hash = xxhash64(*join_keys)
    right_hash = xxhash64(*key_aliases.values())
    # A leading hash key speeds up the join's sort. As an expression, it adds nothing to the shuffle size.
    conditions = [
        left_hash == right_hash,
        *(col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    ]
    if salt_counts := _compute_salt_counts(
        dimension, left_hash, frequency_column, rows_per_salt
    ):
        salt_count_map = map_from_arrays(
            lit(list(salt_counts)), lit(list(salt_counts.values()))
        )

        def get_salt_count(key_hash: Column) -> Column:
            return coalesce(salt_count_map[key_hash], lit(1)).cast("bigint")

        left = left.withColumn(
            "_salt", pmod(xxhash64(*salt_columns), get_salt_count(left_hash))
        )
        right = right.withColumn(
            "_copy", explode(sequence(lit(0), get_salt_count(right_hash) - 1))
        )
        conditions.append(col("_salt") == col("_copy"))
    return left.join(right, conditions, "left").drop(
        *key_aliases.values(), "_salt", "_copy"
    )


def _compute_salt_counts(
    df: DataFrame, key_hash: Column, frequency_column: str, min_rows: int
) -> dict[int, int]:
    """Return the salt count, by key hash, for each key that needs more than one salt.

    The total is capped at about four salts per shuffle partition. More would not improve
    parallelism, and would let the salted dimension grow with the input row count.
    """
    hot_keys = df.filter(col(frequency_column) > min_rows).orderBy(
        desc(frequency_column)
    )
    row_counts = dict(hot_keys.select(key_hash, frequency_column).take(MAX_HOT_KEYS))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(min_rows, sum(row_counts.values()) / (4 * num_partitions))
    return {
        key: math.ceil(count / rows_per_salt)
        for key, count in row_counts.items()
        if count > rows_per_salt
    }
