"""Grouped sums with a grand total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

TOTAL_LABEL = "all"


def sum_with_grand_total(
    df: DataFrame, key: str, label_column: str, measures: dict[str, Column]
) -> DataFrame:
    """Sum each measure by ``key``, cast to string in ``label_column``, and add an ``'all'`` grand total row.

    Null sums become 0. Unlike ``rollup``, this returns the total row even for an empty input.
    """
    subtotals = df.groupBy(col(key).cast("string").alias(label_column)).agg(
        *[zeroifnull(F.sum(measure)).alias(name) for name, measure in measures.items()]
    )
    grand_total = subtotals.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in measures]
    )
    return subtotals.unionByName(grand_total.withColumn(label_column, lit(TOTAL_LABEL)))
