"""Result type shared by the models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and a small ``summary`` of evaluation metrics."""

    rows: DataFrame
    summary: DataFrame
