"""Imputes missing infraction codes from a ticket's description and fine."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from ticketmart.functions.measures import max_by_weight
from ticketmart.functions.text import normalize_description
from ticketmart.learning.results import ModelResult
from ticketmart.operators.lookup import salted_left_join
from ticketmart.schemas import NATURAL_KEY
from ticketmart.storage.scratch import materialize

# Half-life of a training ticket's weight, since codes are retired and fines increase over time.
HALF_LIFE_DAYS = 120
# Lower bound on a training ticket's weight, regardless of age.
MIN_WEIGHT = 1e-6
# Smoothing term added to the total weight, so a feature seen once does not get full confidence.
PRIOR_WEIGHT = 0.05

_FEATURE_COLUMNS = ["infraction_description", "set_fine_amount"]


def impute_missing_codes(fact: DataFrame, train_before: date) -> ModelResult:
    """Predict a code for every ticket that has none or is dated on or after ``train_before``.

    The model backs off over feature combinations, from the exact description and fine down to no
    features. Each combination predicts its most frequent training code, weighted by recency, and the
    most confident prediction is used. ``split`` is ``missing`` or ``test``. The summary compares test
    accuracy with a baseline that predicts the most frequent code for the exact description.
    """
    code = col("infraction_code")
    is_training = code.isNotNull() & (col("infraction_date") < lit(train_before))
    age_days = datediff(lit(train_before), "infraction_date")
    weight = greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), lit(MIN_WEIGHT))
    feature_counts = materialize(
        fact.groupBy(is_training.alias("trains"), *_FEATURE_COLUMNS, code).agg(
            count("*").alias("tickets"),
            F.sum(when(is_training, weight.cast("decimal(8,7)"))).alias("weight"),
        )
    )
    training_set = feature_counts.filter("trains")
    holdout_set = feature_counts.filter("NOT trains")
    inputs = holdout_set.groupBy(*_FEATURE_COLUMNS).agg(F.sum("tickets").alias("cases"))
    predictions = materialize(
        _predict(inputs, materialize(_fit_backoff_model(training_set)))
    )

    results = salted_left_join(
        fact.filter(~is_training), predictions, _FEATURE_COLUMNS, "cases", NATURAL_KEY
    ).select(
        *NATURAL_KEY,
        when(code.isNull(), "missing").otherwise("test").alias("split"),
        "predicted_code",
        "confidence",
    )
    return ModelResult(
        results,
        _evaluate_accuracy(
            holdout_set.filter(code.isNotNull()), predictions, training_set
        ),
    )


def _explode_backoff_features() -> Column:
    """Explode a description and fine into one ``clue`` feature struct per backoff level."""
    description, fine = map(col, _FEATURE_COLUMNS)
    null_text = lit(None).cast("string")
    null_fine = lit(None).cast("decimal(10,2)")
    feature_pairs = product(
        (description, normalize_description(description), null_text), (fine, null_fine)
    )
    return explode(
        array(
            *[
                struct(
                    lit(level).alias("level"), text.alias("text"), amount.alias("fine")
                )
                for level, (text, amount) in enumerate(feature_pairs)
            ]
        )
    ).alias("clue")


def _fit_backoff_model(training_set: DataFrame) -> DataFrame:
    """Compute the predicted code and its confidence for each feature combination."""
    code_weights = (
        training_set.select(_explode_backoff_features(), "infraction_code", "weight")
        .groupBy("clue", "infraction_code")
        .agg(F.sum("weight").alias("weight"))
    )
    return code_weights.groupBy("clue").agg(
        max_by_weight(col("infraction_code"), col("weight")).alias("predicted_code"),
        (F.max("weight") / (F.sum("weight") + PRIOR_WEIGHT)).alias("confidence"),
    )


def _predict(inputs: DataFrame, model: DataFrame) -> DataFrame:
    most_confident = F.max(struct("confidence", -col("clue.level"), "predicted_code"))
    scored = (
        inputs.select("*", _explode_backoff_features())
        .join(model, "clue")
        .groupBy(*inputs.columns)
        .agg(most_confident.alias("vote"))
    )
    return scored.select(*inputs.columns, "vote.predicted_code", "vote.confidence")


def _evaluate_accuracy(
    test_set: DataFrame, predictions: DataFrame, training_set: DataFrame
) -> DataFrame:
    code = col("infraction_code")
    tickets = col("tickets")
    description = struct("infraction_description").alias("description")

    def get_most_frequent_code(*keys: str) -> DataFrame:
        counts = (
            training_set.select("*", description)
            .groupBy(*keys, code)
            .agg(F.sum(tickets).alias("tickets"))
        )
        return counts.groupBy(*keys).agg(
            max_by_weight(code, tickets).alias("usual_code")
        )

    features = struct(*_FEATURE_COLUMNS).alias("features")
    scored = (
        test_set.select(features, description, code, tickets)
        .join(predictions.select(features, "predicted_code"), "features", "left")
        .join(get_most_frequent_code("description"), "description", "left")
        .withColumn(
            "baseline_code", coalesce("usual_code", get_most_frequent_code().scalar())
        )
    )

    def compute_accuracy(prediction_column: str) -> Column:
        return F.sum(
            when(col(prediction_column) == code, tickets).otherwise(0)
        ) / F.sum(tickets)

    return scored.agg(
        zeroifnull(F.sum(tickets)).alias("test_tickets"),
        compute_accuracy("predicted_code").alias("accuracy"),
        compute_accuracy("baseline_code").alias("baseline_accuracy"),
    )
