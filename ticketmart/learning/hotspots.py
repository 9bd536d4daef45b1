"""Predicts which known addresses will be ticketed in an upcoming quarter."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    avg,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log1p,
    months_between,
    try_divide,
    var_pop,
    when,
)

from ticketmart.analysis.streets import filter_tickets_with_address
from ticketmart.learning.results import ModelResult
from ticketmart.storage.scratch import materialize

logger = logging.getLogger(__name__)

HORIZON_MONTHS = 3
# An address's features are its ticket counts over these lookback windows before the quarter.
LOOKBACK_MONTHS = (3, 12, 24, 48)
# Probabilities are rounded to this many decimal places when computing the AUC.
AUC_DECIMAL_PLACES = 5

_LOOKBACK_COUNT_COLUMNS = [f"last_{months}" for months in LOOKBACK_MONTHS]


def predict_address_hotspots(fact: DataFrame, quarter_start: date) -> ModelResult:
    """Predict each previously ticketed address's probability of a ticket in the quarter, alongside the outcome.

    A logistic regression is trained on one earlier quarter to avoid leaking data from ``quarter_start``
    onward. It uses the same quarter of the prior year to match seasonality or, if that lacks either
    class, the latest quarter with both. The summary reports that quarter as ``trained_on``, and compares
    the ROC AUC with that of ``recent_tickets`` (the trailing 12-month count) and the mean squared
    error with that of the best constant prediction. If no quarter has both classes, ``trained_on``
    is null and every address gets the smoothed positive rate of the latest quarter.
    """
    tickets = filter_tickets_with_address(fact)
    age = ceil(months_between(lit(quarter_start), "infraction_date")).alias("age")
    monthly_counts = tickets.groupBy("street_address", age).agg(
        count("*").alias("tickets")
    )
    monthly_counts = materialize(monthly_counts.filter(col("age") > -HORIZON_MONTHS))
    histories = _build_address_histories(monthly_counts, 0)

    outcomes = _count_outcomes_by_age(monthly_counts)
    eligible_ages = [
        age
        for age, (known_count, positive_count) in outcomes.items()
        if 0 < positive_count < known_count
    ]
    training_age = 12 if 12 in eligible_ages else min(eligible_ages, default=None)
    if training_age is None:
        logger.warning(
            "No earlier quarter has both outcomes, so all addresses get the same chance"
        )
        known_count, positive_count = outcomes.get(HORIZON_MONTHS, (0, 0))
        scored = histories.withColumn(
            "probability", lit((positive_count + 1) / (known_count + 2))
        )
    else:
        # Most addresses share a few short histories, so collapse identical examples into weighted rows.
        examples = materialize(
            _build_address_histories(monthly_counts, training_age)
            .groupBy(*_LOOKBACK_COUNT_COLUMNS, "was_ticketed")
            .count()
        )
        labelled = _with_features(examples).withColumn(
            "label", col("was_ticketed").cast("double")
        )
        model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            labelled
        )
        scored = model.transform(_with_features(histories))
        scored = scored.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )

    predictions = scored.select(
        "street_address",
        col("last_12").alias("recent_tickets"),
        "probability",
        "was_ticketed",
    )
    trained_on = add_months(lit(quarter_start), -lit(training_age).cast("int"))
    return ModelResult(
        predictions,
        _evaluate_predictions(predictions).withColumn("trained_on", trained_on),
    )


def _build_address_histories(monthly_counts: DataFrame, start_age: int) -> DataFrame:
    """Build lookback counts and next-quarter labels for addresses known ``start_age`` months before the target quarter."""
    age = col("age") - start_age
    lookback_counts = [
        F.sum(when(age.between(1, lookback), col("tickets")).otherwise(0)).alias(name)
        for name, lookback in zip(_LOOKBACK_COUNT_COLUMNS, LOOKBACK_MONTHS)
    ]
    label = bool_or(age.between(1 - HORIZON_MONTHS, 0)).alias("was_ticketed")
    return (
        monthly_counts.groupBy("street_address")
        .agg(F.max(age).alias("oldest"), *lookback_counts, label)
        .filter("oldest > 0")
    )


def _count_outcomes_by_age(monthly_counts: DataFrame) -> dict[int, tuple[int, int]]:
    """Count known addresses and the positives among them for each earlier quarter, keyed by start age in months."""
    start_age = (ceil(col("age") / HORIZON_MONTHS) * HORIZON_MONTHS).alias("start_age")
    active_quarters = (
        monthly_counts.filter("age > 0")
        .groupBy("street_address")
        .agg(collect_set(start_age).alias("ages"))
    )
    address_quarters = active_quarters.select(
        explode("ages").alias("age"), array_max("ages").alias("first")
    )
    quarter_counts = (
        address_quarters.groupBy("age")
        .agg(count("*"), count_if(col("age") == col("first")))
        .collect()
    )
    outcomes, known_count = {}, 0
    for age, ticketed_count, new_count in sorted(quarter_counts, reverse=True):
        outcomes[age] = known_count, ticketed_count - new_count
        known_count += new_count
    return {HORIZON_MONTHS: (known_count, 0)} | outcomes


def _with_features(histories: DataFrame) -> DataFrame:
    log_counts = {f"log_{name}": log1p(name) for name in _LOOKBACK_COUNT_COLUMNS}
    return VectorAssembler(inputCols=list(log_counts), outputCol="features").transform(
        histories.withColumns(log_counts)
    )


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    label = col("was_ticketed").cast("double")
    return predictions.agg(
        avg(F.pow(col("probability") - label, 2)).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    ).withColumns(
        {
            "auc": _area_under_roc(
                predictions, F.round("probability", AUC_DECIMAL_PLACES)
            ),
            "recent_tickets_auc": _area_under_roc(predictions, col("recent_tickets")),
        }
    )


def _area_under_roc(predictions: DataFrame, score: Column) -> Column:
    """Compute ROC AUC, the probability that a positive outranks a negative, from counts per distinct score."""
    score_counts = predictions.groupBy(score.alias("score")).agg(
        count_if("was_ticketed").alias("hits"),
        count_if(~col("was_ticketed")).alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("score")) - col("misses") / 2
    pair_count = F.sum("hits").cast("double") * F.sum("misses")
    return (
        score_counts.withColumn("wins", col("hits") * negatives_below)
        .agg(try_divide(F.sum("wins"), pair_count))
        .scalar()
    )
