"""Not-null and uniqueness checks."""

import logging
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ticketmart.marts.models import Models
from ticketmart.operators.repeats import find_duplicate_candidates
from ticketmart.session import create_local_dataframe, run_concurrently
from ticketmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

NOT_NULL, UNIQUE = "not_null", "unique"
_REQUIRED, _KEY = (NOT_NULL,), (NOT_NULL, UNIQUE)

# Required checks, keyed by model and column.
DECLARED_CHECKS = {
    "stage_tickets": {"tag_number_masked": _REQUIRED, "infraction_date": _REQUIRED},
    "enrich_tickets": {"tag_number_masked": _REQUIRED, "infraction_date": _REQUIRED},
    "fact_tickets": {
        "ticket_id": _KEY,
        "tag_number_masked": _REQUIRED,
        "infraction_date": _REQUIRED,
    },
    "dim_infraction_codes": {"infraction_code_id": _KEY, "infraction_code": _KEY},
    "dim_locations": {"location_key": _KEY, "location1": _REQUIRED},
    "rpt_tickets_monthly": {"year": _REQUIRED, "month": _REQUIRED, "year_month": _KEY},
    "rpt_top_streets": {"street_address": _KEY, "ticket_count": _REQUIRED},
}

# A view that only adds columns has the same rows as its source, so one scan can check both.
_CHECKED_WITHIN = {"stage_tickets": "enrich_tickets"}

_RESULT_SCHEMA = "model string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class QualityReport:
    """Check results, one row per check, and the overall pass/fail status."""

    results: DataFrame
    passed: bool


def check_not_null(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each failing row once per null in ``columns``, with that column's name in ``column_name``."""
    null_columns = array_compact(array(*[when(isnull(name), name) for name in columns]))
    invalid_df = frame.filter(reduce(operator.or_, map(isnull, columns)))
    return invalid_df.select(explode(null_columns).alias("column_name"), "*")


def check_unique(frame: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Return the duplicate non-null values of each named key with their occurrence counts."""
    return (
        frame.select(*[key.cast("string").alias(name) for name, key in keys.items()])
        .unpivot([], list(keys), "check_name", "key_value")
        .filter(isnotnull("key_value"))
        .groupBy("check_name", "key_value")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )


def run_checks(
    models: Models, checks: Mapping[str, Mapping[str, Sequence[str]]] = DECLARED_CHECKS
) -> QualityReport:
    """Run all checks and log any failures.

    ``failures`` counts null rows for a not-null check and duplicated values for a uniqueness
    check. All not-null checks on a model share one scan. Uniqueness checks count hashes first,
    then compare actual values only for the few duplicate candidates.
    """
    null_inputs = defaultdict(list)
    for model, columns in checks.items():
        view = _CHECKED_WITHIN.get(model)
        null_inputs[view if view in checks else model] += [
            _null_check_input(model, column) for column in columns
        ]
    count_dfs = [
        _count_null_failures(models[model], inputs)
        for model, inputs in null_inputs.items()
    ]
    keys = [
        (model, column)
        for model, columns in checks.items()
        for column in columns
        if UNIQUE in columns[column]
    ]
    count_dfs += [
        _count_uniqueness_failures(models[model], model, column)
        for model, column in keys
    ]
    failure_counts = {
        tuple(check): failures
        for *check, failures in reduce(DataFrame.union, count_dfs).collect()
    }
    results = []
    for model, columns in checks.items():
        for column, check_names in columns.items():
            for check_name in check_names:
                failures = failure_counts.get((model, column, check_name), 0)
                if failures:
                    logger.warning(
                        "%s.%s fails %s %d time(s)", model, column, check_name, failures
                    )
                results.append(
                    {
                        "model": model,
                        "column_name": column,
                        "check_name": check_name,
                        "failures": failures,
                        "passed": not failures,
                    }
                )
    passed = all(result["passed"] for result in results)
    level = logging.INFO if passed else logging.WARNING
    logger.log(
        level,
        "%d checks ran; overall they %s",
        len(results),
        "pass" if passed else "fail",
    )
    return QualityReport(
        create_local_dataframe(count_dfs[0].sparkSession, results, _RESULT_SCHEMA),
        passed,
    )


def record_checks(models: Models, warehouse: Warehouse) -> QualityReport:
    """Run the declared checks and write the timestamped results and overall status to the warehouse."""
    report = run_checks(models)
    results_df = report.results.withColumn("checked_at", current_timestamp()).coalesce(
        1
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.check_results.append(results_df),
        lambda: warehouse.record_summary(
            "checks", {"overall": "pass" if report.passed else "fail"}
        ),
    )
    return report


def _null_check_input(model: str, column: str) -> Column:
    """Build the (model, column_name, is_null) struct for a column's not-null check."""
    return struct(
        lit(model).alias("model"),
        lit(column).alias("column_name"),
        isnull(column).alias("is_null"),
    )


def _count_null_failures(frame: DataFrame, null_inputs: list[Column]) -> DataFrame:
    """Count nulls, returning one (model, column, check, failures) row per column."""
    null_flags_df = frame.select(inline(array(*null_inputs)))
    return null_flags_df.groupBy("model", "column_name").agg(
        lit(NOT_NULL), count_if("is_null")
    )


def _count_uniqueness_failures(frame: DataFrame, model: str, column: str) -> DataFrame:
    """Count duplicated values in ``column``, returning one (model, column, check, failures) row."""
    keys_df = frame.select(col(column).cast("string").alias("key")).dropna()
    duplicates_df = check_unique(
        find_duplicate_candidates(keys_df, ["key"]), {UNIQUE: col("key")}
    )
    return duplicates_df.agg(lit(model), lit(column), lit(UNIQUE), count("*"))
