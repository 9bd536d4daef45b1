"""Tests for the cleaning and modelling rules against manually computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    dicts,
    make_fact_df,
    make_input_df,
    make_raw_df,
    make_batch_row,
    ticket,
    values,
)
from ticketmart.functions import calendar, coercion
from ticketmart.functions.addresses import street_of
from ticketmart.marts.dimensions import dim_infraction_codes
from ticketmart.marts.rollups import monthly_totals
from ticketmart.marts.staging import stage_tickets
from ticketmart.quality.checks import NOT_NULL, UNIQUE, run_checks
from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.sources.cleaning import prepare_raw_any_schema, prepare_raw


def bucket_of(time):
    return calendar.time_bucket(calendar.extract_hour(time))


EXAMPLES = {
    coercion.parse_compact_date: {
        "\N{EM SPACE}20240229\n": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
        **dict.fromkeys(
            [
                "20230229",
                "20231301",
                "20230100",
                "00000101",
                "+2023010",
                "202301011",
                "",
                None,
            ]
        ),
    },
    coercion.parse_int: {
        "29.7": 29,
        "-0.9": 0,
        "2.9e1": 29,
        "0." + "9" * 40: 0,
        "0" * 50 + "7": 7,
        "1e-999999999": 0,
        "0e999": 0,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "1e999999999", "1 0", "1e", "--1", "", None]),
    },
    coercion.parse_amount: {
        "32.505": Decimal("32.51"),
        "-32.505": Decimal("-32.51"),
        "1.004999999999999999999999": Decimal("1.00"),
        "1.2e2": Decimal(120),
        **dict.fromkeys(["100000000", "99999999.995", "$35", "35,00", "NaN", "35f"]),
    },
    coercion.normalize_hhmm: {
        "930.0": "0930",
        "-5": "-005",
        "12345": "12345",
        "00930": "0930",
        "9:30": "0000",
    },
    bucket_of: {
        **dict.fromkeys(["0000", "0559", "2300", "2400", "9999"], "Night"),
        **dict.fromkeys(["0600", "1199"], "Morning"),
        **dict.fromkeys(["1200", "1759"], "Afternoon"),
        **dict.fromkeys(["1800", "2259"], "Evening"),
        **dict.fromkeys(["-005", "+930", " 930", "9.30"]),
    },
    calendar.minute_of_day: {
        "0001": 1,
        "2359": 1439,
        **dict.fromkeys(["0000", "2400", "1260", "1a00"]),
    },
    street_of: {
        "12\t ELM  ST ": "ELM ST",
        "12A ELM ST": "12A ELM ST",
        "1 2 X": "2 X",
        "\t": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    input_df = spark.createDataFrame(
        [(text,) for text in EXAMPLES[function]], "text string"
    )
    result_df = input_df.withColumn("result", function(col("text")))
    assert dict(values(result_df, "text", "result")) == EXAMPLES[function]


@pytest.mark.parametrize(
    ("marked", "expected"), [(True, ("nan", "NAN", "")), (False, (None, None, ""))]
)
def test_null_text_is_replaced_with_sentinel_unless_disabled(spark, marked, expected):
    row = make_batch_row(infraction_description=None, location1=None, location2=" ")
    batch_df = make_input_df(spark, "ticket_batches", [row])
    assert values(
        prepare_raw(batch_df, marked),
        "infraction_description",
        "location1",
        "location2",
    ) == [expected]


def test_columns_are_matched_by_name_and_missing_columns_use_defaults(spark):
    header = [
        " Date Of Infraction",
        "LOCATION2",
        "location2",
        "Set Fine Amount",
        "extra.column",
    ]
    cleaned_df = prepare_raw_any_schema(
        spark.createDataFrame([(20230310, " a ", "b", 32.5, "x")], header)
    )

    assert tuple(cleaned_df.columns) == TICKET_COLUMNS
    assert cleaned_df.first() == (
        None,
        date(2023, 3, 10),
        None,
        None,
        32.5,
        "",
        None,
        "A",
        None,
        None,
    )
    with pytest.raises(ValueError, match="date_of_infraction"):
        prepare_raw_any_schema(spark.range(1))


def test_calendar_columns_at_year_boundary(spark):
    fact_df = make_fact_df(spark, [ticket(day="2021-01-01"), ticket(day="2024-01-07")])
    columns = [
        "infraction_year",
        "iso_week",
        "day_of_week_num",
        "day_of_week_name",
        "is_weekend",
    ]
    assert values(fact_df, *columns) == [
        (2021, 53, 5, "Friday", False),
        (2024, 1, 0, "Sunday", True),
    ]


def test_deduplication_keeps_entire_row_with_lowest_fine(spark):
    duplicates = [
        ticket(fine=None, province="AA"),
        ticket(fine="40"),
        ticket(address=" 1 elm st", province="ZZ"),
    ]
    assert values(make_fact_df(spark, duplicates), "set_fine_amount", "province") == [
        (30, "ZZ")
    ]


def test_code_dimension_uses_most_frequent_description_and_fine_pair(spark):
    variants = [("A", "30")] * 3 + [("B", "40")] * 2 + [("B", "50")] * 2
    staged_df = stage_tickets(
        make_raw_df(
            spark, [ticket(description=text, fine=fine) for text, fine in variants]
        )
    )
    codes_df = dim_infraction_codes(staged_df)
    assert values(codes_df, "infraction_description", "standard_fine_amount") == [
        ("A", 30)
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_average_fine_rounds_half_cent_away_from_zero(spark, sign):
    fact_df = make_fact_df(
        spark, [ticket(fine, fine=sign * Decimal(fine)) for fine in ("1.00", "1.01")]
    )
    assert values(monthly_totals(fact_df), "avg_fine_cad") == [sign * 1.01]


def test_checks_count_null_rows_and_duplicate_values(spark):
    df = spark.createDataFrame(
        [(key, 1) for key in [None, None, *"aaabbA"]], "key string, n int"
    )
    report = run_checks(
        {"model": df}, {"model": {"key": [NOT_NULL, UNIQUE], "n": [NOT_NULL]}}
    )
    outcomes = [(row["failures"], row["passed"]) for row in dicts(report.results)]
    assert outcomes == [(2, False), (2, False), (0, True)]
    assert not report.passed
