"""Clean ticket rows read as strings and cast them to the raw table's types."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    upper,
    when,
)

from ticketmart.functions import coercion
from ticketmart.functions.text import WHITE_SPACE, strip
from ticketmart.schemas import MISSING_DESCRIPTION, MISSING_LOCATION, TICKET_COLUMNS


def prepare_raw(text_rows: DataFrame, mark_missing_text: bool = True) -> DataFrame:
    """Cast and normalize the ticket columns, and drop rows without a valid date.

    An invalid value in any other column does not drop the row. A missing description becomes ``nan``
    and a missing location ``NAN``, which the dimensions count as values; if ``mark_missing_text``
    is false they stay null. Extra columns pass through unchanged.
    """

    def fill_missing(text: Column, placeholder: str) -> Column:
        return coalesce(text, lit(placeholder)) if mark_missing_text else text

    # explode blocks predicate pushdown, which would otherwise reparse the date in every filter on it.
    parsed_date = explode(array(coercion.parse_compact_date(col("date_of_infraction"))))
    valid_rows = text_rows.withColumn("date_of_infraction", parsed_date).filter(
        isnotnull("date_of_infraction")
    )
    return valid_rows.withColumns(
        {
            "infraction_code": coercion.parse_int(col("infraction_code")),
            "infraction_description": fill_missing(
                strip("infraction_description"), MISSING_DESCRIPTION
            ),
            "set_fine_amount": coercion.parse_amount(col("set_fine_amount")),
            "time_of_infraction": coercion.normalize_hhmm(col("time_of_infraction")),
            "location1": fill_missing(upper(strip("location1")), MISSING_LOCATION),
            "location2": fill_missing(upper(strip("location2")), MISSING_LOCATION),
        }
    )


def prepare_raw_any_schema(source: DataFrame) -> DataFrame:
    """Apply :func:`prepare_raw` to a DataFrame that still has the publisher's column names.

    Ticket columns are matched by name after normalizing case and whitespace; others are dropped.
    Missing columns get their default value, except for the date, which is required.
    """
    normalized_names = [
        name.strip(WHITE_SPACE).lower().replace(" ", "_") for name in source.columns
    ]
    if "date_of_infraction" not in normalized_names:
        raise ValueError(f"No date_of_infraction among the columns {source.columns}")
    by_position = source.toDF(*map(str, range(len(normalized_names))))
    matched_columns = {
        name: by_position[normalized_names.index(name)]
        for name in TICKET_COLUMNS
        if name in normalized_names
    }
    string_columns = [
        matched_columns.get(name, lit(None)).cast("string").alias(name)
        for name in TICKET_COLUMNS
    ]
    defaults = {
        name: _default_when_absent(lit(True), name)
        for name in TICKET_COLUMNS
        if name not in matched_columns
    }
    return prepare_raw(by_position.select(*string_columns)).withColumns(defaults)


def count_invalid_dates(text_rows: DataFrame) -> int:
    """Count the rows that :func:`prepare_raw` drops for a missing or invalid date."""
    return text_rows.filter(
        coercion.parse_compact_date(col("date_of_infraction")).isNull()
    ).count()


def reset_absent_columns(
    cleaned_rows: DataFrame, columns_by_year: Mapping[int, Collection[str]]
) -> DataFrame:
    """Clear the missing-value placeholders in columns absent from a ``source_year``'s files.

    ``columns_by_year`` lists each year's source columns. Any other column gets its default in that year.
    """
    replacements = {}
    for name in TICKET_COLUMNS:
        if absent_years := [
            year for year, columns in columns_by_year.items() if name not in columns
        ]:
            replacements[name] = _default_when_absent(
                col("source_year").isin(absent_years), name
            )
    return cleaned_rows.withColumns(replacements)


def _default_when_absent(is_absent: Column, name: str) -> Column:
    """Apply the column's default where ``is_absent``: null, or an empty string for the non-nullable time."""
    return when(is_absent, "" if name == "time_of_infraction" else None).otherwise(
        col(name)
    )
