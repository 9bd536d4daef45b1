"""The staged and enriched layers. Both use only narrow transformations, so neither shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lpad, trim, upper

from ticketmart.functions import calendar
from ticketmart.functions.text import empty_to_null


def stage_tickets(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Drop raw rows with a null tag or date and standardize the rest, keeping any ``passthrough_columns``."""
    valid_df = raw.filter(
        "tag_number_masked IS NOT NULL AND date_of_infraction IS NOT NULL"
    )
    return standardize(valid_df, *passthrough_columns)


def standardize(raw: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Trim and upper-case text, normalize times to four characters, and convert empty strings to null."""

    def normalize_text(name: str):
        return empty_to_null(upper(trim(name))).alias(name)

    time = coalesce("time_of_infraction", lit(calendar.UNKNOWN_TIME))
    return raw.select(
        "tag_number_masked",
        col("date_of_infraction").alias("infraction_date"),
        "infraction_code",
        trim("infraction_description").alias("infraction_description"),
        "set_fine_amount",
        lpad(time, 4, "0").alias("time_of_infraction"),
        normalize_text("location1"),
        normalize_text("location2"),
        empty_to_null("officer_tag_number").alias("officer_tag_number"),
        normalize_text("province"),
        *passthrough_columns,
    )


def enrich_tickets(staged: DataFrame) -> DataFrame:
    """Add the calendar columns, the hour, the time-of-day bucket and the weekend flag."""
    date = col("infraction_date")
    hour = calendar.extract_hour(col("time_of_infraction"))
    with_calendar = staged.withColumns(
        {**calendar.calendar_attributes(date), "infraction_hour": hour}
    )
    return with_calendar.withColumns(
        {
            "time_of_day_bucket": calendar.time_bucket(col("infraction_hour")),
            "is_weekend": calendar.is_weekend(date),
        }
    )
