"""Calendar attributes of dates and time-of-day attributes of ``HHMM`` strings."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    element_at,
    format_string,
    lit,
    pmod,
    quarter,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
    weekday,
    weekofyear,
    when,
)

from ticketmart.functions.text import is_digits

# Inclusive hour ranges of the daytime buckets. All other hours, including 24 to 99, map to night.
DAYTIME_HOURS = {"Morning": (6, 11), "Afternoon": (12, 17), "Evening": (18, 22)}
NIGHT = "Night"
TIME_BUCKETS = (*DAYTIME_HOURS, NIGHT)

UNKNOWN_TIME = "0000"
MINUTES_PER_DAY = 24 * 60
_MICROS_PER_DAY = MINUTES_PER_DAY * 60 * 1_000_000


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return a ticket's calendar columns, keyed by name. Weekdays are numbered from 0 (Sunday)."""
    return {
        "infraction_year": F.year(date),
        "infraction_month": F.month(date),
        "infraction_day": dayofmonth(date),
        "day_of_week_num": dayofweek(date) - 1,
        "day_of_week_name": weekday_name(date),
        "iso_week": weekofyear(date),
        "infraction_quarter": quarter(date),
    }


def weekday_name(date: Column) -> Column:
    """Return the English weekday name, using a lookup because date formatting is much slower."""
    names = [
        "Sunday",
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
    ]
    return element_at(lit(names), dayofweek(date))


def is_weekend(date: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def year_month(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as ``YYYY-MM``."""
    return format_string("%04d-%02d", year, month)


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return year * 12 + month - 1


def month_number_of(date: Column | str) -> Column:
    """Return the :func:`month_number` of a date."""
    return month_number(F.year(date), F.month(date))


def date_literal(day: datetime.date) -> Column:
    """Create a date literal. Plain ``lit`` fails on years before 1000, which a single typo can produce."""
    return lit(day.isoformat()).cast("date")


def extract_hour(time: Column) -> Column:
    """Extract the hour from a four-digit time, even if above 23; return null for any other string."""
    return when(is_digits(time, 4, 4), substring(time, 1, 2).cast("int"))


def time_bucket(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket, or null if the hour is null."""
    bucket = when(hour.isNull(), None)
    for name, (start_hour, end_hour) in DAYTIME_HOURS.items():
        bucket = bucket.when(hour.between(start_hour, end_hour), name)
    return bucket.otherwise(NIGHT)


def is_clock_time(time: Column) -> Column:
    """Check whether the string is a valid time of day from ``0000`` to ``2359``."""
    return is_digits(time, 4, 4) & (time < "24") & (substring(time, 3, 2) < "60")


def minute_of_day(time: Column) -> Column:
    """Return minutes since midnight, or null if the time is invalid or unknown."""
    minutes = substring(time, 1, 2).cast("int") * 60 + substring(time, 3, 2).cast("int")
    return when(is_clock_time(time) & (time != UNKNOWN_TIME), minutes)


def epoch_minute(date: Column, time: Column) -> Column:
    """Convert a date and time, treated as UTC, to Unix epoch minutes; null if the time is invalid or unknown."""
    return unix_date(date).cast("bigint") * MINUTES_PER_DAY + minute_of_day(time)


def minute_to_timestamp(minute: Column) -> Column:
    """Convert an :func:`epoch_minute` to a timestamp."""
    return timestamp_seconds(minute * 60)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, _MICROS_PER_DAY)
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))
