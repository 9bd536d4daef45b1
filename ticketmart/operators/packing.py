"""Column ordering that improves shuffle compression of ticket rows."""

from pyspark.sql import DataFrame

# A variable-length string shifts the offsets of all later strings, reducing repetition across rows.
_TRAILING_COLUMNS = (
    "tag_number_masked",
    "time_of_infraction",
    "location1",
    "infraction_code",
    "set_fine_amount",
    "infraction_description",
    "location2",
)


def move_varying_columns_last(tickets: DataFrame) -> DataFrame:
    """Reorder columns so that those whose values tend to repeat across adjacent rows come first."""
    trailing_columns = [name for name in _TRAILING_COLUMNS if name in tickets.columns]
    return tickets.select(*tickets.drop(*trailing_columns).columns, *trailing_columns)
