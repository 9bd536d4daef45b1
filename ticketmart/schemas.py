"""Column lists and schemas shared across layers."""

# Source file columns, in raw table order.
TICKET_COLUMNS = (
    "tag_number_masked",
    "date_of_infraction",
    "infraction_code",
    "infraction_description",
    "set_fine_amount",
    "time_of_infraction",
    "location1",
    "location2",
    "officer_tag_number",
    "province",
)

# The same columns in staging and downstream layers, with the date column renamed.
STAGED_COLUMNS = tuple(
    "infraction_date" if name == "date_of_infraction" else name
    for name in TICKET_COLUMNS
)

# Staged rows that match on these columns are duplicates of the same ticket.
NATURAL_KEY = (
    "tag_number_masked",
    "infraction_date",
    "time_of_infraction",
    "infraction_code",
    "location2",
)

# Deduplication keeps the first row per natural key, ordered by these columns (nulls last).
DEDUPE_ORDER = (
    "set_fine_amount",
    "infraction_description",
    "location1",
    "officer_tag_number",
    "province",
)

# Placeholders stored in the raw table for a missing description or location.
MISSING_DESCRIPTION = "nan"
MISSING_LOCATION = "NAN"

RAW_SCHEMA = (
    "tag_number_masked string, date_of_infraction date, infraction_code int, "
    "infraction_description string, set_fine_amount decimal(10,2), time_of_infraction string, "
    "location1 string, location2 string, officer_tag_number string, province string, "
    "loaded_at timestamp"
)

STAGED_SCHEMA = (
    "tag_number_masked string, infraction_date date, infraction_code int, "
    "infraction_description string, set_fine_amount decimal(10,2), time_of_infraction string, "
    "location1 string, location2 string, officer_tag_number string, province string"
)
