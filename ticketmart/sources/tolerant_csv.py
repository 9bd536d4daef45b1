"""Parse ticket files with varying headers and malformed records in one distributed pass.

Spark's CSV source applies one header and one dialect to all files, and cannot split a file
with multiline values. Here every text block carries its own member's header and
dialect, and built-in expressions split it into records and fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bool_and,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
)

from ticketmart.functions.coercion import parse_compact_date
from ticketmart.functions.text import column_name
from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.sources.archives import read_text_blocks
from ticketmart.sources.members import (
    BLOCK_CHARS,
    ESCAPED_RECORD_PATTERN,
    QUOTED_RECORD_PATTERN,
)

# Field values that are parsed as null.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Line kinds that fail a load, mapped to their error messages.
ERROR_MESSAGES = {
    "unreadable": "an archive cannot be unpacked",
    "no_member": "an archive holds no table",
    "no_header": "a file has no header",
}
NO_DATE_COLUMN_MESSAGE = "no file has the date column"

_IS_DATA_ROW = "kind IN ('complete', 'short')"


def parse_lines(
    files: DataFrame, keys: Sequence[str] = ("file_id",), block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Parse the files into one row per record, with the ten ticket columns as strings.

    ``kind`` classifies each row. A record is ``complete``, ``short`` (kept and padded with nulls)
    or ``long`` (skipped). Each member also has one ``header`` row, the only one with ``columns``
    set. An unusable file or member produces one row whose kind is in :data:`ERROR_MESSAGES`.
    """
    quoting_off = col("quoting_off")
    column_names = transform(
        _split_fields(col("header"), quoting_off), lambda name: column_name(name)
    )
    blocks = read_text_blocks(files, keys, block_chars).withColumn(
        "names", column_names
    )

    record_pattern = when(quoting_off, ESCAPED_RECORD_PATTERN).otherwise(
        QUOTED_RECORD_PATTERN
    )
    records = regexp_extract_all("body", record_pattern, 0)
    position_exprs = [
        f"int(array_position(names, '{name}')) - 1 AS {name}" for name in TICKET_COLUMNS
    ]
    blocks_with_positions = blocks.selectExpr(
        "*",
        "array_size(names) AS width",
        "if(block_no = 0, names, NULL) AS columns",
        *position_exprs,
    )
    lines = blocks_with_positions.withColumn(
        "fields",
        explode_outer(
            transform(records, lambda record: _split_fields(record, quoting_off))
        ),
    ).filter("block_no = 0 OR status != 'ok' OR fields IS NOT NULL")

    kind = (
        when(col("status") != "ok", col("status"))
        .when(isnull("width"), "no_header")
        .when(isnull("fields"), "header")
        .when(array_size("fields") > col("width"), "long")
        .when(array_size("fields") < col("width"), "short")
        .otherwise("complete")
    )
    field_values = [_get_field_value(name) for name in TICKET_COLUMNS]
    return lines.select(
        *keys, "member_no", kind.alias("kind"), "quoting_off", "columns", *field_values
    )


def filter_ticket_rows(lines: DataFrame) -> DataFrame:
    """Return the complete and padded records from :func:`parse_lines`, with file keys and member number."""
    return lines.filter(_IS_DATA_ROW).drop("kind", "quoting_off", "columns")


def parse_audit(lines: DataFrame) -> DataFrame:
    """Report each member's kept, padded and skipped row counts, and whether quoting was disabled."""
    header_fields = zeroifnull(array_size("columns")).alias("header_fields")
    return _summarise_members(lines).select(
        "file_id",
        "member_no",
        "quoting_off",
        header_fields,
        "rows_kept",
        "rows_padded",
        "rows_skipped",
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Report schema drift by grouping headers on their missing and unknown columns."""
    expected_columns = lit(list(TICKET_COLUMNS))

    def format_column_list(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    members_with_header = _summarise_members(lines).filter(isnotnull("columns"))
    return members_with_header.groupBy(
        format_column_list(array_except(expected_columns, "columns")).alias(
            "missing_columns"
        ),
        format_column_list(array_except("columns", expected_columns)).alias(
            "unknown_columns"
        ),
    ).agg(
        count("*").alias("members"),
        count_distinct("file_id").alias("files"),
        F.sum("rows_kept").alias("rows_kept"),
        bool_and(array_contains("columns", "date_of_infraction")).alias("has_date"),
    )


def validate_loads(lines: DataFrame, *keys: str) -> DataFrame:
    """Check whether each group of files sharing ``keys``, such as a year, can be loaded.

    ``status`` is ``error`` with a ``reason``, ``skipped`` if the group has no rows, or ``ok``.
    ``rows_loaded`` counts the rows with a valid date, and ``columns`` lists the ticket columns
    present in at least one member.
    """
    known_columns = array_intersect(lit(list(TICKET_COLUMNS)), "columns").alias(
        "columns"
    )
    counts_by_kind = lines.groupBy(*keys, "kind", known_columns).agg(
        count("*").alias("lines"),
        count(parse_compact_date(col("date_of_infraction"))).alias("dated"),
    )
    load_stats = counts_by_kind.groupBy(*keys).agg(
        collect_set("kind").alias("kinds"),
        array_distinct(flatten(collect_set("columns"))).alias("columns"),
        expr(f"sum(if({_IS_DATA_ROW}, lines, 0))").alias("rows_read"),
        expr(f"sum(if({_IS_DATA_ROW}, dated, 0))").alias("rows_loaded"),
    )
    is_date_column_missing = (col("rows_read") > 0) & ~array_contains(
        "columns", "date_of_infraction"
    )
    errors = [
        when(array_contains("kinds", kind), message)
        for kind, message in ERROR_MESSAGES.items()
    ]
    reason = nullif(
        concat_ws("; ", *errors, when(is_date_column_missing, NO_DATE_COLUMN_MESSAGE)),
        lit(""),
    )
    status = (
        when(reason.isNotNull(), "error")
        .when(col("rows_read") == 0, "skipped")
        .otherwise("ok")
    )
    return load_stats.select(
        *keys,
        status.alias("status"),
        reason.alias("reason"),
        "rows_read",
        "rows_loaded",
        "columns",
    )


def _summarise_members(lines: DataFrame) -> DataFrame:
    member_keys = ("file_id", "member_no", "quoting_off")
    counts_by_kind = (
        lines.filter("member_no > 0").groupBy(*member_keys, "kind", "columns").count()
    )
    return counts_by_kind.groupBy(*member_keys).agg(
        F.max("columns").alias("columns"),
        expr(f"sum(if({_IS_DATA_ROW}, count, 0))").alias("rows_kept"),
        expr("sum(if(kind = 'short', count, 0))").alias("rows_padded"),
        expr("sum(if(kind = 'long', count, 0))").alias("rows_skipped"),
    )


def _get_field_value(name: str) -> Column:
    """Return the field at the index stored in column ``name``, or null if absent or in :data:`MISSING_VALUES`."""
    field = f"get(fields, {name})"
    null_markers = ", ".join(f"'{marker}'" for marker in MISSING_VALUES)
    return expr(f"if({field} IN ({null_markers}), NULL, {field}) AS {name}")


def _split_fields(record: Column, quoting_off: Column) -> Column:
    """Split a record into fields. Most records have no quotes or escapes and need only a plain split."""
    prefixed_record = concat(lit(","), record)
    quoted_fields = regexp_extract_all(
        prefixed_record, lit(r',((?:"(?:[^"]++|"")*+")?+[^,]*+)')
    )
    escaped_fields = regexp_extract_all(
        prefixed_record, lit(r"(?s),((?:[^,\\]++|\\.?)*+)")
    )
    special_char = when(quoting_off, "\\").otherwise('"')
    return (
        when(~contains(record, special_char), split(record, ","))
        .when(quoting_off, transform(escaped_fields, _unescape))
        .otherwise(transform(quoted_fields, _unquote))
    )


def _unescape(field: Column) -> Column:
    return regexp_replace(field, r"(?s)\\(.?)", "$1")


def _unquote(field: Column) -> Column:
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'
    quoted_content = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(quoted_content, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)
