"""Parse the publisher's catalogue to find each year's files and resolve which years to load."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_extract,
    schema_of_variant,
    split,
    struct,
    transform,
    trim,
    when,
    year,
    zeroifnull,
    zip_with,
)

from ticketmart.storage.scratch import materialize

logger = logging.getLogger(__name__)

_ENVELOPE_SCHEMA = "bodies array<string>, seal string"
_RESOURCE_SCHEMA = "name string, url string, format string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a year from 2000 to 2099 as a whole word.
_YEAR_PATTERN = r"(?<![\p{L}\p{N}_])20[0-9]{2}(?![\p{L}\p{N}_])"


class CatalogError(RuntimeError):
    """Raised when the catalogue has no valid responses or no available years."""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse saved responses into resource JSON strings and a ``problem`` column, null if valid."""
    # from_json ignores anything after the first value, so wrap the body and append a checksum field.
    # It is only parsed if the preceding JSON is valid, and a body cannot forge its own digest.
    checksum = md5("body")
    envelope_json = concat(
        lit('{"bodies":['), "body", lit('],"seal":"'), checksum, lit('"}')
    )
    envelope = from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    is_well_formed = (envelope["seal"] == checksum) & (
        array_size(envelope["bodies"]) == 1
    )
    problem = (
        when(isnull("body"), "no_body")
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(
            ~from_json("body", "success boolean")["success"].eqNullSafe(True),
            "unsuccessful",
        )
    )

    # Parse entries as strings so that a non-object entry does not invalidate the others. A string
    # containing JSON then looks like an object, so also parse them as variants to check their types.
    json_entries, variant_entries = (
        from_json("body", f"result struct<resources array<{element_type}>>")["result"][
            "resources"
        ]
        for element_type in ("string", "variant")
    )
    objects = zip_with(
        json_entries,
        coalesce(variant_entries, array()),
        lambda text, variant: when(
            text.startswith("{") & ~schema_of_variant(variant).eqNullSafe("STRING"),
            text,
        ),
    )
    return responses.select(
        "response_id",
        "fetched_at",
        problem.alias("problem"),
        array_compact(objects).alias("resources"),
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the rejected responses, with the reason in ``problem``."""
    return parse_responses(responses).filter(isnotnull("problem")).drop("resources")


def build_resource_catalog(responses: DataFrame) -> DataFrame:
    """Return the distinct resources in valid responses, with the year extracted from each name.

    The responses are parsed once and materialized. Logs how many were rejected, and raises
    :class:`CatalogError` if none are valid.
    """
    # Prepend a null entry to each response so that the same aggregation also counts responses.
    resources = when(isnull("problem"), col("resources"))
    json_entries = array_prepend(coalesce(resources, array()), lit(None).cast("string"))
    counts = materialize(
        parse_responses(responses)
        .select("problem", explode(json_entries).alias("text"))
        .withColumn("entry", from_json("text", _RESOURCE_SCHEMA))
        .groupBy(
            "problem",
            isnotnull("text").alias("is_resource"),
            "entry.name",
            "entry.url",
            "entry.format",
        )
        .count()
    )
    counts_by_problem = dict(
        counts.filter("NOT is_resource").select("problem", "count").collect()
    )
    valid_count = counts_by_problem.pop(None, 0)
    if counts_by_problem:
        logger.warning(
            "Rejected catalogue responses, by problem: %s", counts_by_problem
        )
    if not valid_count:
        raise CatalogError("No catalogue response reports success")

    return counts.filter("is_resource").select(
        col("name").alias("resource_name"),
        "url",
        col("format").alias("file_format"),
        regexp_extract("name", _YEAR_PATTERN, 0).try_cast("int").alias("source_year"),
        col("count").alias("times_listed"),
    )


def get_available_years(catalog: DataFrame) -> dict[int, int]:
    """Return the resource count per available year. Raises :class:`CatalogError` if there are none."""
    resources_with_year = catalog.filter(isnotnull("source_year"))
    counts_by_year = dict(
        sorted(resources_with_year.groupBy("source_year").count().collect())
    )
    if not counts_by_year:
        raise CatalogError("The catalogue offers no year")
    return counts_by_year


def get_resources_for_years(catalog: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the distinct URLs to load for each of the given years."""
    should_load = col("source_year").isin(list(years)) & isnotnull("url")
    return catalog.filter(should_load).select("source_year", "url").distinct()


def catalog_years(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Return each available year with the number and total size of its downloaded URLs."""
    url_counts = (
        catalog.filter(isnotnull("source_year")).groupBy("source_year", "url").count()
    )
    download_sizes = files.groupBy("url").agg(
        F.sum(octet_length("content")).alias("bytes")
    )
    return (
        url_counts.join(download_sizes, "url", "left")
        .groupBy("source_year")
        .agg(
            F.sum("count").alias("resources"),
            count("url").alias("urls"),
            count("bytes").alias("downloaded"),
            zeroifnull(F.sum("bytes")).alias("total_bytes"),
        )
        .withColumn("complete", col("downloaded") == col("urls"))
        .orderBy("source_year")
    )


def find_download_gaps(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the catalogue with the downloads and return each mismatched URL with its ``problem``.

    A year cannot be loaded while any of its URLs is ``not_downloaded``. A file is never loaded
    by year if it is ``unlisted``, or if none of its resource names contains a year (``no_year``).
    """
    catalog_urls = (
        catalog.filter(isnotnull("url"))
        .groupBy("url")
        .agg(
            F.min("source_year").alias("source_year"),
            F.min("resource_name").alias("resource_name"),
        )
    )
    problem = (
        when(isnull("file_id"), "not_downloaded")
        .when(col("listed"), "no_year")
        .otherwise("unlisted")
    )
    return (
        catalog_urls.withColumn("listed", lit(True))
        .join(files.select("url", "file_id"), "url", "full")
        .filter(isnull("file_id") != isnull("source_year"))
        .select(
            "url", problem.alias("problem"), "resource_name", "source_year", "file_id"
        )
    )


def resolve_years_to_load(
    requests: DataFrame, available_years: Mapping[int, int], first_run: bool
) -> DataFrame:
    """Return the years to load for each request, with the ``rule`` that selected them.

    Explicit years take precedence, even if unavailable; a malformed list yields one ``invalid`` row.
    Next, a full refresh or first run selects every year. Otherwise the request date's year is used,
    falling back to the latest available. ``available_years`` comes from :func:`get_available_years`.
    """
    requested_years = transform(split("year_list", ","), lambda entry: trim(entry))
    has_explicit_years = col("year_list") != ""
    is_well_formed = forall(
        requested_years, lambda entry: entry.rlike(r"\A[0-9]{1,4}\z")
    )
    current_year = year("requested_on")

    def build_selection(rule: str, years):
        return struct(lit(rule).alias("rule"), years.cast("array<int>").alias("years"))

    selection = (
        when(
            has_explicit_years & is_well_formed,
            build_selection("explicit", requested_years),
        )
        .when(has_explicit_years, build_selection("invalid", lit([None])))
        .when(
            col("full_refresh"),
            build_selection("full_refresh", lit(sorted(available_years))),
        )
        .when(
            lit(first_run), build_selection("first_run", lit(sorted(available_years)))
        )
        .when(
            current_year.isin(list(available_years)),
            build_selection("current", array(current_year)),
        )
        .otherwise(build_selection("latest", lit([max(available_years)])))
    )
    resource_counts = map_from_arrays(
        lit(list(available_years)), lit(list(available_years.values()))
    )
    return (
        requests.select("request_id", selection.alias("chosen"))
        .select(
            "request_id",
            explode(array_distinct("chosen.years")).alias("year"),
            "chosen.rule",
        )
        .withColumn(
            "resources", zeroifnull(resource_counts[col("year")]).cast("bigint")
        )
    )
