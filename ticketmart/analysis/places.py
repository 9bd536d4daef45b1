"""Resolve free-text locations to canonical places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    get,
    isnull,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from ticketmart.analysis.street_names import build_street_dictionary
from ticketmart.functions.addresses import has_address
from ticketmart.functions.text import empty_to_null, collapse_whitespace, strip_accents
from ticketmart.operators.ranking import numbered
from ticketmart.storage.scratch import materialize

# A free-text remark is delimited by punctuation, or ends where a house number and street begin.
_SEGMENT_DELIMITER_PATTERN = r"[,;()#]| - |(?<=\p{L}) (?=[0-9]++[A-Z]? \S++ )"
_INTERSECTION_PATTERN = " ?[/&@] ?| AND | AT | NEAR "
# Allow a letter suffix or a missing space before the street, but exclude ordinals such as 5TH AVE.
_HOUSE_NUMBER_PATTERN = r"\A0*([0-9]++)(?!(?:ST|ND|RD|TH)\b)([A-Z](?= ))? ?"


def resolve_addresses(fact: DataFrame) -> DataFrame:
    """Map each distinct ``location2`` to a canonical ``place``, with that place's ticket count and rank.

    A place is a street address or, without a house number, an intersection or a whole street.
    ``resolution`` is ``exact`` if the text equals the place, ``normalized`` if only normalization was
    needed, ``corrected`` if a misspelled or incomplete street was replaced, and ``unresolved``, with a
    null place, if no street was recognized.
    """
    location_counts = (
        fact.filter(has_address()).groupBy("location2").agg(count("*").alias("tickets"))
    )
    resolved = materialize(resolve_locations(materialize(location_counts)))
    place_counts = (
        resolved.dropna(subset="place")
        .groupBy("place")
        .agg(F.sum("tickets").alias("place_tickets"))
    )
    ranked = numbered(
        place_counts, [], [desc("place_tickets"), col("place")], "place_rank"
    )
    return resolved.join(ranked, "place", "left").select(
        *resolved.columns, "place_tickets", "place_rank"
    )


def resolve_locations(locations: DataFrame) -> DataFrame:
    """Add address components and ``place`` to a materialized table of distinct ``location2`` and ``tickets``.

    Each text segment, and each side of an intersection, is looked up in the street dictionary. The address
    is the segment with a house number, or else with the most ticketed street; the rest are ignored as remarks.
    """
    mentions = materialize(_extract_street_mentions(locations))
    side_struct = struct(
        isnull("house_number"), "side", "house_number", "street", "corrected"
    )
    segments = (
        mentions.join(build_street_dictionary(mentions), "text")
        .groupBy("location2", "segment")
        .agg(
            bool_and(isnull("house_number")).alias("unnumbered"),
            F.max("fame").alias("fame"),
            sort_array(collect_list(side_struct)).alias("sides"),
        )
    )
    best_sides = F.min(struct("unnumbered", -col("fame"), "segment", "sides"))["sides"]
    best_matches = segments.groupBy("location2").agg(
        get(best_sides, 0).alias("main"), get(best_sides, 1).alias("other")
    )

    cross_street = nullif("other.street", "main.street")
    is_intersection = isnull("main.house_number") & cross_street.isNotNull()
    intersection = array_join(sort_array(array("main.street", "other.street")), " / ")
    place = when(is_intersection, intersection).otherwise(
        empty_to_null(concat_ws(" ", "main.house_number", "main.street"))
    )
    resolution = (
        when(isnull("main"), "unresolved")
        .when(
            col("main.corrected") | (is_intersection & col("other.corrected")),
            "corrected",
        )
        .when(place == col("location2"), "exact")
        .otherwise("normalized")
    )
    return locations.join(best_matches, "location2", "left").select(
        "location2",
        "tickets",
        resolution.alias("resolution"),
        "main.house_number",
        "main.street",
        cross_street.alias("cross_street"),
        place.alias("place"),
    )


def _extract_street_mentions(locations: DataFrame) -> DataFrame:
    """Extract ``house_number`` and normalized ``text`` for each ``segment`` and ``side`` that could name a street."""
    normalized = translate(
        strip_accents(col("location2")), ".'\N{RIGHT SINGLE QUOTATION MARK}", " "
    )
    cleaned = collapse_whitespace(regexp_replace(normalized, r"\A([0-9]++),", "$1 "))
    house_number = concat(
        *(regexp_extract("text", _HOUSE_NUMBER_PATTERN, group) for group in (1, 2))
    )
    return (
        locations.select(
            "*",
            posexplode(split(cleaned, _SEGMENT_DELIMITER_PATTERN)).alias(
                "segment", "sides"
            ),
        )
        .select(
            *locations.columns,
            "segment",
            posexplode(split(trim("sides"), _INTERSECTION_PATTERN)).alias(
                "side", "text"
            )
        )
        .withColumns(
            {
                "house_number": empty_to_null(house_number),
                "text": regexp_replace("text", _HOUSE_NUMBER_PATTERN, ""),
            }
        )
        .filter(col("text").rlike(r"\p{L}"))
    )
