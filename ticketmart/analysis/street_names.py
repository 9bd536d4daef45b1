"""Build a lookup table from street spelling variants to canonical streets, using only the ticket data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    isnotnull,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    split,
    str_to_map,
    struct,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from ticketmart.operators.ranking import first_per_group
from ticketmart.operators.spelling import delete_char_at
from ticketmart.storage.scratch import materialize

# Canonical street types and compass directions, mapped to their alternative spellings.
STREET_TYPES = {
    "AVE": ("AV", "AVENUE"),
    "BLVD": ("BLV", "BOUL", "BOULEVARD"),
    "CIR": ("CIRCLE", "CRCL"),
    "CRES": ("CR", "CRESCENT"),
    "CRT": ("COURT", "CT"),
    "DR": ("DRIVE", "DRV"),
    "GDNS": ("GARDENS",),
    "HWY": ("HIGHWAY",),
    "LANE": ("LN",),
    "PKWY": ("PARKWAY",),
    "PL": ("PLACE",),
    "PLATZ": (),
    "RD": ("ROAD",),
    "SQ": ("SQUARE",),
    "ST": ("STR", "STREET"),
    "TER": ("TERR", "TERRACE"),
    "TRL": ("TRAIL",),
    "WAY": (),
}
DIRECTIONS = {"E": ("EAST",), "N": ("NORTH",), "S": ("SOUTH",), "W": ("WEST",)}

# A typo must be within MAX_TYPO_EDITS of a name that is at least MIN_FREQUENCY_RATIO times as frequent.
MAX_TYPO_EDITS = 2
MIN_FREQUENCY_RATIO = 3
# Characters required per allowed edit, so that short names do not all match each other.
CHARS_PER_EDIT = 4
# Blocking key length. Similar names have similar prefixes, so candidates are joined by prefix, then compared in full.
KEY_CHARS = 12
# Minimum tickets with a house number for text without a street type to count as a street rather than a remark.
MIN_UNTYPED_TICKETS = 3

_STREET_KEY_COLUMNS = ["name", "kind"]


def build_street_dictionary(mentions: DataFrame) -> DataFrame:
    """Map each recognized ``text`` to its canonical ``street``, that street's ticket count and a ``corrected`` flag.

    ``mentions`` is a materialized table with ``text``, ``house_number`` and ``tickets`` columns.
    """
    parsed_names = materialize(
        _parse_street_names(
            mentions.groupBy("text").agg(F.sum("tickets").alias("tickets"))
        )
    )
    address_counts = mentions.join(parsed_names, "text").groupBy(
        *_STREET_KEY_COLUMNS, "house_number"
    )
    address_counts = materialize(address_counts.agg(F.sum("tickets").alias("tickets")))
    streets = materialize(
        address_counts.groupBy(_STREET_KEY_COLUMNS).agg(
            F.sum("tickets").alias("tickets"),
            _sum_tickets_with_house_number().alias("numbered"),
        )
    )
    corrected = parsed_names.join(
        _find_spelling_corrections(streets, parsed_names, address_counts),
        _STREET_KEY_COLUMNS,
        "left",
    ).select(
        "text",
        isnotnull("correct").alias("corrected"),
        *(
            coalesce(f"correct.{column}", column).alias(column)
            for column in _STREET_KEY_COLUMNS
        ),
    )
    valid_streets = streets.filter(
        (col("kind") != "") | (col("numbered") >= MIN_UNTYPED_TICKETS)
    )
    return corrected.join(valid_streets, _STREET_KEY_COLUMNS).select(
        "text",
        "corrected",
        trim(concat_ws(" ", *_STREET_KEY_COLUMNS)).alias("street"),
        col("tickets").alias("fame"),
    )


def _parse_street_names(text_counts: DataFrame) -> DataFrame:
    """Parse ``text`` into a ``name`` and a canonical ``kind`` such as ``AVE W``; ``whole`` flags a full parse.

    A street may end at any street-type token, with the remaining tokens treated as a remark. The longest
    parse is chosen unless a shorter one occurs far more often without a remark.
    """
    words = col("words")
    word_count = array_size("words")
    type_positions = F.filter(
        sequence(lit(1), word_count),
        lambda pos: (pos > 1) & _in_vocabulary(STREET_TYPES, words[pos - 1]),
    )
    end = col("end")
    has_direction = _in_vocabulary(DIRECTIONS, get(words, end))
    direction_lengths = (
        when(has_direction & (word_count == end + 1), lit([1]))
        .when(has_direction, lit([0, 1]))
        .otherwise(lit([0]))
    )
    direction = when(col("extra") == 1, _canonicalize(DIRECTIONS, get(words, end)))
    candidate_parses = materialize(
        text_counts.withColumn("words", split("text", " "))
        .withColumn("end", explode_outer(type_positions))
        .withColumn("extra", explode(direction_lengths))
        .select(
            "text",
            "tickets",
            array_join(F.slice(words, 1, coalesce(end - 1, word_count)), " ").alias(
                "name"
            ),
            concat_ws(
                " ", _canonicalize(STREET_TYPES, get(words, end - 1)), direction
            ).alias("kind"),
            coalesce(word_count - end - col("extra"), lit(0)).alias("unread"),
        )
    )
    full_parse_counts = (
        candidate_parses.filter("unread = 0")
        .groupBy(_STREET_KEY_COLUMNS)
        .agg(F.sum("tickets").alias("alone"))
    )
    is_frequent = col("alone") * MIN_FREQUENCY_RATIO > F.max("alone").over(
        Window.partitionBy("text")
    )
    ranked = candidate_parses.join(
        full_parse_counts, _STREET_KEY_COLUMNS, "left"
    ).withColumn("rank", when(is_frequent, col("unread")))
    best_parses = first_per_group(
        ranked, ["text"], [asc_nulls_last("rank"), length("name"), col("unread")]
    )
    return best_parses.select(
        "text", *_STREET_KEY_COLUMNS, (col("unread") == 0).alias("whole")
    )


def _find_spelling_corrections(
    streets: DataFrame, parsed_names: DataFrame, address_counts: DataFrame
) -> DataFrame:
    """Map each misspelled street, keyed by ``name`` and ``kind``, to the ``correct`` street.

    Name similarity is not enough, since real streets can differ by one letter. A typo should also
    share house numbers with the correct street: at least half of its tickets with a house number
    must be matched by tickets at the same number under the correct name. This support is computed
    for every candidate before the best one is selected.
    """
    target_addresses = address_counts.select(
        struct(*_STREET_KEY_COLUMNS).alias("correct"),
        "house_number",
        col("tickets").alias("there"),
    )
    matched_tickets = F.sum(least("tickets", zeroifnull("there")))
    scored_candidates = (
        _find_correction_candidates(streets, parsed_names)
        .join(address_counts, _STREET_KEY_COLUMNS)
        .join(target_addresses, ["correct", "house_number"], "left")
        .groupBy(*_STREET_KEY_COLUMNS, "correct", "edits", "correct_tickets")
        .agg((matched_tickets / _sum_tickets_with_house_number()).alias("support"))
    )
    valid_candidates = scored_candidates.filter(
        "edits = 0 OR coalesce(support >= 0.5, edits = 1)"
    )
    sort_order = [
        desc("support"),
        col("edits"),
        desc("correct_tickets"),
        col("correct"),
    ]
    corrections = materialize(
        first_per_group(valid_candidates, _STREET_KEY_COLUMNS, sort_order).select(
            *_STREET_KEY_COLUMNS, "correct"
        )
    )
    # Follow one more hop: a rare typo may map to a more frequent typo that has its own correction.
    next_hop = corrections.select(struct(*_STREET_KEY_COLUMNS), "correct").toDF(
        "correct", "final"
    )
    return corrections.join(next_hop, "correct", "left").select(
        *_STREET_KEY_COLUMNS, coalesce("final", "correct").alias("correct")
    )


def _find_correction_candidates(
    streets: DataFrame, parsed_names: DataFrame
) -> DataFrame:
    """Find all candidate spelling corrections for each street.

    A street with a type is compared with names of the same ``kind``. If it has none, the type may be
    missing, misspelled or joined to the name, so it is compared with the names and full spellings of
    all streets. Spaces are ignored.
    """
    target_street = struct(*_STREET_KEY_COLUMNS).alias("correct")
    empty_kind = lit("")
    full_spellings = parsed_names.filter("whole").join(streets, _STREET_KEY_COLUMNS)
    forms = materialize(
        streets.select(target_street, "tickets", "kind", "name")
        .union(streets.select(target_street, "tickets", empty_kind, "name"))
        .union(full_spellings.select(target_street, "tickets", empty_kind, "text"))
        .toDF("correct", "correct_tickets", "kind", "form")
        .withColumn("form_id", monotonically_increasing_id())
    )
    form, name = (replace(col(column), lit(" ")) for column in ("form", "name"))
    meets_min_frequency = col("correct_tickets") >= MIN_FREQUENCY_RATIO
    max_edits = when(
        meets_min_frequency,
        least(lit(MAX_TYPO_EDITS), floor(length(form) / CHARS_PER_EDIT)),
    )
    max_edits = max_edits.otherwise(0)
    # Each form has dozens of deletion variants, so shuffle its ID instead of its text columns.
    target_variants = _with_deletion_variants(forms, form, max_edits).select(
        "remainder", "kind", "form_id", "correct_tickets"
    )
    source_variants = _with_deletion_variants(streets, name, lit(MAX_TYPO_EDITS))
    typo_candidates = (
        source_variants.join(
            target_variants.hint("shuffle_hash"), ["remainder", "kind"]
        )
        .filter(col("correct_tickets") >= MIN_FREQUENCY_RATIO * col("tickets"))
        .select(*_STREET_KEY_COLUMNS, "form_id")
        .distinct()
        .join(forms.drop("kind"), "form_id")
    )

    typed_targets = forms.filter("kind = '' AND correct.kind != ''").drop("kind")
    missing_type_candidates = (
        streets.filter("kind = ''")
        .select(*_STREET_KEY_COLUMNS)
        .join(typed_targets, name == form)
    )
    return (
        typo_candidates.unionByName(missing_type_candidates)
        .withColumn("edits", levenshtein(name, form, MAX_TYPO_EDITS))
        .filter(col("edits").between(0, max_edits))
        .groupBy(*_STREET_KEY_COLUMNS, "correct", "correct_tickets")
        .agg(F.min("edits").alias("edits"))
    )


def _with_deletion_variants(
    df: DataFrame, text: Column, max_deletions: Column
) -> DataFrame:
    """Explode the prefix of ``text`` into hashed deletion variants, stored in the ``remainder`` join key.

    Strings within n edits of each other share a variant after at most n deletions from each (symmetric delete).
    """
    df = df.withColumns({"remainder": left(text, lit(KEY_CHARS)), "position": lit(1)})
    for depth in range(MAX_TYPO_EDITS):
        past_end = length("remainder") + 1
        start = when(max_deletions > depth, least("position", past_end)).otherwise(
            past_end
        )
        df = df.withColumn("position", explode(sequence(start, past_end)))
        df = df.withColumn(
            "remainder", delete_char_at(col("remainder"), col("position"))
        )
    return df.withColumn("remainder", xxhash64("remainder")).drop("position")


def _sum_tickets_with_house_number() -> Column:
    return F.sum(when(isnotnull("house_number"), col("tickets")))


def _in_vocabulary(vocabulary: dict[str, tuple[str, ...]], word: Column) -> Column:
    return _canonicalize(vocabulary, word).isNotNull()


def _canonicalize(vocabulary: dict[str, tuple[str, ...]], word: Column) -> Column:
    """Return the canonical form of ``word``, or null if it is not in the vocabulary."""
    entries = ",".join(
        f"{spelling}:{canonical}"
        for canonical, variants in vocabulary.items()
        for spelling in (canonical, *variants)
    )
    return str_to_map(lit(entries))[word]
