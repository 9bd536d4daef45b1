"""Sessionize officers' tickets into patrol runs and cluster streets into patrol zones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    isnotnull,
    lag,
    struct,
    when,
    zeroifnull,
)

from ticketmart.functions.addresses import address_or_null, street_of
from ticketmart.functions.calendar import epoch_minute, minute_to_timestamp
from ticketmart.functions.measures import money_sum
from ticketmart.operators.components import connected_components
from ticketmart.operators.lookup import salted_left_join
from ticketmart.operators.pairs import find_frequent_pairs
from ticketmart.storage.scratch import materialize

MAX_GAP_MINUTES = 30
MIN_SHARED_RUNS = 3

_OFFICER_COLUMN = "officer_tag_number"


def build_patrol_runs(
    fact: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Aggregate each officer's tickets with a known time into runs, splitting at gaps over ``max_gap_minutes``."""
    tickets = fact.select(
        _OFFICER_COLUMN,
        _ticket_epoch_minute(),
        address_or_null().alias("address"),
        "set_fine_amount",
    )
    runs = (
        _sessionize_tickets(materialize(tickets), max_gap_minutes)
        .groupBy(_OFFICER_COLUMN, "run_start")
        .agg(
            minute_to_timestamp(col("run_start")).alias("started_at"),
            minute_to_timestamp(F.max("minute")).alias("ended_at"),
            count("*").alias("tickets"),
            count_distinct("address").alias("addresses"),
            money_sum("set_fine_amount").alias("total_fines_cad"),
        )
    )
    return runs.drop("run_start")


def build_patrol_zones(
    fact: DataFrame,
    min_runs: int = MIN_SHARED_RUNS,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Assign each street to a zone. Two streets share an edge if at least ``min_runs`` runs include both.

    A zone is a connected component of that graph, named after its alphabetically first street.
    """
    tickets = materialize(
        fact.select(
            _OFFICER_COLUMN,
            _ticket_epoch_minute(),
            street_of(address_or_null()).alias("street"),
        )
    )
    visits = _sessionize_tickets(tickets, max_gap_minutes).select(
        struct(_OFFICER_COLUMN, "run_start").alias("group"), col("street").alias("item")
    )
    edges = materialize(
        find_frequent_pairs(materialize(visits.dropna().distinct()), min_runs)
    )

    street_counts = (
        tickets.filter(isnotnull("street"))
        .groupBy("street")
        .agg(count("*").alias("tickets"))
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("street")).groupBy("street").count()
    )
    members = materialize(
        street_counts.join(
            connected_components(edges).withColumnRenamed("node", "street"),
            "street",
            "left",
        )
        .join(degrees, "street", "left")
        .select(
            "street",
            "tickets",
            coalesce("component", "street").alias("zone"),
            zeroifnull("count").alias("links"),
        )
    )
    zones = members.groupBy("zone").agg(
        F.min("street").alias("zone_name"),
        count("*").alias("zone_streets"),
        F.sum("tickets").alias("zone_tickets"),
    )
    return salted_left_join(
        members, materialize(zones), ["zone"], "zone_streets", ["street"]
    ).select("street", "zone_name", "zone_streets", "zone_tickets", "links")


def _ticket_epoch_minute() -> Column:
    return epoch_minute(col("infraction_date"), col("time_of_infraction")).alias(
        "minute"
    )


def _sessionize_tickets(tickets: DataFrame, max_gap_minutes: int) -> DataFrame:
    """Add ``run_start`` to each ticket, dropping those without an officer or a ``minute``.

    Tickets are bucketed into slots of ``max_gap_minutes``, so all of a slot's tickets belong to one run.
    The window sorts only slots, which limits skew: even a tag shared by every officer has at most
    48 slots a day at the default gap.
    """
    bucketed_tickets = tickets.dropna(subset=[_OFFICER_COLUMN, "minute"]).withColumn(
        "slot", floor(col("minute") / max_gap_minutes)
    )
    slots = bucketed_tickets.groupBy(_OFFICER_COLUMN, "slot").agg(
        F.min("minute").alias("first"), F.max("minute").alias("last")
    )
    officer_window = Window.partitionBy(_OFFICER_COLUMN).orderBy("slot")
    is_same_run = col("first") - lag("last").over(officer_window) <= max_gap_minutes
    run_start = F.max(when(is_same_run, None).otherwise(col("first"))).over(
        officer_window
    )
    runs = slots.select(_OFFICER_COLUMN, "slot", run_start.alias("run_start"))
    return bucketed_tickets.join(runs, [_OFFICER_COLUMN, "slot"], "left")
