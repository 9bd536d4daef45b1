"""Tests for free-text address resolution. The misspelt addresses are synthetic."""

import random
import string
from collections import Counter

from tests.support import run_sql_definition, dicts, make_fact_df, ticket
from ticketmart.analysis import queries
from ticketmart.analysis.places import resolve_addresses

# Location text -> (ticket count, expected canonical address, expected resolution method).
CASES = {
    "68 BRIARFELL AVE": (40, "68 BRIARFELL AVE", "exact"),
    "70 BRIARFELL AVE": (9, "70 BRIARFELL AVE", "exact"),
    "68 BRIARFELL AVENUE": (2, "68 BRIARFELL AVE", "normalized"),
    "068  BRIARFELL AV.\t": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE, REAR": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE BEHIND THE KIOSK": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE / OAKHOLT": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFEL AVE": (3, "68 BRIARFELL AVE", "corrected"),
    "68 BRIARFEX AVE": (1, "68 BRIARFELL AVE", "corrected"),
    "70 BRAIRFELL AVE": (1, "70 BRIARFELL AVE", "corrected"),
    "BRIRFELL AVE": (1, "BRIARFELL AVE", "corrected"),
    "5 BRIARDELL AVE": (2, "5 BRIARDELL AVE", "exact"),
    "72 BRIARFELL AVE": (1, "72 BRIARFELL AVE", "exact"),
    "72 FRIARFELL AVE": (8, "72 FRIARFELL AVE", "exact"),
    "68 BRIARFELL AVE W": (1, "68 BRIARFELL AVE W", "exact"),
    "68 BRIARFELL RD": (1, "68 BRIARFELL RD", "exact"),
    "REAR, 68 BRIARFELL AVE": (1, "68 BRIARFELL AVE", "normalized"),
    "(REAR) 68 BRIARFELL AVE": (1, "68 BRIARFELL AVE", "normalized"),
    "IN THE REAR LANE OF 68 BRIARFELL AVE": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE NEAR OAKHOLT RD": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE REAR LANE": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVE NORTH SIDE": (1, "68 BRIARFELL AVE", "normalized"),
    "68BRIARFELL AVE": (1, "68 BRIARFELL AVE", "normalized"),
    "68, BRIARFELL AVE": (1, "68 BRIARFELL AVE", "normalized"),
    "68 BRIARFELL AVF": (1, "68 BRIARFELL AVE", "corrected"),
    "68 BRIARFELL AVENEU": (1, "68 BRIARFELL AVE", "corrected"),
    "68 BRIARFELL": (2, "68 BRIARFELL AVE", "corrected"),
    "68 BRIARFELLAVE": (1, "68 BRIARFELL AVE", "corrected"),
    "1 OAKHOLT RD": (9, "1 OAKHOLT RD", "exact"),
    "BRIARFELL AVE / OAKHOLT RD": (1, "BRIARFELL AVE / OAKHOLT RD", "exact"),
    "BRIARFELL AVE / OAKHOLT": (1, "BRIARFELL AVE / OAKHOLT RD", "corrected"),
    "BRIARFELL AVE / OAKHOLY RD": (1, "BRIARFELL AVE / OAKHOLT RD", "corrected"),
    "OAKHOLT ROAD & BRIARFELL AVENUE": (1, "BRIARFELL AVE / OAKHOLT RD", "normalized"),
    "OAKHOLT ST & BRIARFELL AVENUE": (1, "BRIARFELL AVE / OAKHOLT ST", "normalized"),
    "BRIARFELL CRES / OAKHOLT DR": (1, "BRIARFELL CRES / OAKHOLT DR", "exact"),
    "1 DR MARTIN LUTHER KING JR BLVD": (50, "1 DR MARTIN LUTHER KING JR BLVD", "exact"),
    "1 DR MARTIN LUTHER KNIG JR BLVD": (
        1,
        "1 DR MARTIN LUTHER KING JR BLVD",
        "corrected",
    ),
    "2 PARK LANE CIR": (1, "2 PARK LANE CIR", "exact"),
    "4 BROADWAY": (3, "4 BROADWAY", "exact"),
    "5TH AVE": (1, "5TH AVE", "exact"),
    "1 MARLOWE ST": (90, "1 MARLOWE ST", "exact"),
    "500 HARLOWE ST": (9, "500 HARLOWE ST", "exact"),
    "500 XARLOWE ST": (1, "500 HARLOWE ST", "corrected"),
    "3 ST. D’ÉLOI STREET WEST": (1, "3 ST DELOI ST W", "normalized"),
    "9 AVENUE ROAD": (1, "9 AVENUE RD", "normalized"),
    "12A MARKET PLATZ": (1, "12A MARKET PLATZ", "exact"),
    "1 ELM ST": (9, "1 ELM ST", "exact"),
    "1 ELK ST": (1, "1 ELK ST", "exact"),
    "7 " + "SIGN HIDDEN PHOTO TAKEN " * 300 + "END": (1, None, "unresolved"),
    "12": (1, None, "unresolved"),
}


def test_locations_resolve_to_canonical_addresses(spark):
    rows = [
        ticket(f"T{n}", address=text)
        for text, (count, _, _) in CASES.items()
        for n in range(count)
    ]
    rows += [ticket(address="NAN"), ticket(address=None)]
    resolved = dicts(resolve_addresses(make_fact_df(spark, rows)))

    assert {
        row["location2"]: (row["tickets"], row["place"], row["resolution"])
        for row in resolved
    } == CASES


def test_corrupted_addresses_resolve_with_high_precision_and_recall(spark):
    rng = random.Random(3)

    def add_typo(text):
        index = rng.randrange(text.index(" ") + 1, len(text))
        return text[:index] + rng.choice(["", "X", text[index] * 2]) + text[index + 1 :]

    corruptions = [
        add_typo,
        lambda text: f"{add_typo(text)}, BY THE GATE",
        lambda text: text.replace(" ", "", 1),
        lambda text: "".join(text.rsplit(" ", 1)),
        lambda text: text.rsplit(" ", 1)[0],
        "SIDE DOOR - {}".format,
        "{} OPPOSITE FIRE LANE".format,
    ]
    streets = [
        "".join(rng.choices(string.ascii_uppercase, k=rng.randint(6, 11)))
        for _ in range(60)
    ]
    places = [
        f"{number} {street} {rng.choice(['AVE', 'BLVD', 'CRES'])}"
        for street in streets
        for number in (3, 80)
    ]
    ground_truth = {
        rng.choice(corruptions)(place): place for place in places for _ in range(3)
    }
    rows = [ticket(f"T{n}", address=place) for place in places for n in range(10)]
    resolved = dicts(
        resolve_addresses(
            make_fact_df(spark, rows + [ticket(address=text) for text in ground_truth])
        )
    )

    place_by_location = {row["location2"]: row["place"] for row in resolved}
    correct_count = sum(
        place_by_location[text] == place for text, place in ground_truth.items()
    )
    assert correct_count >= 0.99 * sum(
        place_by_location[text] in places for text in ground_truth
    )
    assert correct_count >= 0.97 * len(ground_truth)
    assert all(place_by_location[place] == place for place in places)


def test_every_location_appears_once_and_places_are_ranked_by_ticket_count(
    spark, data_dir
):
    address_counts = Counter(
        run_sql_definition(data_dir, "placed_tickets")["street_address"]
        .drop_null()
        .to_pylist()
    )
    resolved = dicts(queries.resolve_addresses(spark, data_dir))
    assert sorted((row["location2"], row["tickets"]) for row in resolved) == sorted(
        address_counts.items()
    )

    place_counts = Counter(
        row["place"] for row in resolved if row["place"] for _ in range(row["tickets"])
    )
    ranks = {
        place: n
        for n, place in enumerate(
            sorted(place_counts, key=lambda p: (-place_counts[p], p)), start=1
        )
    }
    for row in resolved:
        assert row["place_tickets"] == place_counts.get(row["place"])
        assert row["place_rank"] == ranks.get(row["place"])
