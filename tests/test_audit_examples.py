"""Test audits against hand-computed results for synthetic tickets, batches and catalog responses."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    make_file_rows,
    make_catalog_response,
    make_response_rows,
    to_sorted_tuples,
    make_batch_row,
    ticket,
    values,
    write_inputs,
)
from ticketmart.quality import queries as quality
from ticketmart.sources import queries as sources

APRIL = datetime(2023, 4, 1, 23, 59, tzinfo=UTC)
MAY = datetime(2023, 5, 1, tzinfo=UTC)
WATERMARK = date(2023, 3, 10)
TAG_COLUMN = "tag_number_masked"

TICKETS = [
    ticket("same", WATERMARK, loaded_at=APRIL),
    ticket("same", WATERMARK, loaded_at=MAY),
    ticket("repriced", WATERMARK, fine="30", loaded_at=APRIL),
    ticket("repriced", WATERMARK, fine=None, qualifier=None, loaded_at=APRIL),
    ticket("repriced", WATERMARK, fine="25", loaded_at=MAY),
    ticket("late", "2023-03-08", code=None, fine="0", time="-005", loaded_at=MAY),
    ticket("very late", "2022-12-31", loaded_at=MAY),
    ticket("on the mark", WATERMARK, loaded_at=MAY),
    ticket(None, "2023-03-31", loaded_at=APRIL),
]
BATCHES = [
    make_batch_row(tag_number_masked="same"),
    make_batch_row(tag_number_masked="repriced", set_fine_amount="45", province="XX"),
    make_batch_row(
        tag_number_masked="new",
        infraction_code="y",
        set_fine_amount="$30",
        time_of_infraction="9:30",
    ),
    make_batch_row(
        tag_number_masked=None,
        date_of_infraction=" 20220101 ",
        infraction_code="x",
        set_fine_amount=None,
    ),
    make_batch_row(date_of_infraction="20230230", set_fine_amount=""),
    make_batch_row(2024, date_of_infraction=None),
]
# Response bodies, some deliberately corrupted, mapped to their expected rejection reason (None if accepted).
RESPONSES = {
    make_catalog_response("tickets 2022", "tickets 2023", "guide"): None,
    '{"success":true,"result":[1]}': None,
    json.dumps(
        {"success": True, "result": {"resources": ['{"name": "text 2019"}', 7, None]}}
    ): None,
    None: "no_body",
    make_catalog_response("followed 2020") + ',"x":1': "malformed",
    make_catalog_response("cut 2021")[:-1]: "malformed",
    "<html>": "malformed",
    '{"success":"true"}': "unsuccessful",
    '{"success":false}': "unsuccessful",
}
QUERIES = [
    quality.raw_column_profile,
    quality.republished_year_diff,
    quality.load_audit,
    quality.coercion_losses,
    quality.duplicate_ticket_groups,
    quality.layer_reconciliation,
    quality.incremental_missed_tickets,
    quality.lookback_coverage,
    quality.monthly_revisions,
    sources.resource_catalog,
    sources.rejected_responses,
    sources.download_gaps,
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("audits"),
        parking_tickets_raw=TICKETS,
        ticket_batches=BATCHES,
        catalog_responses=make_response_rows(*RESPONSES),
        source_files=make_file_rows({"tickets 2022": b"", "guide": b"", "stray": b""}),
    )


def test_load_drops_only_rows_with_invalid_dates(result_of):
    assert to_sorted_tuples(result_of(quality.load_audit)) == [
        ("2023", 5, 1, 4, 1, 1),
        ("2024", 1, 1, 0, 0, 0),
        ("all", 6, 2, 4, 1, 1),
    ]


def test_coercion_losses_count_empty_strings_as_invalid_and_break_ties_by_lowest_value(
    result_of,
):
    assert to_sorted_tuples(result_of(quality.coercion_losses))[:5] == [
        (2023, "date_of_infraction", 0, 4, 1, "20230230"),
        (2023, "infraction_code", 0, 3, 2, "x"),
        (2023, "set_fine_amount", 1, 2, 2, ""),
        (2023, "time_of_infraction", 0, 4, 1, "9:30"),
        (2024, "date_of_infraction", 1, 0, 0, None),
    ]


def test_duplicate_comparison_treats_null_as_distinct_value(result_of):
    columns = (
        TAG_COLUMN,
        "copies",
        "versions",
        "differing_columns",
        "min_fine",
        "max_fine",
    )
    assert values(result_of(quality.duplicate_ticket_groups), *columns) == [
        ("repriced", 3, 3, "location1,set_fine_amount", 25, 30),
        ("same", 2, 1, "", 30, 30),
    ]


def test_layer_reconciliation_accounts_for_every_raw_row(result_of):
    assert to_sorted_tuples(result_of(quality.layer_reconciliation)) == [
        (2022, 12, 1, 0, 1, 0, 1, 1, 1, 1, 1),
        (2023, 3, 8, 1, 7, 3, 4, 6, 6, 3, 3),
    ]


def test_diff_is_scoped_to_republished_year_and_ignores_duplicates(result_of):
    columns = TAG_COLUMN, "change_type", "changed_columns", "old_fine", "new_fine"
    assert values(result_of(quality.republished_year_diff), *columns) == [
        ("late", "removed", None, 0, None),
        ("new", "added", None, None, None),
        ("on the mark", "removed", None, 30, None),
        ("repriced", "changed", "province,set_fine_amount", 25, 45),
    ]


def test_tickets_before_watermark_are_missed_and_untagged_rows_do_not_advance_it(
    result_of,
):
    columns = TAG_COLUMN, "first_load_date", "mark_date", "days_behind"
    assert values(result_of(quality.incremental_missed_tickets), *columns) == [
        ("late", MAY.date(), WATERMARK, 2),
        ("very late", MAY.date(), WATERMARK, 69),
    ]
    assert to_sorted_tuples(result_of(quality.lookback_coverage)) == [
        (2, 1, 1, 0.5),
        (69, 2, 0, 1.0),
    ]


def test_later_load_revises_monthly_totals(result_of):
    assert to_sorted_tuples(result_of(quality.monthly_revisions)) == [
        (2022, 12, MAY.date(), 1, 30, 1, 0, 1.0),
        (2023, 3, APRIL.date(), 2, 60, 2, 0, 0.5),
        (2023, 3, MAY.date(), 4, 85, 2, 1, 1.0),
    ]


def test_drift_is_share_of_rows_shifted_between_values(result_of):
    assert [
        row
        for row in to_sorted_tuples(result_of(quality.raw_column_profile))
        if row[1] == "set_fine_amount"
    ] == [
        (2022, "set_fine_amount", 1, 0, 0, 1, "30.00", 1, None),
        (2023, "set_fine_amount", 8, 1, 0, 3, "30.00", 5, 3 / 8),
    ]


def test_catalog_includes_only_json_objects_from_well_formed_successful_responses(
    result_of,
):
    expected_rejections = [
        (response_id, problem)
        for response_id, problem in enumerate(RESPONSES.values(), start=1)
        if problem
    ]
    assert (
        values(result_of(sources.rejected_responses), "response_id", "problem")
        == expected_rejections
    )
    assert values(
        result_of(sources.resource_catalog),
        "resource_name",
        "source_year",
        "times_listed",
    ) == [
        ("guide", None, 1),
        ("tickets 2022", 2022, 1),
        ("tickets 2023", 2023, 1),
    ]


def test_download_gaps_classify_each_catalog_mismatch(result_of):
    assert values(
        result_of(sources.download_gaps), "url", "problem", "source_year", "file_id"
    ) == [
        ("guide", "no_year", None, 2),
        ("stray", "unlisted", None, 3),
        ("tickets 2023", "not_downloaded", 2023, None),
    ]
