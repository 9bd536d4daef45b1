"""Test ingestion of yearly source files into the raw table. The failures are simulated."""

from datetime import date
from pathlib import Path

import pytest

from tests import plain_loader
from tests.support import (
    HEADER,
    make_csv_bytes,
    make_file_rows,
    make_input_df,
    make_catalog_response,
    read_rows,
    make_response_rows,
    ticket,
    values,
    write_inputs,
    make_zip_bytes,
)
from ticketmart.plans import queries
from ticketmart.plans.landing import ingest_folder, get_unloaded_files_table
from ticketmart.sources.catalog import build_resource_catalog
from ticketmart.storage.raw_table import RawTable

EDGE_CASE_FILES = {
    "2014 undated": b"province\nLK",
    "2015 present": make_csv_bytes("20150101"),
    "2016 narrow": b"date_of_infraction,location2\n20160101,\n20170101,a\nbad,b",
    "2016 narrower": b"Date Of Infraction\n20160102",
    "2018 mislabelled": make_csv_bytes("20170505", "20170505"),
    "2019 header": HEADER.encode(),
    "2020 with later rows": make_csv_bytes("20200101", "20210101", "20220101"),
    "2022 with both.zip": make_zip_bytes(
        {
            "a.csv": make_csv_bytes("20201231", "20220202"),
            "1": make_csv_bytes("20240101"),
        }
    ),
    "2023 all dropped": make_csv_bytes("never"),
    "2024 current": make_csv_bytes("20240301", "20231231"),
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_inputs(
        tmp_path_factory.mktemp("awkward"),
        source_files=make_file_rows(EDGE_CASE_FILES),
        catalog_responses=make_response_rows(
            make_catalog_response(*EDGE_CASE_FILES, "2015 absent"),
            make_catalog_response("2024 current"),
        ),
        parking_tickets_raw=[
            ticket(day=date(year, 7, 1)) for year in range(2014, 2025)
        ],
    )


@pytest.fixture(scope="module")
def batches(data_dir):
    return plain_loader.read_yearly_batches(
        read_rows(data_dir, "catalog_responses"), read_rows(data_dir, "source_files")
    )


def get_expected_raw_rows(data_dir, batches):
    return plain_loader.apply_batches(
        read_rows(data_dir, "parking_tickets_raw"), batches
    )


def get_infraction_year(row):
    return row["date_of_infraction"].year


@pytest.fixture
def downloads(spark):
    contents = {
        "2021": make_csv_bytes("20210101", "20201231"),
        "2022": make_csv_bytes("20220101", "20201230"),
    }
    responses_df = make_input_df(
        spark, "catalog_responses", make_response_rows(make_catalog_response(*contents))
    )
    return responses_df, make_input_df(spark, "source_files", make_file_rows(contents))


def read_stored_dates(warehouse):
    return [str(day) for day in values(warehouse.raw.read(), "date_of_infraction")]


def run_with_failure_after(monkeypatch, method_name: str, run_job, error=SystemExit):
    original_method = getattr(RawTable, method_name)

    def call_then_fail(*args):
        original_method(*args)
        raise error

    with monkeypatch.context() as patch, pytest.raises(error):
        patch.setattr(RawTable, method_name, call_then_fail)
        run_job()


def test_ingest_folder_loads_valid_files_and_records_unloaded_files(
    warehouse, tmp_path: Path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    contents = {
        "two years 100%.csv": make_csv_bytes("20220101", "20230101", "20230102"),
        "partly.ZIP": make_zip_bytes(
            {"a.csv": make_csv_bytes("20210101"), "b.csv": b""}
        ),
        "cut.zip": b"PK",
        "empty +1.csv": b"",
        "header.csv": HEADER.encode(),
        "junk dates.csv": make_csv_bytes("never"),
    }
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)

    summary_df = ingest_folder(warehouse, str(landing_dir))

    assert values(summary_df, *summary_df.columns) == [
        ("partly.ZIP", 2021, 1, 30),
        ("two years 100%.csv", 2022, 1, 30),
        ("two years 100%.csv", 2023, 2, 60),
    ]
    assert values(
        get_unloaded_files_table(warehouse).read(), "file_name", "reason"
    ) == [
        ("cut.zip", "an archive cannot be unpacked"),
        ("empty +1.csv", "the file is empty"),
        ("header.csv", "the file holds no rows"),
        ("junk dates.csv", "no row has a valid date"),
    ]
    with pytest.raises(FileExistsError):
        ingest_folder(warehouse, str(landing_dir))
