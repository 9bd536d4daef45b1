"""Test the CSV exports and dashboard document against Python's csv and json modules."""

import csv
import io
import json
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    run_sql_definition,
    dicts,
    make_raw_df,
    ticket,
)
from ticketmart.marts.models import derive_models
from ticketmart.plans import queries
from ticketmart.reports.document import write_dashboard_document
from ticketmart.reports.export import REPORT_SCHEMAS, export_csv, export_reports

QUERIES = [
    queries.export_reports,
    queries.dashboard_dataset,
]


@pytest.fixture(scope="module")
def reports(data_dir):
    sql_names = {name: name for name in REPORT_SCHEMAS} | {
        "top_streets": "rpt_top_streets"
    }
    return {
        name: run_sql_definition(data_dir, sql_name)
        for name, sql_name in sql_names.items()
    }


def to_csv_record(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_exported_records_match_csv_writer_output(result_of, reports):
    expected = [
        {"report": name, "record_no": record_no, "record": to_csv_record(fields)}
        for name, table in reports.items()
        for record_no, fields in enumerate(
            [table.column_names, *map(dict.values, dicts(table))]
        )
    ]
    assert_same_rows(result_of(queries.export_reports), expected)


def test_dashboard_fields_match_reports(result_of, reports):
    rows = {
        name: [tuple(row.values()) for row in dicts(table)]
        for name, table in reports.items()
    }
    sections = {
        "kpi": (
            "total_tickets total_revenue avg_fine violation_types",
            rows["kpi_summary"],
        ),
        "annual": ("year tickets", [row[:2] for row in rows["annual_trend"]]),
        "monthly_trend": (
            "year month tickets revenue morning afternoon evening night",
            [row[:2] + row[3:5] + row[6:10] for row in rows["monthly_trend"]],
        ),
        "violations": (
            "desc fine tickets first last",
            [
                (
                    description or "",
                    fine,
                    count,
                    str(first_seen.year),
                    str(last_seen.year),
                )
                for description, fine, count, first_seen, last_seen in rows[
                    "violations"
                ]
            ],
        ),
        "fine_dist": ("fine tickets", rows["fine_distribution"]),
        "dow": (
            "day tickets avg_fine",
            [(name[:3], count, fine) for _, name, count, fine in rows["day_of_week"]],
        ),
        "heatmap": (
            "day hour tickets",
            [(day, hour, count) for day, _, hour, count in rows["hour_day_heatmap"]],
        ),
        "seasonality": ("month avg", [row[:2] for row in rows["monthly_seasonality"]]),
        "time_of_day": ("bucket tickets", rows["time_of_day_split"]),
    }
    expected = [
        {
            "section": section,
            "item_no": item_no,
            "field": field,
            "number_value": (
                None if value is None or isinstance(value, str) else float(value)
            ),
            "text_value": value if isinstance(value, str) else None,
        }
        for section, (fields, items) in sections.items()
        for item_no, item in enumerate(items, start=1)
        for field, value in zip(fields.split(), item, strict=True)
    ]
    assert_same_rows(result_of(queries.dashboard_dataset), expected)


def test_export_overwrites_file_and_avoids_scientific_notation(spark, tmp_path):
    path = tmp_path / "report.csv"
    path.write_text("an earlier and longer export\n" * 9)
    rows = [(" #é ", 123456789012.5), ("", 0.0001), (None, 178.0), ('a"\r', None)]
    export_csv(spark.createDataFrame(rows, "text string, number double"), str(path))
    assert (
        path.read_bytes().decode()
        == 'text,number\n #é ,123456789012.5\n,0.0001\n,178.0\n"a""\r",\n'
    )


def test_dashboard_document_is_valid_json_and_requires_all_files_and_columns(
    spark, tmp_path
):
    export_reports(
        derive_models(make_raw_df(spark, [ticket(fine=None)])), str(tmp_path)
    )
    document = json.loads(
        Path(write_dashboard_document(spark, str(tmp_path))).read_text()
    )
    assert document["kpi"] == dict(
        total_tickets=1, total_revenue=None, avg_fine=None, violation_types=1
    )
    assert (document["annual"], document["fine_dist"]) == (
        [{"year": 2023, "tickets": 1}],
        [],
    )

    export_csv(
        spark.sql("SELECT 2023 AS year, 1 AS count"), str(tmp_path / "annual_trend.csv")
    )
    with pytest.raises(Exception, match="annual_trend.csv"):
        write_dashboard_document(spark, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        write_dashboard_document(spark, str(tmp_path / "elsewhere"))
