"""Helpers for building small test inputs and comparing results."""

import io
import json
import zipfile
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmart.marts.fact import fact_tickets
from ticketmart.marts.staging import stage_tickets
from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.session import create_local_dataframe
from ticketmart.sources.inputs import INPUT_SCHEMAS
from ticketmart.sql_definitions import load_sql_definition

HEADER = ",".join(TICKET_COLUMNS)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def ticket(
    tag="T1",
    day="2023-03-10",
    code=5,
    description="NO PARKING",
    fine="30",
    time="0930",
    qualifier="NR",
    address="1 ELM ST",
    officer="O1",
    province="LK",
    loaded_at=NOON,
) -> dict:
    """Build a typed row for the raw tickets table."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    fine = None if fine is None else Decimal(fine)
    values = [
        tag,
        day,
        code,
        description,
        fine,
        time,
        qualifier,
        address,
        officer,
        province,
    ]
    return dict(zip(TICKET_COLUMNS, values), loaded_at=loaded_at)


def make_batch_row(source_year=2023, **overrides) -> dict:
    """Build a row for a pending ticket batch."""
    values = [
        "T1",
        "20230310",
        "5",
        "NO PARKING",
        "30",
        "930",
        "NR",
        "1 ELM ST",
        "O1",
        "LK",
    ]
    return {
        "source_year": source_year,
        **dict(zip(TICKET_COLUMNS, values)),
        **overrides,
    }


def make_csv_bytes(*days: str) -> bytes:
    """Build a ticket CSV file with one row per date."""
    lines = [
        f"T{n},{day},5,NO PARKING,30,930,NR,1 ELM ST,O1,LK"
        for n, day in enumerate(days)
    ]
    return "\n".join([HEADER, *lines]).encode()


def make_zip_bytes(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_file_rows(content_by_url: dict[str, bytes]) -> list[dict]:
    """Build ``source_files`` rows from a URL-to-content mapping, with file IDs starting at 1."""
    return [
        {
            "file_id": file_id,
            "url": url,
            "file_format": None,
            "fetched_at": NOON,
            "content": content,
        }
        for file_id, (url, content) in enumerate(content_by_url.items(), start=1)
    ]


def make_response_rows(*bodies: str | None) -> list[dict]:
    return [
        {"response_id": n, "fetched_at": NOON, "body": body}
        for n, body in enumerate(bodies, start=1)
    ]


def make_catalog_response(*names: str) -> str:
    """Build a successful catalog response, using each resource's name as its URL."""
    resources = [{"name": name, "url": name, "format": "CSV"} for name in names]
    return json.dumps({"success": True, "result": {"resources": resources}})


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS[table])


def make_raw_df(spark, rows: list[dict]) -> DataFrame:
    return make_input_df(spark, "parking_tickets_raw", rows)


def make_fact_df(spark, rows: list[dict]) -> DataFrame:
    return fact_tickets(stage_tickets(make_raw_df(spark, rows)))


def write_inputs(folder, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def run_queries_concurrently(
    spark, data_dir: str, queries
) -> Callable[[Callable], pa.Table]:
    """Run queries in a thread pool, since planning dominates their runtime, and return a result lookup function."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, load_sql_definition(name))


def dicts(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def to_spark_rows(rows: pa.Table) -> list[Row]:
    return [Row(**row) for row in dicts(rows)]


def values(rows: DataFrame | pa.Table, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns, with nulls last."""
    tuples = [
        tuple(row[name] for name in columns)
        for row in dicts(rows.select(list(columns)))
    ]
    tuples.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in tuples] if len(columns) == 1 else tuples


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as a sorted list of tuples."""
    return values(rows, *rows.schema.names)


def group_rows_by(rows, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Compare rows by column name, rounding floats to 10 significant digits and treating naive timestamps as UTC."""
    actual, expected = dicts(actual), dicts(expected)
    columns = sorted(actual[0]) if actual else []
    assert not (actual and expected) or columns == sorted(
        expected[0]
    ), "the columns differ"
    actual, expected = [
        [tuple(_normalize_value(row[name]) for name in columns) for row in rows]
        for rows in (actual, expected)
    ]
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    if unexpected or missing:
        raise AssertionError(
            f"Columns: {columns}\n"
            f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:2]}\n"
            f"{missing.total()} missing rows, such as {list(missing)[:2]}"
        )
    assert not ordered or actual == expected, "the rows are in another order"


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value
