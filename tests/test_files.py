"""Test extraction, decoding and parsing of downloaded files. The malformed files are synthetic test data."""

import hashlib
import random

import pytest

from tests import plain_loader
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_bytes,
    make_file_rows,
    make_input_df,
    group_rows_by,
    read_rows,
    values,
    write_inputs,
    make_zip_bytes,
)
from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.sources import queries
from ticketmart.sources.archives import archive_members, read_text_blocks
from ticketmart.sources.tolerant_csv import (
    validate_loads,
    parse_lines,
    filter_ticket_rows,
)


def generate_malformed_files(count: int = 400) -> list[dict]:
    rng = random.Random(3)
    headers = [
        "province,location1,location2",
        " Location1 ,x,LOCATION1",
        '"province","a\nb"',
        "",
        " \t",
    ]
    tokens = [
        *'aé😀,,,""\\ \t\n\n\r\x00\x85',
        '""',
        "\r\n",
        "NA",
        "null",
        ',"',
        '",',
        "\N{LINE SEPARATOR}",
    ]
    encodings = ["utf-8", "utf-8-sig", "utf-16", "utf-16-be", "latin-1", "cp1252"]

    def generate_content() -> bytes:
        text = (
            rng.choice(headers)
            + "\n"
            + "".join(rng.choices(tokens, k=rng.randrange(60)))
        )
        encoding = rng.choice(encodings)
        encoded = (b"\xfe\xff" if encoding == "utf-16-be" else b"") + text.encode(
            encoding, "replace"
        )
        return encoded[: rng.choice([None, None, None, -1, -2, 1, 0])]

    archives = {
        f"{n}.ZIP": make_zip_bytes(
            {"b.csv": generate_content(), "7": generate_content()}
        )
        for n in range(20)
    }
    return make_file_rows(
        {
            **{f"{n}.csv": generate_content() for n in range(count)},
            **archives,
            "cut.zip": b"PK",
        }
    )


@pytest.fixture(scope="module", params=["sample", "garbled"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    return write_inputs(
        tmp_path_factory.mktemp("garbled"), source_files=generate_malformed_files()
    )


@pytest.fixture(scope="module")
def unpacked(data_dir):
    return {
        file["file_id"]: plain_loader.extract_members(file)
        for file in read_rows(data_dir, "source_files")
    }


@pytest.fixture(scope="module")
def members(unpacked):
    return [
        ({"file_id": file_id, "member_no": member_no}, member)
        for file_id, (_, file_members) in unpacked.items()
        for member_no, member in enumerate(file_members, start=1)
    ]


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def test_archive_members(spark, data_dir, unpacked, members):
    placeholder_member = {
        "member_no": 0,
        "member_name": None,
        "size_bytes": None,
        "content_md5": None,
    }
    failed_files = {
        file_id: status
        for file_id, (status, file_members) in unpacked.items()
        if not file_members
    }
    expected = [
        {"file_id": file_id, "status": status, **placeholder_member}
        for file_id, status in failed_files.items()
    ]
    for key, member in members:
        metadata = {
            "size_bytes": len(member.content),
            "content_md5": md5(member.content),
        }
        expected.append({**key, "member_name": member.name, "status": "ok", **metadata})
    assert_same_rows(queries.archive_members(spark, data_dir), expected)


def test_decode_files(spark, data_dir, members):
    expected = [
        dict(
            key,
            encoding=member.encoding,
            char_count=len(member.text),
            text_md5=md5(member.text.encode()),
        )
        for key, member in members
    ]
    assert_same_rows(queries.decode_files(spark, data_dir), expected)


def test_csv_parse_audit(spark, data_dir, members):
    expected = [
        {
            **key,
            "quoting_off": member.quoting_off,
            "header_fields": len(member.header),
            "rows_kept": len(member.kept),
            "rows_padded": sum(
                len(record) < len(member.header) for record in member.kept
            ),
            "rows_skipped": member.skipped,
        }
        for key, member in members
    ]
    assert {row["quoting_off"] for row in expected} == {True, False}
    assert_same_rows(queries.csv_parse_audit(spark, data_dir), expected)


def test_read_ticket_files(spark, data_dir, members):
    expected = [key | row for key, member in members for row in member.rows()]
    assert_same_rows(queries.read_ticket_files(spark, data_dir), expected)


@pytest.mark.parametrize("block_chars", [1, 7])
def test_parsed_rows_are_independent_of_block_size(
    spark, data_dir, members, block_chars
):
    files_df = make_input_df(spark, "source_files", read_rows(data_dir, "source_files"))
    expected = [key | row for key, member in members for row in member.rows()]
    assert_same_rows(
        filter_ticket_rows(parse_lines(files_df, block_chars=block_chars)), expected
    )


def test_header_drift(spark, data_dir, members):
    def get_header_diff(entry):
        header_columns = set(entry[1].header)
        known_columns = set(TICKET_COLUMNS)
        return ",".join(sorted(known_columns - header_columns)), ",".join(
            sorted(header_columns - known_columns)
        )

    expected = [
        {
            "missing_columns": missing,
            "unknown_columns": unknown,
            "members": len(group),
            "files": len({key["file_id"] for key, _ in group}),
            "rows_kept": sum(len(member.kept) for _, member in group),
            "has_date": "date_of_infraction" not in missing,
        }
        for (missing, unknown), group in group_rows_by(
            [m for m in members if m[1].header], get_header_diff
        ).items()
    ]
    assert_same_rows(queries.header_drift(spark, data_dir), expected)


def make_source_files_df(spark, contents: dict[str, bytes]):
    return make_input_df(spark, "source_files", make_file_rows(contents))


def test_extracts_only_tabular_members_in_name_order(spark):
    names = [
        "c.000",
        "b.TXT",
        "d.pdf",
        "a.csv",
        "__MACOSX/a.csv",
        "2021/",
        "x/7",
        "e.٣",
    ]
    members_df = archive_members(
        make_source_files_df(
            spark, {"all.zip": make_zip_bytes(dict.fromkeys(names, b""))}
        )
    )
    assert values(members_df, "member_no", "member_name") == [
        (1, "a.csv"),
        (2, "b.TXT"),
        (3, "c.000"),
    ]


def test_one_corrupt_member_marks_entire_archive_unreadable(spark):
    archive = bytearray(
        make_zip_bytes(
            {
                "a.csv": make_csv_bytes("20230101"),
                "b.csv": make_csv_bytes(*["20230102"] * 99),
            }
        )
    )
    archive[archive.index(b"b.csv") + 60] ^= 0xFF
    assert values(
        archive_members(make_source_files_df(spark, {"x.zip": bytes(archive)})),
        "status",
    ) == ["unreadable"]


def test_unclosed_quote_disables_quoting_for_entire_member(spark):
    content = b'location1,location2\n"A",B\\,C\n"D,E\n'
    tickets_df = filter_ticket_rows(
        parse_lines(make_source_files_df(spark, {"x.csv": content}))
    )
    assert values(tickets_df, "location1", "location2") == [('"A"', "B,C"), ('"D', "E")]


def test_large_member_is_split_into_blocks_without_splitting_long_field(spark):
    long_field = 'line, ""quoted""\n' * 40_000
    files_df = make_source_files_df(
        spark,
        {"x.csv": f'location2\n{"1 ELM ST\n" * 100_000}"{long_field}"\n'.encode()},
    )

    assert (
        read_text_blocks(files_df, ["file_id"]).filter("body IS NOT NULL").count() >= 4
    )
    counts_df = filter_ticket_rows(parse_lines(files_df)).groupBy("location2").count()
    assert values(counts_df, "location2", "count") == [
        ("1 ELM ST", 100_000),
        (long_field.replace('""', '"'), 1),
    ]


def test_load_validation_reports_reason_for_each_error(spark):
    contents = {
        "good.csv": make_csv_bytes("20230101", "never"),
        "header.csv": HEADER.encode(),
        "empty.csv": b"",
        "undated.csv": b"province\nLK",
        "cut.zip": b"PK",
        "guide.zip": make_zip_bytes({"guide.pdf": b""}),
    }
    validation_df = validate_loads(
        parse_lines(make_source_files_df(spark, contents)), "file_id"
    )
    assert values(
        validation_df, "file_id", "status", "reason", "rows_read", "rows_loaded"
    ) == [
        (1, "ok", None, 2, 1),
        (2, "skipped", None, 0, 0),
        (3, "error", "a file has no header", 0, 0),
        (4, "error", "no file has the date column", 1, 0),
        (5, "error", "an archive cannot be unpacked", 0, 0),
        (6, "error", "an archive holds no table", 0, 0),
    ]
