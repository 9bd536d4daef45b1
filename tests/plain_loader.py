"""Slow, pure-Python reference loader that parses character by character to validate the Spark loader."""

import io
import json
import re
import zipfile
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from ticketmart.schemas import TICKET_COLUMNS
from ticketmart.sources.tolerant_csv import MISSING_VALUES

SPACES = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


@dataclass
class ArchiveMember:
    name: str
    content: bytes

    def __post_init__(self):
        self.encoding, self.text = decode(self.content)
        records = split_records(self.text, quoting=True)
        self.quoting_off = records is None
        if self.quoting_off:
            records = split_records(self.text, quoting=False)
        self.header = [
            name.strip(SPACES).lower().replace(" ", "_")
            for name in (records or [[]])[0]
        ]
        self.kept = [
            record for record in records[1:] if len(record) <= len(self.header)
        ]
        self.skipped = len(records[1:]) - len(self.kept)

    def rows(self) -> list[dict]:
        rows = []
        for record in self.kept:
            row = dict(reversed(list(zip(self.header, record))))
            rows.append(
                {
                    n: None if row.get(n, "") in MISSING_VALUES else row[n]
                    for n in TICKET_COLUMNS
                }
            )
        return rows


def extract_members(file: dict) -> tuple[str, list[ArchiveMember]]:
    if (file["file_format"] or "").lower() != "zip" and not file[
        "url"
    ].lower().endswith(".zip"):
        return "ok", [ArchiveMember("", file["content"])]
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["content"]))
        entries = [
            (entry.filename, archive.read(entry)) for entry in archive.infolist()
        ]
    except Exception:
        return "unreadable", []
    members = []
    for name, content in sorted(entries, key=lambda entry: entry[0]):
        extension = name.split(".")[-1]
        is_tabular = name[-4:].lower() in (".csv", ".txt") or (
            extension.isascii() and extension.isdigit()
        )
        if is_tabular and name[:8] != "__MACOSX":
            members.append(ArchiveMember(name, content))
    return "ok" if members else "no_member", members


def decode(content: bytes) -> tuple[str, str]:
    codec = "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig"
    try:
        return codec.removesuffix("-sig"), content.decode(codec)
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def split_records(text: str, quoting: bool) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    fields = [""]
    line = ""
    state = "start"
    for char in [*text, None]:
        if state == "quoted":
            if char is None:
                return None
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif state == "escaped" and char is not None:
            fields[-1] += char
            state = "plain"
        elif char in (None, "\r", "\n"):
            if line.strip(" \t"):
                records.append(fields)
            fields, line, state = [""], "", "start"
            continue
        elif char == ",":
            fields.append("")
            state = "start"
        elif quoting and char == '"' and state in ("start", "closed"):
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif not quoting and char == "\\":
            state = "escaped"
        else:
            fields[-1] += char
            state = "plain"
        line += char
    return records


def parse_decimal(text: str | None) -> Decimal | None:
    stripped = (text or "").strip(SPACES)
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.A)
    return Decimal(stripped) if is_number else None


def parse_int(text: str | None) -> int | None:
    value = parse_decimal(text)
    return int(value) if value is not None and -(2**31) - 1 < value < 2**31 else None


def clean(row: dict) -> dict | None:
    """Cast and normalize a row, or return None if its date is missing or invalid."""
    date_match = re.fullmatch(
        r"(\d{4})(\d\d)(\d\d)", (row["date_of_infraction"] or "").strip(SPACES), re.A
    )
    try:
        infraction_date = date(*map(int, date_match.groups()))
    except (AttributeError, ValueError):
        return None
    fine = parse_decimal(row["set_fine_amount"])
    in_range = fine is not None and abs(fine) < Decimal("99999999.995")
    trimmed = {
        name: "nan" if row[name] is None else row[name].strip(SPACES)
        for name in TICKET_COLUMNS
    }
    return row | {
        "date_of_infraction": infraction_date,
        "infraction_code": parse_int(row["infraction_code"]),
        "infraction_description": trimmed["infraction_description"],
        "set_fine_amount": (
            fine.quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
        ),
        "time_of_infraction": f"{parse_int(row['time_of_infraction']) or 0:04d}",
        "location1": trimmed["location1"].upper(),
        "location2": trimmed["location2"].upper(),
    }


@dataclass
class Batch:
    status: str
    rows_read: int = 0
    rows: tuple = ()


def read_batch(files: list[dict | None]) -> Batch:
    """Read files into a single batch. A None entry represents a file that was never downloaded."""
    extracted = [extract_members(file) if file else ("absent", []) for file in files]
    members = [member for _, file_members in extracted for member in file_members]
    rows = [row for member in members for row in member.rows()]
    columns = {name for member in members for name in member.header}
    if any(status != "ok" for status, _ in extracted) or not all(
        member.header for member in members
    ):
        return Batch("error")
    if not rows:
        return Batch("skipped")
    if "date_of_infraction" not in columns:
        return Batch("error")
    missing_column_defaults = {
        name: "" if name == "time_of_infraction" else None
        for name in set(TICKET_COLUMNS) - columns
    }
    return Batch(
        "ok",
        len(rows),
        tuple(row | missing_column_defaults for row in map(clean, rows) if row),
    )


def read_yearly_batches(responses: list[dict], files: list[dict]) -> dict[int, Batch]:
    urls_by_year = {}
    for response in responses:
        try:
            body = json.loads(response["body"])
        except (TypeError, ValueError):
            continue
        for resource in (
            body["result"]["resources"] if body.get("success") is True else []
        ):
            words = re.findall(r"\w+", resource.get("name") or "")
            if year := next(
                (int(word) for word in words if re.fullmatch("20[0-9][0-9]", word)),
                None,
            ):
                urls_by_year.setdefault(year, set()).update(
                    {resource.get("url")} - {None}
                )
    files_by_url = {file["url"]: file for file in files}
    return {
        year: read_batch([files_by_url.get(url) for url in urls_by_year[year]])
        for year in sorted(urls_by_year)
    }


def apply_batches(stored_rows: list[dict], batches: dict[int, Batch]) -> list[dict]:
    """Overwrite each year's rows with its batch, if non-empty, in year order. New rows have no ``loaded_at``."""
    for year, batch in sorted(batches.items()):
        if batch.rows:
            stored_rows = [
                row for row in stored_rows if row["date_of_infraction"].year != year
            ] + list(batch.rows)
    return stored_rows


def summarize(rows: list[dict]) -> dict:
    fines = [
        row["set_fine_amount"] for row in rows if row["set_fine_amount"] is not None
    ]
    dates = [row["date_of_infraction"] for row in rows]
    return {
        "row_count": len(rows),
        "total_fines_cad": sum(fines) if fines else None,
        "first_date": min(dates, default=None),
        "last_date": max(dates, default=None),
    }
