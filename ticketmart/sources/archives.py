"""Read downloaded CSV and ZIP files into DataFrames of archive members and text blocks.

``files`` always has ``url``, ``file_format`` and ``content`` columns, plus the file's key columns.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmart.operators.prefilter import build_key_prefilter
from ticketmart.sources import members

_ARROW_BATCH_CHARS = 1024 * 1024


def is_archive() -> Column:
    """Return whether a file's format or URL identifies it as a ZIP archive."""
    return col("file_format").rlike(r"(?i)\Azip\z").eqNullSafe(True) | col("url").rlike(
        r"(?i)\.zip\z"
    )


def filter_files_by_id(files: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Join files to materialized ``file_ids``, prefiltering to avoid shuffling other files' content."""
    return files.where(build_key_prefilter("file_id", file_ids)).join(
        file_ids, "file_id"
    )


def archive_members(files: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """List each file's tabular members with their size and checksum.

    An archive that yields no members produces a single row with ``member_no`` 0 and status
    ``unreadable`` or ``no_member``.
    """
    return _map_members(
        files, keys, members.describe_bytes, "size_bytes bigint, content_md5 string"
    )


def decode_files(files: DataFrame, keys: Sequence[str] = ("file_id",)) -> DataFrame:
    """Detect each member's encoding: UTF-16 if its BOM says so, else UTF-8 if valid, else Latin-1."""
    fields_ddl = "encoding string, char_count bigint, text_md5 string"
    member_metadata = _map_members(files, keys, members.describe_text, fields_ddl)
    return member_metadata.where("status = 'ok'").drop("member_name", "status")


def read_text_blocks(
    files: DataFrame, keys: Sequence[str], block_chars: int = members.BLOCK_CHARS
) -> DataFrame:
    """Decode all members, split them at record boundaries and rebalance the blocks across partitions.

    Each file must be streamed by a single task, because neither ZIP nor quoted CSV is
    splittable. The much more expensive parsing and cleaning are then distributed across all tasks.
    """
    read_blocks = partial(members.cut_into_blocks, block_chars=block_chars)
    fields_ddl = "block_no int, quoting_off boolean, header string, body string"
    return _map_members(files, keys, read_blocks, fields_ddl).hint(
        "rebalance", *keys, "member_no", "block_no"
    )


def _map_members(
    files: DataFrame,
    keys: Sequence[str],
    read_member: members.MemberReader,
    fields_ddl: str,
) -> DataFrame:
    """Apply ``read_member`` to each member and prefix its output rows with the file's ``keys``."""
    source = files.select(*keys, is_archive().alias("is_archive"), "content")
    member_fields = StructType.fromDDL(
        f"member_no int, member_name string, status string, {fields_ddl}"
    )
    schema = StructType([*source.schema[: len(keys)], *member_fields])
    arrow_schema = to_arrow_schema(schema)

    def iter_member_rows(file: dict) -> Iterator[dict]:
        status, unpacked_members = members.unpack(
            file.pop("content"), file.pop("is_archive"), read_member
        )
        if not unpacked_members:
            yield {**file, "member_no": 0, "status": status}
        for member_no, (name, member_rows) in enumerate(unpacked_members, start=1):
            for values in member_rows:
                yield {
                    **file,
                    "member_no": member_no,
                    "member_name": name,
                    "status": status,
                    **values,
                }

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_chars = [], 0
            for index in range(batch.num_rows):
                [file] = batch.slice(index, 1).to_pylist()
                for row in iter_member_rows(file):
                    rows.append(row)
                    buffered_chars += len(row.get("body", ""))
                    if buffered_chars >= _ARROW_BATCH_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return source.mapInArrow(unpack_batches, schema)
