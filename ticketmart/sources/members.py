"""Executor-side helpers for steps with no Spark built-in: unzip, decode and split into blocks.

Archive members are always streamed, so they do not need to fit in memory when uncompressed.
"""

import codecs
import hashlib
import io
import lzma
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import IO, Any

Opener = Callable[[], IO[bytes]]
MemberReader = Callable[[Opener], Iterable[dict]]

BLOCK_CHARS = 256 * 1024

# Archive members with ticket data: .csv, .txt and numbered parts, excluding macOS metadata.
_TABULAR_NAME_PATTERN = re.compile(
    r"(?:\.csv|\.txt|(?:\A|\.)[0-9]+)\Z", re.IGNORECASE | re.ASCII
)
_METADATA_PREFIX = "__MACOSX"

# Errors zipfile raises for truncated, corrupt or encrypted archives, or unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Encodings in the order they are tried: reported name, codec and required byte order mark (BOM).
_ENCODINGS = (
    ("utf-16", "utf-16-le", codecs.BOM_UTF16_LE),
    ("utf-16", "utf-16-be", codecs.BOM_UTF16_BE),
    ("utf-8", "utf-8", codecs.BOM_UTF8),
    ("utf-8", "utf-8", b""),
)

# Each CSV dialect is a special character and a pattern for the tokens it starts. Quoted: a literal
# quote inside a field, or a quoted section at the start of one. Escaped: a backslash escape.
_QUOTED_DIALECT = ('"', r'(?:(?<=[^,\r\n])"|"(?:[^"]++|"")*+")')
_ESCAPED_DIALECT = (r"\\", r"\\[\s\S]?")

# Regex templates for either dialect, which behave the same in Python and Java. The first matches
# one non-blank record without its line terminator. The second matches any number of terminated
# lines, and is fast because it skips from one special character to the next.
_RECORD_PATTERN_TEMPLATE = r"(?<![^\r\n])(?=[ \t]*+[^\r\n])(?:[^{0}\r\n]++|{1})++"
_LINES_PATTERN_TEMPLATE = r"(?:(?:[^{0}\r\n]*+{1})*+[^{0}]*[\r\n])*+"

QUOTED_RECORD_PATTERN = _RECORD_PATTERN_TEMPLATE.format(*_QUOTED_DIALECT)
ESCAPED_RECORD_PATTERN = _RECORD_PATTERN_TEMPLATE.format(*_ESCAPED_DIALECT)


def unpack(
    content: bytes, is_archive: bool, read_member: MemberReader
) -> tuple[str, list[tuple[str, Iterable[dict]]]]:
    """Return a file's status and each tabular member's name and reader output. A plain file is one member.

    ``read_member`` must consume the whole member before returning, which also verifies archive integrity.
    """
    if not is_archive:
        return "ok", [("", read_member(partial(io.BytesIO, content)))]
    members = []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in sorted(archive.infolist(), key=lambda entry: entry.filename):
            if _TABULAR_NAME_PATTERN.search(
                entry.filename
            ) and not entry.filename.startswith(_METADATA_PREFIX):
                members.append(
                    (entry.filename, read_member(partial(archive.open, entry)))
                )
            else:
                deque(_iter_chunks(archive.open(entry)), maxlen=0)
    except _ARCHIVE_ERRORS:
        return "unreadable", []
    return "ok" if members else "no_member", members


def describe_bytes(member: Opener) -> list[dict]:
    """Return the size and checksum of a member's uncompressed bytes."""
    size = 0
    digest = hashlib.md5(usedforsecurity=False)
    for chunk in _iter_chunks(member()):
        size += len(chunk)
        digest.update(chunk)
    return [{"size_bytes": size, "content_md5": digest.hexdigest()}]


def describe_text(member: Opener) -> list[dict]:
    """Return a member's encoding and the length and checksum of its decoded text."""

    def compute_text_stats(text: IO[str]) -> dict:
        length = 0
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in _iter_chunks(text):
            length += len(chunk)
            digest.update(chunk.encode())
        return {"char_count": length, "text_md5": digest.hexdigest()}

    encoding, _, stats = _decode_with_fallback(member, compute_text_stats)
    return [{"encoding": encoding, **stats}]


def cut_into_blocks(member: Opener, block_chars: int = BLOCK_CHARS) -> Iterator[dict]:
    """Split a member into blocks of whole records, each with the header so it can be parsed independently.

    Block 0 has no body and represents the header, which is null if the text has none.
    The first pass detects both the encoding and the CSV dialect; the second splits the text.
    """
    _, open_text, quoting_off = _decode_with_fallback(
        member, partial(_has_unclosed_quote, block_chars=block_chars)
    )
    return _iter_blocks(open_text, quoting_off, block_chars)


def _has_unclosed_quote(text: IO[str], block_chars: int) -> bool:
    """Check for an unclosed quote, carrying only a short prefix between chunks to preserve the quote state."""
    balanced_pattern = re.compile("(?:[^{0}]++|{1})*+".format(*_QUOTED_DIALECT))
    carryover = ""
    while chunk := text.read(block_chars):
        buffer = carryover + chunk
        # Defer trailing quotes, since their meaning depends on the next character.
        stripped = buffer.rstrip('"')
        carryover = (
            stripped[-1:] if balanced_pattern.fullmatch(stripped) else '"open'
        ) + buffer[len(stripped) :]
    return not balanced_pattern.fullmatch(carryover)


def _iter_blocks(
    text: Callable[[], IO[str]], quoting_off: bool, block_chars: int
) -> Iterator[dict]:
    dialect = _ESCAPED_DIALECT if quoting_off else _QUOTED_DIALECT
    header = None
    for block_no, body in enumerate(
        filter(None, _split_at_record_boundaries(text(), dialect, block_chars)), start=1
    ):
        if header is None:
            header_match = re.search(_RECORD_PATTERN_TEMPLATE.format(*dialect), body)
            if not header_match:
                continue
            header = header_match.group()
            body = body[header_match.end() :]
        yield {
            "block_no": block_no,
            "quoting_off": quoting_off,
            "header": header,
            "body": body,
        }
    yield {"block_no": 0, "quoting_off": quoting_off, "header": header}


def _decode_with_fallback(
    member: Opener, read_text: Callable[[IO[str]], Any]
) -> tuple[str, Callable[[], IO[str]], Any]:
    """Try encodings until ``read_text`` succeeds, and return the encoding, a text opener and the result.

    An encoding is rejected at the first byte it cannot decode.
    """

    def open_text(codec: str, bom: bytes) -> IO[str]:
        stream = member()
        if stream.read(len(bom)) != bom:
            raise UnicodeError(f"no byte order mark of {codec}")
        return io.TextIOWrapper(stream, codec, newline="")

    for encoding, codec, bom in _ENCODINGS:
        with suppress(UnicodeError):
            return (
                encoding,
                partial(open_text, codec, bom),
                read_text(open_text(codec, bom)),
            )
    return (
        "latin-1",
        partial(open_text, "latin-1", b""),
        read_text(open_text("latin-1", b"")),
    )


def _split_at_record_boundaries(
    text: IO[str], dialect: tuple[str, str], block_chars: int
) -> Iterator[str]:
    """Yield blocks that end at a record boundary, followed by the remainder, which may be empty."""
    lines_pattern = re.compile(_LINES_PATTERN_TEMPLATE.format(*dialect))
    buffer = ""
    # Doubling the buffer on each read keeps the scan linear for very long records.
    while chunk := text.read(max(block_chars, len(buffer))):
        buffer += chunk
        if end := lines_pattern.match(buffer).end():
            yield buffer[:end]
            buffer = buffer[end:]
    yield buffer


def _iter_chunks(stream: IO) -> Iterator:
    with stream:
        while chunk := stream.read(BLOCK_CHARS):
            yield chunk
