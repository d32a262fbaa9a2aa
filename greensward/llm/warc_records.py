"""Byte-level handling of WARC records (ISO 28500), uncompressed or one per gzip member."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Mapping

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 31

_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_CHUNK_BYTES = 8 << 10
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")

# read(offset, size) returns up to size bytes. Short reads only occur at the end of the file.
Reader = Callable[[int, int], bytes]


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(
        ["\r\n".join(lines).encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into its WARC headers, HTTP headers (if any) and payload."""
    headers, body = _split_headers(record)
    block = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        return headers, *_split_headers(block)
    return headers, {}, block


def plain_record_end(read: Reader, offset: int) -> int | None:
    """Return the end offset of the record at ``offset``, or None if no valid one starts there."""
    size = _READ_CHUNK_BYTES
    head = read(offset, _READ_CHUNK_BYTES)
    if not _VERSION.match(head):
        return None
    while _HEADER_TERMINATOR not in head and len(head) == size:
        size *= 2
        head = read(offset, size)
    block_start = head.find(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    length_match = _CONTENT_LENGTH.search(head, 0, block_start)
    if not length_match:
        return None
    block_end = offset + block_start + int(length_match[1])
    is_terminated = read(block_end, len(_HEADER_TERMINATOR)) == _HEADER_TERMINATOR
    return block_end + len(_HEADER_TERMINATOR) if is_terminated else None


def gzip_record_end(read: Reader, offset: int) -> int | None:
    """Like ``plain_record_end``, but for a gzip member containing exactly one record."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    chunks = []
    while not decompressor.eof:
        compressed = read(offset, _READ_CHUNK_BYTES)
        if not compressed:
            return None
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            return None
        offset += len(compressed)
    record = b"".join(chunks)
    end = plain_record_end(lambda start, size: record[start : start + size], 0)
    return offset - len(decompressor.unused_data) if end == len(record) else None


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into headers, keyed by lowercase name, and body. Skips the start line."""
    head, _, body = message.partition(_HEADER_TERMINATOR)
    lines = _HEADER_CONTINUATION.sub(" ", head.decode(errors="replace")).split("\r\n")[
        1:
    ]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body
