"""WARC writer for web pages, with payload deduplication."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import summarize
from greensward.llm.files import create_file
from greensward.llm.tables import deduplicate_by_key, salted_join
from greensward.llm.warc_records import GZIP_WBITS, base32, format_record
from greensward.runtime import save_and_reload
from greensward.sources.files import Location

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_ROWS_PER_BATCH = 256
_GZIP_LEVEL = 4


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    written as a ``response`` record and the rest as ``revisit`` records that refer to it. IDs are
    stored in the ``Page-ID`` and ``Refers-To-Page-ID`` headers. Files roll over once they reach
    ``file_bytes``. Returns the number of records written.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Empty input produces no archives. IDs follow the package-level
    conventions. Task retries are idempotent, writing the same bytes to the same filenames, and the
    ``_SUCCESS`` marker is written last.
    """
    root = Location(pages.sparkSession, path)
    if root.names():
        raise FileExistsError(f"{path} is not empty")
    root.make_folder()
    payloads = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(
        "page_id",
        "url",
        "binary(coalesce(html, '')) AS payload",
        "octet_length(payload) AS size",
        "unhex(sha1(payload)) AS digest",
        "unhex(sha2(payload, 256)) AS content",
    )
    originals = summarize(
        payloads, ["content"], original="min(page_id)", n_rows="count(*)"
    )
    records = salted_join(
        payloads, save_and_reload(originals), "content", "page_id"
    ).selectExpr(
        "page_id",
        "url",
        "size",
        "digest",
        f"IF(size >= {min_revisit_bytes} AND original != page_id, original, NULL) AS refers_to",
        "IF(refers_to IS NULL, payload, binary('')) AS body",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, root.uri, date, compress, file_bytes)
    record_counts = records.sortWithinPartitions("page_id").mapInArrow(
        write_partition, "records long"
    )
    total = record_counts.agg(F.sum("records")).first()[0] or 0
    (root / "_SUCCESS").create_text("")
    return total


def _write_files(
    folder: str,
    date: str,
    compress: bool,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _page_record(date, **page)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    if compress:
        records = (zlib.compress(record, _GZIP_LEVEL, GZIP_WBITS) for record in records)
    partition_id = TaskContext.get().partitionId()
    suffix = "warc.gz" if compress else "warc"
    for file_index, first_record in enumerate(records):
        count = size = 0
        with create_file(
            f"{folder}/part-{partition_id:06d}-{file_index:04d}.{suffix}"
        ) as file:
            for record in chain([first_record], records):
                count, size = count + 1, size + file.write(record)
                if size >= file_bytes:
                    break
        yield pa.record_batch({"records": [count]})


def _page_record(
    date: str,
    page_id: int,
    url: str | None,
    size: int,
    digest: bytes,
    refers_to: int | None,
    body: bytes,
) -> bytes:
    def make_record_id(page: int) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{digest.hex()}/{page}').urn}>"
        )

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(refers_to)
        headers["Refers-To-Page-ID"] = refers_to
    http_lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {size}",
    ]
    return format_record(headers, "\r\n".join([*http_lines, "", ""]).encode() + body)
