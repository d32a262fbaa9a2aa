"""Test the WARC reader and writer using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from greensward.errors import DataError
from greensward.llm.warc_reader import read_warc
from greensward.llm.warc_writer import write_warc
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text


def make_record(block: bytes, content_length: int | None = None) -> bytes:
    length = len(block) if content_length is None else content_length
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d" % length
    return b"\r\n\r\n".join([header, block, b""])


def make_pages(spark, rows):
    types = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    return make_df(spark, **columns)


@pytest.mark.parametrize(("compress", "least"), [(True, 0), (False, 4)])
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, compress, least
):
    embedded_warc = (make_record(b"quoted") * 3).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        random_text(random.Random(10), 9000),
        "One",
        *["<p>hot</p>"] * 200,
    ]
    urls = {0: None, 1: "http://example.org/é\r\nContent-Length: 1"}
    rows = [
        (n, urls.get(n, f"http://example.org/{n}"), html)
        for n, html in enumerate(htmls)
    ]
    pages_df = make_pages(
        spark, [*rows, rows[4], (5, None, None), (None, None, "lost")]
    )
    assert write_warc(pages_df, tmp_path, least, compress, file_bytes=30_000) == len(
        rows
    )

    records = read_warc(spark, str(tmp_path), split_bytes=9000).collect()
    records.sort(key=lambda record: int(record.headers["page-id"]))
    payloads = [(html or "").encode() for html in htmls]
    for page_id, (record, payload) in enumerate(zip(records, payloads, strict=True)):
        first_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        assert record.headers["warc-payload-digest"] == f"sha1:{digest.decode()}"
        assert int(record.http_headers["content-length"]) == len(payload)
        if first_id < page_id and len(payload) >= least:
            assert (record.headers["warc-type"], record.payload) == ("revisit", b"")
            assert record.headers["refers-to-page-id"] == str(first_id)
            assert (
                record.headers["warc-refers-to"]
                == records[first_id].headers["warc-record-id"]
            )
        else:
            assert (record.headers["warc-type"], record.payload) == (
                "response",
                payload,
            )
            assert record.payload_sha1 == digest.decode()
    assert records[0].headers["warc-target-uri"] == "about:blank"
    assert (
        records[1]
        .headers["warc-target-uri"]
        .endswith("/%C3%A9%0D%0AContent-Length:%201")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path)


def test_reader_ignores_records_embedded_in_payloads(spark, tmp_path):
    rng = random.Random(11)
    # The third fake record shares the enclosing record's terminator, so a real record follows it.
    fake_records = [
        make_record(b"inner") * 40,
        gzip.compress(make_record(b"inner")) * 40,
        make_record(b"tail")[:-4],
    ]
    fake_records += [b"WARC/1.1\r\n\x1f\x8b\x08", make_record(b"endless", 10**15), b""]
    blocks = [
        rng.randbytes(rng.randint(0, 60)) + rng.choice(fake_records) for _ in range(40)
    ]
    records_by_file = {
        "a.warc": [make_record(block) for block in blocks],
        "b c.warc.gz": [
            gzip.compress(make_record(block), compresslevel=0) for block in blocks
        ],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(records))
    rows = (
        read_warc(spark, str(tmp_path), split_bytes=701)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in rows] == blocks * 2
    assert [row.length for row in rows] == [
        len(record)
        for file_records in records_by_file.values()
        for record in file_records
    ]


def test_corrupt_archive_raises_if_strict_and_returns_valid_prefix_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        make_record(b"kept") + make_record(b"cut off")[:-6]
    )
    (tmp_path / "junk.warc.gz").write_bytes(
        b"junk" + gzip.compress(make_record(b"unreached"))
    )
    with pytest.raises(DataError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    recovered_df = read_warc(spark, str(tmp_path), strict=False)
    assert [row.payload for row in recovered_df.collect()] == [b"kept"]


def test_empty_dataframe_and_empty_file_produce_no_records(spark, tmp_path):
    assert write_warc(make_pages(spark, []), tmp_path) == 0
    (tmp_path / "empty.warc").touch()
    assert read_warc(spark, str(tmp_path)).isEmpty()
