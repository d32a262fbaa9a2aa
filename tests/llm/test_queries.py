"""End-to-end tests of the built-in queries on the sample tables."""

import base64
import hashlib
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from greensward.llm import equivalent_sql, queries
from tests.llm.test_tokens import BYTES, PIECES, WORDS, library, encode_with_eos


@pytest.fixture
def run(spark, data_dir):
    """Provide a helper that runs a query, checks its schema and returns its sorted rows."""

    def run_query(query, schema):
        result_df = query(spark, data_dir)
        assert ", ".join(map(" ".join, result_df.dtypes)) == schema.replace(
            " long", " bigint"
        )
        return sorted(result_df.collect())

    return run_query


@pytest.fixture
def table(data_dir):
    return (
        lambda name, key: pq.read_table(f"{data_dir}/{name}.parquet")
        .sort_by(key)
        .to_pydict()
    )


@pytest.fixture
def docs(table):
    documents = table("documents", "doc_id")
    return {**documents, "text": [text or "" for text in documents["text"]]}


@pytest.fixture
def sql(data_dir):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return lambda statement: sorted(connection.sql(statement).fetchall())


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_nearest_vectors(run, sql):
    actual = run(
        queries.nearest_vectors, "query_id long, rank int, vec_id long, score long"
    )
    assert actual == sql(equivalent_sql.NEAREST_VECTORS)


def test_toxicity(run, docs, table):
    actual = run(
        queries.toxicity, "doc_id long, toxic boolean, severity double, grade long"
    )
    labels = table("labels", "doc_id")
    grades = dict(zip(labels["doc_id"], labels["toxic"]))
    clean, toxic = (
        [row for row in actual if grades.get(row.doc_id) == grade] for grade in (0, 1)
    )
    assert [row.doc_id for row in actual] == docs["doc_id"]
    assert np.mean([row.toxic for row in clean]) < 0.02
    assert np.mean([row.toxic for row in toxic]) > 0.5


def test_token_counts(run, docs):
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    actual = run(queries.token_counts, schema)
    sizes = ((len(text.encode()), len(library(PIECES)(text))) for text in docs["text"])
    assert actual == [
        (doc_id, *size, size[1] > 4096) for doc_id, size in zip(docs["doc_id"], sizes)
    ]


def test_warc_round_trip(run, table):
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string"
    )
    pages = table("pages", "page_id")
    first_page_ids = {}
    expected = []
    for page_id, html in zip(pages["page_id"], pages["html"]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", first_page_ids[payload])
            if payload in first_page_ids
            else ("response", None)
        )
        first_page_ids.setdefault(payload, page_id)
        expected.append((page_id, len(payload), digest, *record_fields))
    assert run(queries.warc_round_trip, f"{schema}, refers_to long") == expected


def test_license_scan(run, sql):
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long"
    actual = run(
        queries.license_scan,
        f"{schema}, base_labels string, labels string, score double",
    )
    assert [row[:6] for row in actual] == sql(equivalent_sql.LICENSE_BASE_PHRASES)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )


def test_ngram_jaccard_join(run, sql):
    schema = "doc_id long, n_shingles long, component_id long, n_links long"
    assert run(queries.ngram_jaccard_join, schema) == sql(
        equivalent_sql.NGRAM_JACCARD_JOIN
    )


def test_benchmark_contamination(run, docs, table):
    schema = "doc_id long, contaminated boolean, n_items long, similarity double, item_id long"
    actual = run(queries.benchmark_contamination, schema)
    flagged_ids = {row.doc_id for row in actual if row.contaminated}
    items = [text.lower() for text in table("benchmark", "item_id")["text"]]
    texts = zip(docs["doc_id"], map(str.lower, docs["text"]))
    verbatim_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )


def test_token_store_round_trip(run, docs):
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    ids = encode_with_eos(BYTES, docs["text"])
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(docs["doc_id"], starts, map(len, ids), map(crc32, ids))
    assert run(queries.token_store_round_trip, schema) == list(expected)


def test_language_id(run, docs):
    schema = "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"
    actual = run(queries.language_id, schema)
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in docs["doc_id"]
    ]
    assert [row[:2] for row in actual] == expected_split
    held_out = [
        (row, lang) for row, lang in zip(actual, docs["lang"]) if row.held_out and lang
    ]
    assert np.mean([row.lang_pred == lang for row, lang in held_out]) > 0.95


def test_packed_sequences(run, docs):
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    position_schema = "sequence_id long, offset long, bucket_row long"
    actual = run(queries.packed_sequences, f"{schema}, {position_schema}")
    tokens_by_doc = dict(zip(docs["doc_id"], encode_with_eos(WORDS, docs["text"])))
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for row in actual:
        tokens = tokens_by_doc[row.doc_id]
        assert (row.start, row.doc_tokens, row.offset) == (
            packed_counts[row.doc_id],
            len(tokens),
            0,
        )
        assert 4096 % row.length == 0 and row.ids_crc32 == crc32(
            tokens[row.start :][: row.length]
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert sorted(row.sequence_id for row in actual) == list(range(len(actual)))
