"""Predefined jobs that run each corpus operator on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.llm.decontamination import flag_contaminated
from greensward.llm.jaccard import jaccard_join
from greensward.llm.language import fit_languages
from greensward.llm.licenses import scan_licenses
from greensward.llm.packing import pack_sequences
from greensward.llm.search import PivotIndex
from greensward.llm.tables import deduplicate_by_key, read_table
from greensward.llm.token_counts import count_tokens
from greensward.llm.token_store import write_token_store
from greensward.llm.tokenization import ID_TYPE, tokenizer_path
from greensward.llm.toxicity import fit_toxicity
from greensward.llm.warc_reader import read_warc
from greensward.llm.warc_writer import write_warc
from greensward.runtime import work_folder

CONTEXT_TOKENS = 4096
END_ID = 2

COUNTING_TOKENIZER = "piece_bpe_32k.model"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by quantised inner product for every 50th ``vec_id``."""
    quantise_expr = "IF(abs(x) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_expr}) AS embedding"
    )
    matches = PivotIndex(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)
    return matches.withColumn("score", F.col("score").try_cast("long"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict the expected severity of every document."""
    docs = deduplicate_by_key(read_table(spark, data_dir, "documents"))
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    predictions = docs.select("doc_id", model.assess("text").alias("verdict"))
    return predictions.select(
        "doc_id", "verdict.toxic", "verdict.severity", "verdict.grade"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    warc_dir = work_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    is_revisit = "headers['warc-type'] = 'revisit'"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    declared_bytes = "bigint(http_headers['content-length'])"
    return read_warc(spark, warc_dir).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"IF({is_revisit}, {declared_bytes}, octet_length(payload)) AS payload_bytes",
        f"IF({is_revisit}, {declared_digest}, payload_sha1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store_dir = work_folder(spark, "tokens")
    store = write_token_store(
        docs, store_dir, tokenizer_path(STORAGE_TOKENIZER), END_ID
    )
    return store.read().selectExpr(
        "doc_id",
        "start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    docs = deduplicate_by_key(read_table(spark, data_dir, "documents"))
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    prediction = fit_languages(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.lang AS lang_pred",
        "verdict.score",
        "verdict.rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    docs = read_table(spark, data_dir, "documents")
    sequences = pack_sequences(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, CONTEXT_TOKENS
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket_row",
    )
