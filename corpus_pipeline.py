"""Pipeline that filters raw documents and packs them into training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All but the last are filters that return the retained documents unchanged, with all their columns.
As everywhere in ``greensward.llm``, rows with a null ``doc_id`` are dropped and the rest are
deduplicated by ``doc_id``, keeping the maximum text. Every stage maps empty input to empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greensward.llm.decontamination import find_benchmark_items
from greensward.llm.jaccard import jaccard_join
from greensward.llm.language import fit_languages
from greensward.llm.packing import pack_sequences
from greensward.llm.queries import CONTEXT_TOKENS, END_ID, PACKING_TOKENIZER
from greensward.llm.tables import deduplicate_by_key, read_table, exclude_doc_ids
from greensward.llm.tokenization import tokenizer_path
from greensward.llm.toxicity import fit_toxicity
from greensward.runtime import save_and_reload


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in ``sf_dir``. Keep empty texts."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return deduplicate_by_key(docs).where(
        ~fit_toxicity(corpus, labels).assess("text")["toxic"]
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match none of the languages declared in ``docs``."""
    return deduplicate_by_key(docs).where(
        ~fit_languages(docs).identify("text")["rejected"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Keep all empty texts."""
    clusters = jaccard_join(docs, shingle_words=5, threshold=0.8)
    return exclude_doc_ids(
        deduplicate_by_key(docs), clusters.where("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Keep empty texts."""
    matches = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_doc_ids(deduplicate_by_key(docs), matches)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into token ID sequences. An empty text yields only the end token."""
    return pack_sequences(
        docs, tokenizer_path(PACKING_TOKENIZER), END_ID, CONTEXT_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_and_reload(stage(spark, docs, sf_dir))
    return docs
