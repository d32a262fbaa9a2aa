"""Build training sequences with power-of-two lengths that never cross a document boundary.

Implements the dataset decomposition of Pouransari et al., NeurIPS 2024.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from greensward.functions.sql import summarize
from greensward.llm import arrays
from greensward.llm.tables import (
    broadcast_if_small,
    repartition_by_id_range,
    prepare_texts,
)
from greensward.llm.tokenization import WordEncoder
from greensward.runtime import work_folder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, part long, place long, ids binary"


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of power-of-two lengths.

    A document yields as many chunks of ``max_length`` as fit, then one for each set bit of the
    remaining length, longest first. Each chunk is its own sequence, so no padding is needed.
    Sequences of equal length form a bucket, from which a trainer samples fixed-shape batches.

    ===============  ====================================================================
    ``sequence_id``  consecutive from 0, by descending length, ``doc_id`` and ``start``
    ``length``       the number of tokens, which is also the bucket key
    ``bucket_row``   the sequence's index within its bucket, consecutive from 0
    ``doc_id``
    ``start``        the chunk's token offset within the document
    ``doc_tokens``   the document's token count, including ``end_id``
    ``ids``          token ids as little-endian unsigned 32-bit integers
    ===============  ====================================================================

    ``tokenizer_path`` points to a ``tokenizers`` file. A null or empty text yields one sequence
    containing only ``end_id``. Document ids follow the package conventions.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    sorted_texts = repartition_by_id_range(prepare_texts(docs))
    decompose = partial(
        _split_into_buckets, Path(tokenizer_path).read_bytes(), end_id, max_length
    )
    chunks_dir = work_folder(spark, "pieces")
    sorted_texts.mapInArrow(decompose, _PIECES_SCHEMA).write.parquet(
        chunks_dir, compression="zstd"
    )
    chunks = spark.read.schema(_PIECES_SCHEMA).parquet(chunks_dir)

    # Chunks are numbered locally, so global offsets need only one count per partition and bucket.
    offsets = summarize(chunks, ["length", "part"], n="count(*)").selectExpr(
        "length",
        "part",
        "sum(n) OVER (ORDER BY length DESC, part) - n AS in_all",
        "sum(n) OVER (PARTITION BY length ORDER BY part) - n AS in_bucket",
    )
    return chunks.join(
        broadcast_if_small(offsets, "48"), ["length", "part"]
    ).selectExpr(
        "in_all + place AS sequence_id",
        "length",
        "in_bucket + place AS bucket_row",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to the new directory ``path`` as Parquet, partitioned by length."""
    sequences.write.partitionBy("length").parquet(path, compression="zstd")


def _split_into_buckets(
    definition: bytes, end_id: int, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    bucket_totals = np.zeros(len(bucket_lengths), np.int64)
    for batch in arrays.split_batches(batches):
        token_ids, doc_lengths = encoder.encode(batch["text"], end_id)
        chunk_counts = doc_lengths[:, None] // bucket_lengths
        chunk_counts[:, 1:] &= 1
        rows, buckets = np.divmod(
            arrays.parent_indices(chunk_counts.ravel()), len(bucket_lengths)
        )
        lengths = bucket_lengths[buckets]
        batch_counts = chunk_counts.sum(axis=0)
        rank = np.argsort(np.argsort(buckets, kind="stable"))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": arrays.sizes_to_offsets(lengths)[:-1]
                - arrays.sizes_to_offsets(doc_lengths)[rows],
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "part": np.full(len(rows), TaskContext.get().partitionId()),
                "place": bucket_totals[buckets]
                + rank
                - arrays.sizes_to_offsets(batch_counts)[buckets],
                "ids": arrays.as_binary(token_ids, lengths),
            }
        )
        bucket_totals += batch_counts
