"""Compressed token ID storage with random access to individual documents.

Each document is a separate Zstandard frame. Small frames compress poorly on their own, so all
frames share a dictionary trained on serialized token ID arrays. The directory layout is::

    manifest.json       ID dtype, end token ID, totals and the dictionary's SHA-256; written last
    dictionary.zdict
    frames/*.zst        a skippable frame with the dictionary hash, then documents sorted by doc_id
    index/              Parquet: doc_id, start, n_tokens, file, offset, size

``zstd -d -D dictionary.zdict`` decompresses a frame file to raw token IDs. Only files listed in the
index belong to the store: a task attempt on a lost executor may leave an orphaned file behind.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.errors import DataError
from greensward.functions.sql import summarize
from greensward.llm import arrays
from greensward.llm.files import create_file, open_file
from greensward.llm.tables import (
    broadcast_if_small,
    sample_by_hash,
    repartition_by_id_range,
    prepare_texts,
)
from greensward.llm.tokenization import ID_TYPE, WordEncoder
from greensward.runtime import save_and_reload
from greensward.sources.files import Location

_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_SHORT_TEXT_BYTES = 8 << 10
_BYTES_PER_READER = 32 << 20


@dataclass(frozen=True)
class Manifest:
    id_type: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str
    documents: int
    tokens: int
    compressed_bytes: int


@dataclass(frozen=True)
class _FrameFormat:
    """Settings a task needs to read or write frames."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def header(self) -> bytes:
        digest = hashlib.sha256(self.dictionary).digest()
        return struct.pack("<II", _SKIPPABLE_FRAME_MAGIC, len(digest)) + digest


class TokenStore:
    """Reader for a completed store. A dictionary mismatch raises an error on open or read."""

    def __init__(self, spark: SparkSession, path: str):
        root = Location(spark, path)
        self.manifest = Manifest(**json.loads((root / "manifest.json").read_text()))
        self.index = spark.read.parquet(f"{root.uri}/index")
        with open_file(f"{root.uri}/dictionary.zdict") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != self.manifest.dictionary_sha256:
            raise DataError(
                f"The dictionary in {path} is not the one it was written with"
            )
        self._format = _FrameFormat(
            f"{root.uri}/frames", self.manifest.id_type, dictionary
        )

    def read(self, where: str | Column = "true") -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for documents whose index rows match ``where``.

        Only matching frames are fetched. ``ids`` holds little-endian unsigned 32-bit integers, and
        ``start`` is the document's global token offset.
        """
        filtered_index = self.index.where(where)
        total_bytes = filtered_index.selectExpr("coalesce(sum(size), 0)").first()[0]
        cores = filtered_index.sparkSession.sparkContext.defaultParallelism
        partitioned = filtered_index.repartitionByRange(
            max(cores, total_bytes // _BYTES_PER_READER), "doc_id"
        )
        return partitioned.sortWithinPartitions("doc_id").mapInArrow(
            partial(_read_frames, self._format), "doc_id long, start long, ids binary"
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    dictionary_bytes: int = 112_640,
    sample_documents: int = 4096,
    level: int = 3,
) -> TokenStore:
    """Tokenize each document, append ``end_id`` and write the IDs to the new directory ``path``.

    ``tokenizer`` is the path to a ``tokenizers`` file. The dictionary is trained on the short texts
    in a sample of ``sample_documents`` documents. The sample only affects the compression ratio.

    A null or empty text is stored as just ``end_id``, and empty input produces an empty store.
    Document IDs follow the package-level conventions.
    """
    root = Location(docs.sparkSession, path)
    if root.names():
        raise FileExistsError(f"{path} is not empty")
    (root / "frames").make_folder()
    definition = Path(tokenizer).read_bytes()
    id_type = (
        "<u2"
        if max(WordEncoder(definition).vocabulary_size - 1, end_id) < 1 << 16
        else "<u4"
    )
    serialize = partial(_serialize, definition, end_id, id_type)
    texts = prepare_texts(docs)

    sampled_texts = sample_by_hash(texts, "doc_id", sample_documents)
    short_texts = sampled_texts.where(f"octet_length(text) <= {_SHORT_TEXT_BYTES}")
    sample = (
        short_texts.repartition(1)
        .mapInArrow(serialize, "doc_id long, ids binary")
        .collect()
    )
    dictionary = _train_dictionary(
        [bytes(ids) for _, ids in sorted(sample)], dictionary_bytes, level
    )
    with create_file(f"{root.uri}/dictionary.zdict") as file:
        file.write(dictionary)

    layout = _FrameFormat(f"{root.uri}/frames", id_type, dictionary)
    frame_index = save_and_reload(
        repartition_by_id_range(texts).mapInArrow(
            lambda batches: _write_frames(layout, level, serialize(batches)),
            "doc_id long, start long, n_tokens long, file string, offset long, size long",
        )
    )
    _with_global_offsets(frame_index).write.parquet(f"{root.uri}/index")
    totals = frame_index.selectExpr("count(*)", "sum(n_tokens)", "sum(size)").first()
    hashes = (
        hashlib.sha256(content).hexdigest() for content in (definition, dictionary)
    )
    manifest = Manifest(id_type, end_id, *hashes, *(total or 0 for total in totals))
    (root / "manifest.json").create_text(json.dumps(asdict(manifest), indent=2))
    return TokenStore(docs.sparkSession, path)


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[:size]


def _with_global_offsets(frame_index: DataFrame) -> DataFrame:
    """Convert ``start`` from a per-file token offset to a global token offset."""
    file_stats = summarize(
        frame_index, ["file"], tokens="sum(n_tokens)", first="min(doc_id)"
    )
    base_offsets = file_stats.selectExpr(
        "file", "sum(tokens) OVER (ORDER BY first) - tokens AS before"
    )
    joined = frame_index.join(broadcast_if_small(base_offsets, "96"), "file")
    return joined.withColumn("start", F.expr("start + before")).select(
        *frame_index.columns
    )


def _serialize(
    definition: bytes, end_id: int, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(definition)
    for batch in arrays.split_batches(batches):
        ids, token_counts = encoder.encode(batch["text"], end_id)
        serialized = arrays.as_binary(ids.astype(id_type), token_counts)
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": serialized})


def _write_frames(
    layout: _FrameFormat, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one frame file, named uniquely per task attempt, and yield its index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(layout.dictionary), write_checksum=True
    )
    filename = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.zst"
    token_offset, byte_offset = 0, len(layout.header)
    with create_file(f"{layout.folder}/{filename}") as file:
        file.write(layout.header)
        for batch in chain([first_batch], batches):
            documents = batch["ids"].to_pylist()
            frames = list(map(compressor.compress, documents))
            file.write(b"".join(frames))
            token_counts = (
                np.fromiter(map(len, documents), np.int64)
                // np.dtype(layout.id_type).itemsize
            )
            frame_sizes = np.fromiter(map(len, frames), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + arrays.sizes_to_offsets(token_counts)[:-1],
                    "n_tokens": token_counts,
                    "file": pa.repeat(filename, len(batch)),
                    "offset": byte_offset + arrays.sizes_to_offsets(frame_sizes)[:-1],
                    "size": frame_sizes,
                }
            )
            token_offset, byte_offset = (
                token_offset + token_counts.sum(),
                byte_offset + frame_sizes.sum(),
            )


def _read_frames(
    layout: _FrameFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(layout.dictionary)
    )
    header = layout.header
    for group in chain.from_iterable(map(_group_adjacent_frames, batches)):
        filename = group["file"][0].as_py()
        bounds = arrays.sizes_to_offsets(group["size"].to_numpy())
        with open_file(f"{layout.folder}/{filename}") as file:
            if file.read_at(len(header), 0) != header:
                raise DataError(f"{filename} was written with another dictionary")
            compressed = np.frombuffer(
                file.read_at(bounds[-1], group["offset"][0].as_py()), np.uint8
            )
        documents = list(
            map(decompressor.decompress, np.split(compressed, bounds[1:-1]))
        )
        ids = np.frombuffer(b"".join(documents), layout.id_type)
        token_counts = np.fromiter(map(len, documents), np.int64) // ids.itemsize
        serialized = arrays.as_binary(ids.astype(ID_TYPE), token_counts)
        yield group.select(["doc_id", "start"]).append_column("ids", serialized)


def _group_adjacent_frames(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous byte ranges small enough to fetch in a single read."""
    offsets = index["offset"].to_numpy()
    sizes = index["size"].to_numpy()
    file_ids = index["file"].dictionary_encode().indices.to_numpy()
    gaps = (
        np.flatnonzero((np.diff(offsets) != sizes[:-1]) | (np.diff(file_ids) != 0)) + 1
    )
    starts = np.union1d(gaps, [chunk.start for chunk in arrays.slice_by_bytes(sizes)])
    for start, end in zip(starts, [*starts[1:], len(index)]):
        yield index[start:end]
