"""Parallel reader for WARC archives of any size, with no index required.

A task starting mid-file cannot distinguish a real record from one embedded in a payload. Each task
therefore emits candidates: every offset that looks like a record start, paired with its successor's
offset. The real records are those reachable from offset 0. Pointer jumping (Wyllie, 1979) resolves
this chain in a logarithmic number of steps, both within each split and across the splits of a file.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from greensward.errors import DataError
from greensward.llm import arrays, warc_records
from greensward.llm.files import open_file
from greensward.runtime import save_and_reload

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "payload_sha1": pa.string(),
    }
)
_CANDIDATES_SCHEMA = """file string, size long, start long, end long,
    offsets array<long>, successors array<long>, exits array<long>"""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files at ``path``, returning one row per record.

    The columns are ``file``, the on-disk ``offset`` and ``length``, the ``headers`` and
    ``http_headers`` maps with lowercase keys, ``payload``, and ``payload_sha1``, the base32 digest
    of the payload as read. Compressed files must use the standard one gzip member per record.

    Raises ``DataError`` if the record chain breaks before the end of a file. With ``strict=False``,
    the records before the break are returned instead. Empty files and directories produce no rows.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = listing.where("length > 0").selectExpr(
        "path AS file", "length AS size", f"ceil(length / {split_bytes}) AS splits"
    )
    total_bytes, max_splits = (
        n or 0 for n in files.agg(F.sum("size"), F.max("splits")).first()
    )
    num_partitions = max(
        total_bytes // split_bytes, spark.sparkContext.defaultParallelism
    )
    splits = files.selectExpr(
        "file", "size", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    ).selectExpr("*", f"least(start + {split_bytes}, size) AS end")
    candidates = save_and_reload(
        splits.repartition(num_partitions).mapInArrow(_scan_splits, _CANDIDATES_SCHEMA)
    )

    chain = _resolve_split_entry_offsets(candidates, max_splits)
    invalid_offsets = chain.where("NOT is_record AND offset < size").select(
        "file", "offset"
    )
    if strict and (examples := invalid_offsets.take(3)):
        raise DataError(
            f"No complete WARC record starts at {[tuple(row) for row in examples]}"
        )
    entry_offsets = chain.where("is_record").selectExpr(
        "file", "offset AS entry", f"offset - offset % {split_bytes} AS start"
    )
    resolved_splits = (
        candidates.drop("exits")
        .join(entry_offsets, ["file", "start"])
        .repartition(num_partitions)
    )
    return resolved_splits.mapInArrow(
        _read_reachable_records, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _resolve_split_entry_offsets(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the offsets where each file's record chain enters a split, plus its end offset.

    Each iteration marks the targets of reachable offsets, then doubles every pointer's jump length.
    """
    edges = candidates.selectExpr(
        "file", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    entry_candidates = candidates.selectExpr(
        "file", "size", "explode(array_union(exits, array(0L))) AS offset"
    ).distinct()
    nodes = entry_candidates.join(edges, ["file", "offset"], "left")
    nodes = save_and_reload(
        nodes.selectExpr(
            "*", "target IS NOT NULL AS is_record", "offset = 0 AS reached"
        )
    )
    for _ in range(max_splits.bit_length()):
        reached_targets = nodes.where("reached").selectExpr(
            "file", "target AS offset", "true AS marked"
        )
        next_hops = nodes.selectExpr("file", "offset AS target", "target AS beyond")
        nodes = save_and_reload(
            nodes.join(reached_targets, ["file", "offset"], "left")
            .join(next_hops, ["file", "target"], "left")
            .withColumns(
                {"target": F.col("beyond"), "reached": F.coalesce("marked", "reached")}
            )
            .select(*nodes.columns)
        )
    return nodes.where("reached")


def _scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate offsets, their successors and their chains' exit offsets."""
    for batch in batches:
        for row_index, split in enumerate(batch.to_pylist()):
            offsets, successors = _find_candidate_records(**split)
            *_, tail_indices = _iter_jump_tables(offsets, successors)
            columns = {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[tail_indices],
            }
            result = batch.slice(row_index, 1)
            for name, values in columns.items():
                result = result.append_column(name, pa.array([values]))
            yield result


def _find_candidate_records(file: str, size: int, start: int, end: int) -> np.ndarray:
    magic, find_end = warc_records.PLAIN_MAGIC, warc_records.plain_record_end
    if file.endswith(".gz"):
        magic, find_end = warc_records.GZIP_MAGIC, warc_records.gzip_record_end
    with open_file(file) as stream:
        data = stream.read_at(min(end + len(magic) - 1, size) - start, start)

        def read(offset: int, count: int) -> bytes:
            count = min(count, size - offset)
            if offset + count <= start + len(data):
                return data[offset - start : offset - start + count]
            return stream.read_at(count, offset) if count > 0 else b""

        offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), data)
        )
        edges = [
            (offset, successor)
            for offset in offsets
            if (successor := find_end(read, offset))
        ]
    return np.array(edges, np.int64).reshape(-1, 2).T.copy()


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield jump tables pointing 1, 2, 4, ... candidates ahead, clamped to each chain's tail."""
    has_successor = np.isin(successors, offsets)
    pointers = np.where(
        has_successor, np.searchsorted(offsets, successors), np.arange(len(offsets))
    )
    yield pointers
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
        yield pointers


def _read_reachable_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_struct_array()):
        file = split["file"].as_py()
        offsets, successors = (
            split[name].values.to_numpy() for name in ("offsets", "successors")
        )
        reachable = offsets == split["entry"].as_py()
        for pointers in _iter_jump_tables(offsets, successors):
            reachable[pointers[reachable]] = True
        offsets, lengths = offsets[reachable], (successors - offsets)[reachable]
        with open_file(file) as stream:
            for chunk in arrays.slice_by_bytes(lengths):
                reader = pa.BufferReader(
                    stream.read_at(lengths[chunk].sum(), offsets[chunk.start])
                )
                byte_ranges = zip(offsets[chunk].tolist(), lengths[chunk].tolist())
                records = [
                    _build_index_row(file, offset, reader.read(size))
                    for offset, size in byte_ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _build_index_row(file: str, offset: int, raw_bytes: bytes) -> dict[str, object]:
    record = (
        zlib.decompress(raw_bytes, warc_records.GZIP_WBITS)
        if file.endswith(".gz")
        else raw_bytes
    )
    headers, http_headers, payload = warc_records.parse_record(record)
    digest = warc_records.base32(hashlib.sha1(payload).digest())
    values = file, offset, len(raw_bytes), headers, http_headers, payload, digest
    return dict(zip(_RECORDS_SCHEMA.names, values))
