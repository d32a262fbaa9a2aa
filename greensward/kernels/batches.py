"""Utilities for resizing the Arrow batches that Spark passes to a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# A kernel's intermediate arrays can be hundreds of times larger than its input.
MAX_CHUNK_BYTES = 256 << 10


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of at most ``MAX_CHUNK_BYTES``, yielding oversized rows alone."""
    if len(batch) <= 1 or batch.nbytes <= MAX_CHUNK_BYTES:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))


def chunked_kernel(kernel: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a row-wise ``kernel`` to run in chunks, decoupling working memory from batch size."""

    def wrapper(*columns):
        batch = pa.record_batch(
            list(columns), names=list(map(str, range(len(columns))))
        )
        return pa.concat_arrays(
            [kernel(*chunk.columns) for chunk in split_batch(batch)]
        )

    return wrapper
