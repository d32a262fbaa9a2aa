"""Vectorized operations on a task's Arrow arrays that avoid per-word Python overhead."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so tasks work in slices of this size.
SLICE_BYTES = 2 << 20

_BYTES_PER_ROW = 64


def slice_by_bytes(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of at most ``max_bytes``, not counting each one's first row."""
    slice_ids = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW) // max_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def slice_by_text_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    return slice_by_bytes(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for rows in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over consecutive slices of ``values``."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each byte with its predecessor as ``256 * previous + byte``."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


def split_texts(
    texts: pa.Array, is_boundary: Callable[[np.ndarray], np.ndarray]
) -> pa.ListArray:
    """Split each text between the two bytes of the ``byte_pairs`` that ``is_boundary`` marks."""
    data, offsets = utf8_bytes(texts)
    is_start = np.append(is_boundary(byte_pairs(data)), True)
    is_start[offsets] = True
    bounds = np.flatnonzero(is_start)
    parts = as_binary(data, np.diff(bounds)).view(pa.string())
    return as_lists(parts, np.diff(np.searchsorted(bounds, offsets)))


def flat_map_distinct(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``func`` over each list, evaluating each distinct value only once."""
    encoded = lists.flatten().dictionary_encode()
    expanded = func(encoded.dictionary).take(encoded.indices)
    bounds = sizes_to_offsets(list_lengths(expanded))[
        sizes_to_offsets(list_lengths(lists))
    ]
    return as_lists(expanded.flatten(), np.diff(bounds))


def frequencies(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the value counts of each list as ``(list indices, values, counts)``, in list order."""
    encoded = lists.flatten().dictionary_encode()
    keys = parent_indices(list_lengths(lists)) << 32 | encoded.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    return keys >> 32, encoded.dictionary.take(keys & 0xFFFFFFFF), counts
