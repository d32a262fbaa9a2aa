"""Vectorized Douglas-Peucker simplification of all arcs in a batch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from greensward.functions.ellipsoid import MAX_DEGREE_LENGTH_M
from greensward.kernels.segments import expand_ranges, mark_run_starts, unnest


def find_shortcuts(
    arcs: pa.Array, forced_splits: pa.Array, tolerances: Sequence[float]
) -> pa.Array:
    """Return the spans ``(first, last)`` of each arc that a straight edge may replace.

    ``tolerances`` are in metres, in descending order. A span is a candidate if it is the longest
    within one of them, so spans nest and finer ones serve as fallbacks for a rejected one. Each arc
    is recursively split ``forced_splits`` times regardless of tolerance.
    """
    points, arc_idx = unnest(arcs)
    x, y = (points.field(axis).to_numpy() for axis in "xy")
    arc_starts = np.flatnonzero(mark_run_starts(arc_idx))
    arc_offsets = np.append(arc_starts, len(x))
    first, last = arc_starts, arc_offsets[1:] - 1
    splits_left = forced_splits.to_numpy().astype(int)
    parent_level = np.zeros(len(arc_starts), int)
    candidates = [np.zeros((2, 0), int)]
    while (splittable := last - first > 1).any():
        first = first[splittable]
        last = last[splittable]
        splits_left = splits_left[splittable]
        parent_level = parent_level[splittable]
        span_idx, point_idx = expand_ranges(first + 1, last)
        error = _max_deviation_m(x, y, point_idx, first[span_idx], last[span_idx])
        farthest = np.lexsort((-error, span_idx))[mark_run_starts(span_idx)]
        tolerance_level = (error[farthest, None] <= tolerances).sum(axis=1) * (
            splits_left <= 0
        )
        candidates.append(np.stack([first, last])[:, tolerance_level > parent_level])
        needs_split = tolerance_level < len(tolerances)
        split_idx = point_idx[farthest][needs_split]
        first = np.append(first[needs_split], split_idx)
        last = np.append(split_idx, last[needs_split])
        splits_left = np.tile(splits_left[needs_split] - 1, 2)
        parent_level = np.tile(tolerance_level[needs_split], 2)
    spans = np.hstack(candidates)
    spans = spans[:, np.argsort(spans[0], kind="stable")]
    endpoints = [
        pa.array(endpoint - arc_starts[arc_idx[spans[0]]], pa.int32())
        for endpoint in spans
    ]
    offsets = np.searchsorted(spans[0], arc_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(endpoints, ["first", "last"])
    )


def _max_deviation_m(
    x: np.ndarray,
    y: np.ndarray,
    point_idx: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> np.ndarray:
    """Return an upper bound, within about 1%, on each point-to-segment distance in metres."""
    cos_lat = np.cos(np.radians(y[point_idx]))
    edge, offset = (
        (x[idx] - x[first]) * cos_lat + 1j * (y[idx] - y[first])
        for idx in (last, point_idx)
    )
    fraction = np.divide(
        offset, edge, out=np.zeros_like(edge), where=edge != 0
    ).real.clip(0, 1)
    return np.abs(offset - fraction * edge) * MAX_DEGREE_LENGTH_M
