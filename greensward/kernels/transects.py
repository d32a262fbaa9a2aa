"""64-bit masks of the sample points of a polygon that lie within a distance of nearby chains."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from greensward.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    SEMI_MAJOR_AXIS_M,
    MIN_DEGREE_LENGTH_M,
)
from greensward.kernels.segments import (
    edge_bounds,
    expand_ranges,
    flatten_positions,
    expand_ranges_chunked,
    mark_run_starts,
    unnest,
)

SAMPLES_PER_TRANSECT = 64

# Entry i has the bits set for sample i and all later samples. The last entry has no bits set.
_SAMPLE_SUFFIX_MASKS = np.append(np.int64(-1) << np.arange(SAMPLES_PER_TRANSECT), 0)

# Arrays of this length fit in the CPU cache.
_PAIRS_PER_CHUNK = 15_000


class _Transects(NamedTuple):
    row: np.ndarray
    lat: np.ndarray
    west: np.ndarray
    width: np.ndarray
    east_m: np.ndarray
    north_m: np.ndarray
    radius_m: np.ndarray
    weight: np.ndarray


def compute_transect_coverage(
    strips: pa.RecordBatch, distance_m: float
) -> pa.RecordBatch:
    """Return each transect's strip ``row``, its ``transect_no`` within the strip, the ``weight``
    per cell, and bitmasks of the cells covered fully (``at_least``) or at all (``at_most``).

    A strip consists of the parallels ``first`` to ``last`` of the polygon in ``chains``. Chains in
    ``near`` that share a ``wide_shape`` must be contiguous.
    """
    transects = _build_transects(strips)
    chains, row = unnest(strips["near"])
    edges, chain_idx = _extract_edges(chains)
    row = row[chain_idx]
    shape_id = chains.field("wide_shape").to_numpy()[chain_idx]
    is_wide = shape_id >= 0
    at_least = _interior_bitmask(
        transects, edges[:, is_wide], row[is_wide], shape_id[is_wide]
    )
    at_most = at_least.copy()
    margin_m = np.zeros(len(strips))
    np.maximum.at(margin_m, transects.row, transects.radius_m)
    lat_margin, (low, high) = (
        distance_m + margin_m[row]
    ) / MIN_DEGREE_LENGTH_M, edge_bounds(edges)
    transect_ranges = _find_transect_ranges(
        transects, row, low[1] - lat_margin, high[1] + lat_margin
    )
    for edge_idx, transect_idx in expand_ranges_chunked(
        *transect_ranges, _PAIRS_PER_CHUNK
    ):
        has_uncovered = (at_least[transect_idx] & at_most[transect_idx]) != -1
        edge_idx = edge_idx[has_uncovered]
        transect_idx = transect_idx[has_uncovered]
        *local_edges, step_m = _to_local_metres(
            transects, transect_idx, edges[:, edge_idx]
        )
        radius_m = transects.radius_m[transect_idx]
        for bitmask, buffer_m in (
            (at_least, distance_m - radius_m),
            (at_most, distance_m + radius_m),
        ):
            np.bitwise_or.at(
                bitmask, transect_idx, _buffer_bitmask(*local_edges, step_m, buffer_m)
            )
    transect_no = np.arange(len(transects.row)) - np.searchsorted(
        transects.row, transects.row
    )
    return pa.record_batch(
        [transects.row, transect_no, transects.weight, at_least, at_most],
        names=["row", "transect_no", "weight", "at_least", "at_most"],
    )


def _extract_edges(chains: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all edges and their chain indices, keeping zero-length edges that represent points."""
    x, y, chain_idx = flatten_positions(chains)
    start = np.flatnonzero(chain_idx[:-1] == chain_idx[1:])
    return np.stack([x[start], y[start], x[start + 1], y[start + 1]]), chain_idx[start]


def _build_transects(strips: pa.RecordBatch) -> _Transects:
    """Clip parallels to the polygon, south to north, and split each span into ``fineness`` parts."""
    base, spacing, first, last, subdivisions = (
        strips[name].to_numpy()
        for name in ("base", "spacing", "first", "last", "fineness")
    )
    chains, row = unnest(strips["chains"])
    edges, chain_idx = _extract_edges(chains)
    row = row[chain_idx]
    low, high = (
        (corner[1] - base[row]) / spacing[row] for corner in edge_bounds(edges)
    )
    low = np.maximum(np.floor(low).astype(int), first[row])
    high = np.minimum(np.ceil(high).astype(int), last[row])
    edge_idx, parallel = expand_ranges(low, np.maximum(low, high + 1))
    lat = base[row[edge_idx]] + parallel * spacing[row[edge_idx]]
    crosses = (edges[1, edge_idx] > lat) != (edges[3, edge_idx] > lat)
    (x0, y0, x1, y1), row, lat = (
        edges[:, edge_idx[crosses]],
        row[edge_idx[crosses]],
        lat[crosses],
    )
    x = x0 + (lat - y0) * (x1 - x0) / (y1 - y0)
    entry_idx, exit_idx = np.lexsort((x, parallel[crosses], row)).reshape(-1, 2).T
    span_idx, part_idx = expand_ranges(
        0 * entry_idx, subdivisions[row[entry_idx]] * (x[exit_idx] > x[entry_idx])
    )
    entry_idx = entry_idx[span_idx]
    exit_idx = exit_idx[span_idx]
    row, lat = row[entry_idx], lat[entry_idx]
    width = (x[exit_idx] - x[entry_idx]) / subdivisions[row]

    curvature_term = 1 - ECCENTRICITY_SQUARED * np.sin(np.radians(lat)) ** 2
    degree_m = np.radians(SEMI_MAJOR_AXIS_M / np.sqrt(curvature_term))
    east_m = degree_m * np.cos(np.radians(lat))
    north_m = degree_m * (1 - ECCENTRICITY_SQUARED) / curvature_term
    is_new_parallel = mark_run_starts(row) | (np.diff(lat, prepend=np.nan) != 0)
    max_width = np.maximum.reduceat(width, np.flatnonzero(is_new_parallel))[
        np.cumsum(is_new_parallel) - 1
    ]
    radius_m = (
        np.hypot(max_width * east_m / SAMPLES_PER_TRANSECT, spacing[row] * north_m) / 2
    )
    # Weights are integer square millimetres so that their sums do not depend on row order.
    weight = np.ceil(
        width * east_m * spacing[row] * north_m * 1e6 / SAMPLES_PER_TRANSECT
    )
    west = x[entry_idx] + part_idx * width
    return _Transects(
        row, lat, west, width, east_m, north_m, radius_m, weight.astype(np.int64)
    )


def _find_transect_ranges(
    transects: _Transects, row: np.ndarray, south: np.ndarray, north: np.ndarray
) -> list[np.ndarray]:
    """Return the index range of each row's transects with latitude in ``[south, north)``."""
    sort_keys = transects.row + 1j * transects.lat
    return [np.searchsorted(sort_keys, row + 1j * lat) for lat in (south, north)]


def _to_local_metres(
    transects: _Transects, transect_idx: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return, in metres, the east and north offsets from transect start to edge start, those from
    edge start to edge end, and the sample spacing."""
    (x0, y0, x1, y1), east_m, north_m = (
        edges,
        transects.east_m[transect_idx],
        transects.north_m[transect_idx],
    )
    start = (x0 - transects.west[transect_idx]) * east_m, (
        y0 - transects.lat[transect_idx]
    ) * north_m
    step_m = transects.width[transect_idx] * east_m / SAMPLES_PER_TRANSECT
    return *start, (x1 - x0) * east_m, (y1 - y0) * north_m, step_m


def _interior_bitmask(
    transects: _Transects, edges: np.ndarray, row: np.ndarray, shape_id: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the samples inside any shape, using the even-odd rule."""
    group = np.cumsum(mark_run_starts(row) | mark_run_starts(shape_id))
    edge_idx, transect_idx = expand_ranges(
        *_find_transect_ranges(
            transects, row, *(corner[1] for corner in edge_bounds(edges))
        )
    )
    order = np.argsort(transect_idx, kind="stable")
    edge_idx = edge_idx[order]
    transect_idx = transect_idx[order]
    u, v, du, dv, step_m = _to_local_metres(transects, transect_idx, edges[:, edge_idx])
    run_starts = np.flatnonzero(
        mark_run_starts(transect_idx) | mark_run_starts(group[edge_idx])
    )
    parity = np.bitwise_xor.reduceat(_east_bitmask(u - v * du / dv, step_m), run_starts)
    bitmask = np.zeros(len(transects.row), np.int64)
    np.bitwise_or.at(bitmask, transect_idx[run_starts], parity)
    return bitmask


def _buffer_bitmask(
    u: np.ndarray,
    v: np.ndarray,
    du: np.ndarray,
    dv: np.ndarray,
    step_m: np.ndarray,
    buffer_m: np.ndarray,
) -> np.ndarray:
    """Return a bitmask of the samples within ``buffer_m`` of an edge.

    The buffer extends farthest from the point whose normal of that length ends on the parallel.
    """
    bound_masks, is_horizontal = [], dv == 0
    with np.errstate(divide="ignore", invalid="ignore"):
        normal_offset = buffer_m * np.sign(dv) * du / np.sqrt(du * du + dv * dv)
        for direction in (-1, 1):
            fraction = np.where(
                is_horizontal,
                direction * np.sign(du),
                (direction * normal_offset - v) / dv,
            ).clip(0, 1)
            half_chord = np.sqrt(
                np.maximum(0, buffer_m * buffer_m - (v + fraction * dv) ** 2)
            )
            bound_masks.append(
                _east_bitmask(u + fraction * du + direction * half_chord, step_m)
            )
    out_of_range = (
        (np.maximum(v, v + dv) < -buffer_m)
        | (np.minimum(v, v + dv) > buffer_m)
        | (buffer_m <= 0)
    )
    return np.where(out_of_range, 0, bound_masks[0] & ~bound_masks[1])


def _east_bitmask(offset_m: np.ndarray, step_m: np.ndarray) -> np.ndarray:
    return _SAMPLE_SUFFIX_MASKS[
        np.ceil((offset_m / step_m - 0.5).clip(0, SAMPLES_PER_TRANSECT)).astype(int)
    ]
