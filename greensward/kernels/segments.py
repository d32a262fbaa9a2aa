"""Vectorized segment intersection for all geometries in a batch.

Edges are an array of shape ``(4, n)`` holding ``x0, y0, x1, y1``. A parallel ``group`` array maps
each edge to its geometry; edges in different groups are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Candidate pairs are processed in chunks of this size to bound task memory.
PAIRS_PER_CHUNK = 200_000

# Bound on the relative rounding error from converting a decimal coordinate to a double.
_ROUNDING_TOLERANCE = 3e-16

# Snap crossings to a grid of about a micrometre so that coincident ones map to the same point.
_CROSSING_DECIMALS = 11


class EdgeIntersections(NamedTuple):
    """Pairs of intersecting edges.

    ``sides`` has four rows of orientations: the second edge's start and end relative to the first
    edge, then the first edge's start and end relative to the second.
    """

    first: np.ndarray
    second: np.ndarray
    sides: np.ndarray

    def where(self, mask: np.ndarray) -> EdgeIntersections:
        return EdgeIntersections(
            self.first[mask], self.second[mask], self.sides[:, mask]
        )

    def cross(self) -> np.ndarray:
        """Return a mask of proper crossings, which involve none of the four endpoints."""
        return self.sides.all(axis=0)


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its elements and their parent list indices."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def nest(
    elements: pa.Array | np.ndarray, parent_idx: np.ndarray, num_lists: int
) -> pa.Array:
    """Invert ``unnest``: group elements into ``num_lists`` lists. ``parent_idx`` must be sorted."""
    offsets = np.searchsorted(parent_idx, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, elements)


def flatten_positions(paths: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten paths or chains into the ``x``, ``y`` and path index of each position."""
    x, path_idx = unnest(paths.field("x"))
    return x.to_numpy(), paths.field("y").flatten().to_numpy(), path_idx


def build_path_edges(
    x: np.ndarray, y: np.ndarray, path_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges between consecutive distinct positions, and each edge's path index."""
    is_edge = (path_idx[:-1] == path_idx[1:]) & ((x[:-1] != x[1:]) | (y[:-1] != y[1:]))
    start = np.flatnonzero(is_edge)
    return np.stack([x[start], y[start], x[start + 1], y[start + 1]]), path_idx[start]


def flatten_edges(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return edges and list indices from lists of structs that begin with the four coordinates."""
    structs, row = unnest(lists)
    return np.array([coord.to_numpy() for coord in structs.flatten()[:4]]), row


def mark_run_starts(labels: np.ndarray) -> np.ndarray:
    """Mark the first element of every run of equal, non-negative labels."""
    return np.diff(labels, prepend=-1) != 0


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[starts, stops)`` into ``(range indices, values)``."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stops - np.cumsum(sizes))[range_idx]


def expand_ranges_chunked(
    starts: np.ndarray, stops: np.ndarray, chunk_size: int | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run ``expand_ranges`` in chunks of about ``chunk_size`` (default ``PAIRS_PER_CHUNK``) values."""
    for low, high in _chunk_bounds(stops - starts, chunk_size):
        range_idx, values = expand_ranges(starts[low:high], stops[low:high])
        yield range_idx + low, values


def cross_product(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the 2D cross product, which is positive where a point lies left of its edge."""
    x0, y0, x1, y1 = edges
    return (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)


def edge_bounds(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-left and upper-right corners of each edge's bounding box."""
    return np.minimum(edges[:2], edges[2:]), np.maximum(edges[:2], edges[2:])


def find_intersections(edges: np.ndarray, group: np.ndarray) -> EdgeIntersections:
    """Find all pairs of intersecting edges within each group using a sweep line."""
    low, high = edge_bounds(edges)
    # A diagonal sweep avoids excess candidate pairs along long north-south and east-west borders.
    # Complex keys sort by group first and by sweep position second.
    start_key, end_key = (group + 1j * (x + 0.618 * y) for x, y in (low, high))
    order = np.argsort(start_key, kind="stable")
    stops = np.searchsorted(start_key[order], end_key[order], side="right")
    results = [EdgeIntersections(order[:0], order[:0], np.zeros((4, 0), np.int8))]
    for rank_i, rank_j in expand_ranges_chunked(np.arange(1, len(order) + 1), stops):
        i, j = order[rank_i], order[rank_j]
        for axis_min, axis_max in zip(low, high):
            overlaps = (axis_min[i] <= axis_max[j]) & (axis_min[j] <= axis_max[i])
            i, j = i[overlaps], j[overlaps]
        a, b = edges[:, i], edges[:, j]
        sides = np.stack(
            [
                _side_of_edge(a, *b[:2]),
                _side_of_edge(a, *b[2:]),
                _side_of_edge(b, *a[:2]),
                _side_of_edge(b, *a[2:]),
            ]
        )
        intersects = (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
        results.append(EdgeIntersections(i, j, sides).where(intersects))
    return EdgeIntersections(
        *(np.concatenate(column, axis=-1) for column in zip(*results))
    )


def compute_intersection_points(
    edges: np.ndarray, intersections: EdgeIntersections
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair indices and points where edges cross or one ends on the other."""
    a = edges[:, intersections.first]
    b = edges[:, intersections.second]
    (a_low, a_high), (b_low, b_high) = edge_bounds(a), edge_bounds(b)
    low = np.maximum(a_low, b_low)
    high = np.minimum(a_high, b_high)
    pairs, points = [], []
    for side, endpoint in zip(intersections.sides, (b[:2], b[2:], a[:2], a[2:])):
        pairs.append(
            np.flatnonzero(
                (side == 0) & ((low <= endpoint) & (endpoint <= high)).all(axis=0)
            )
        )
        points.append(endpoint[:, pairs[-1]])
    crossing = np.flatnonzero(intersections.cross())
    a, b = a[:, crossing], b[:, crossing]
    cross_start = cross_product(b, *a[:2])
    cross_end = cross_product(b, *a[2:])
    point = np.round(
        a[:2] + (a[2:] - a[:2]) * (cross_start / (cross_start - cross_end)),
        _CROSSING_DECIMALS,
    )
    point = np.clip(point, low[:, crossing], high[:, crossing])
    return np.concatenate([*pairs, crossing]), np.concatenate([*points, point], axis=1)


def split_edges(
    edges: np.ndarray, intersections: EdgeIntersections
) -> tuple[np.ndarray, np.ndarray]:
    """Split edges at intersections, returning ordered fragments and their source edge indices."""
    pair_idx, points = compute_intersection_points(edges, intersections)
    all_idx = np.arange(edges.shape[1])
    edge_idx = np.concatenate(
        [
            all_idx,
            intersections.first[pair_idx],
            intersections.second[pair_idx],
            all_idx,
        ]
    )
    vertices = np.concatenate([edges[:2], points, points, edges[2:]], axis=1)
    order = np.lexsort((np.abs(vertices - edges[:2, edge_idx]).sum(axis=0), edge_idx))
    return build_path_edges(*vertices[:, order], edge_idx[order])


def find_spanning_edges(
    edges: np.ndarray, group: np.ndarray, y: np.ndarray, y_group: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each ``y`` value with the edges in its group that span it, excluding upper endpoints.

    Yields ``(y indices, edge indices)`` in chunks. All pairs for one ``y`` are in the same chunk.
    """
    y_keys = y_group + 1j * y
    order = np.argsort(y_keys, kind="stable")
    starts, stops = (
        np.searchsorted(y_keys[order], group + 1j * corner[1])
        for corner in edge_bounds(edges)
    )
    size = len(order) + 1
    pair_counts = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    )
    for low, high in _chunk_bounds(pair_counts[:-1]):
        active = np.flatnonzero((starts < high) & (stops > low))
        active_idx, rank = expand_ranges(
            np.maximum(starts[active], low), np.minimum(stops[active], high)
        )
        yield order[rank], active[active_idx]


def find_enclosing_rings(
    edges: np.ndarray,
    group: np.ndarray,
    ring: np.ndarray,
    points: np.ndarray,
    point_group: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(point indices, ring indices)`` for every point inside a ring of the same group."""
    num_rings = ring.max(initial=0) + 1
    results = [ring[:0]]
    for point_idx, edge_idx in find_spanning_edges(
        edges, group, points[1], point_group
    ):
        crosses = crosses_west_ray(edges[:, edge_idx], *points[:, point_idx])
        pair_keys, counts = np.unique(
            point_idx[crosses] * num_rings + ring[edge_idx[crosses]], return_counts=True
        )
        results.append(pair_keys[counts % 2 == 1])
    return np.divmod(np.concatenate(results), num_rings)


def crosses_west_ray(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Check whether each edge passes strictly west of its point, assuming that it spans ``y``."""
    return cross_product(edges, x, y) * np.sign(edges[3] - edges[1]) < 0


def _side_of_edge(edges: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    cross = cross_product(edges, x, y)
    length = np.abs(edges[2] - edges[0]) + np.abs(edges[3] - edges[1])
    tolerance = (
        _ROUNDING_TOLERANCE * length * (np.maximum(np.abs(x), np.abs(y)) + length)
    )
    return (cross > tolerance).astype(np.int8) - (cross < -tolerance)


def _chunk_bounds(
    sizes: np.ndarray, chunk_size: int | None = None
) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(
        mark_run_starts(np.cumsum(sizes) // (chunk_size or PAIRS_PER_CHUNK))
    )
    return zip(starts, [*starts[1:], len(sizes)])
