"""Simple Features validity checks for a batch of polygons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from greensward.kernels.segments import (
    EdgeIntersections,
    edge_bounds,
    find_enclosing_rings,
    find_intersections,
    compute_intersection_points,
    build_path_edges,
    flatten_positions,
    split_edges,
    mark_run_starts,
    unnest,
)


def polygon_defects(parts: pa.Array) -> pa.Array:
    """Return the first validity error for each geometry in ``parts``, or null if it is valid."""
    polygons, row_of_polygon = unnest(parts)
    paths, polygon_of_ring = unnest(polygons)
    x, y, ring_of_position = flatten_positions(paths)
    edges, ring = build_path_edges(x, y, ring_of_position)
    row_of_ring = row_of_polygon[polygon_of_ring]
    defects = np.full(len(parts), None)
    is_valid = np.ones(len(parts), bool)

    def mark_invalid(reason: str, rows: np.ndarray) -> None:
        defects[rows[is_valid[rows]]] = reason
        is_valid[rows] = False

    first = np.flatnonzero(mark_run_starts(ring_of_position))
    last = np.searchsorted(ring_of_position, ring_of_position[first], side="right") - 1
    unclosed = first[(x[first] != x[last]) | (y[first] != y[last])]
    mark_invalid("ring is not closed", row_of_ring[ring_of_position[unclosed]])
    ring_size = np.bincount(ring, minlength=len(paths))
    mark_invalid(
        "ring has fewer than three distinct positions", row_of_ring[ring_size < 3]
    )
    ring_count = np.bincount(polygon_of_ring, minlength=len(polygons))
    mark_invalid("polygon has no rings", row_of_polygon[ring_count == 0])

    intersections = find_intersections(edges, row_of_ring[ring])
    ring_a = ring[intersections.first]
    ring_b = ring[intersections.second]
    index_gap = np.abs(intersections.first - intersections.second)
    is_adjacent = (index_gap == 1) | (index_gap == ring_size[ring_a] - 1)
    overlaps = _detect_collinear_overlaps(edges, intersections)
    self_intersects = (ring_a == ring_b) & (overlaps | ~is_adjacent)
    mark_invalid("ring crosses or touches itself", row_of_ring[ring_a[self_intersects]])
    mark_invalid("rings cross", row_of_ring[ring_a[intersections.cross()]])
    mark_invalid("rings share an edge", row_of_ring[ring_a[overlaps]])

    touches = intersections.where((ring_a != ring_b) & is_valid[row_of_ring[ring_a]])
    needs_nesting_check = is_valid & (
        np.bincount(row_of_ring, minlength=len(parts)) > 1
    )
    for reason, rings in _find_misplaced_rings(
        edges, ring, touches, polygon_of_ring, row_of_ring, needs_nesting_check
    ):
        mark_invalid(reason, row_of_ring[rings])
    same_polygon = (
        polygon_of_ring[ring[touches.first]] == polygon_of_ring[ring[touches.second]]
    )
    mark_invalid(
        "interior is disconnected",
        row_of_ring[_find_ring_cycles(edges, ring, touches.where(same_polygon))],
    )
    return pa.array(defects, pa.string())


def _detect_collinear_overlaps(
    edges: np.ndarray, intersections: EdgeIntersections
) -> np.ndarray:
    is_collinear = ~intersections.sides[:2].any(axis=0) | ~intersections.sides[2:].any(
        axis=0
    )
    a_low, a_high = edge_bounds(edges[:, intersections.first[is_collinear]])
    b_low, b_high = edge_bounds(edges[:, intersections.second[is_collinear]])
    overlaps = np.zeros_like(is_collinear)
    overlaps[is_collinear] = (
        np.minimum(a_high, b_high) > np.maximum(a_low, b_low)
    ).any(axis=0)
    return overlaps


def _find_misplaced_rings(
    edges: np.ndarray,
    ring: np.ndarray,
    touches: EdgeIntersections,
    polygon: np.ndarray,
    row: np.ndarray,
    row_mask: np.ndarray,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(reason, ring indices)`` for incorrectly nested rings, assuming no edges cross.

    A ring can only enter or leave another where they touch, so point-in-ring tests are run on its
    first edge and next to every touch point.
    """
    touching_edges = np.union1d(touches.first, touches.second)
    reindexed = EdgeIntersections(
        *np.searchsorted(touching_edges, touches[:2]), touches.sides
    )
    fragments, source_edge = split_edges(edges[:, touching_edges], reindexed)
    first_edges = np.setdiff1d(
        np.flatnonzero(mark_run_starts(ring) & row_mask[row[ring]]), touching_edges
    )
    probes = np.concatenate([fragments, edges[:, first_edges]], axis=1)
    probe_ring = np.concatenate([ring[touching_edges[source_edge]], ring[first_edges]])
    edge_idx = np.flatnonzero(row_mask[row[ring]])
    probe_idx, outer = find_enclosing_rings(
        edges[:, edge_idx],
        row[ring[edge_idx]],
        ring[edge_idx],
        (probes[:2] + probes[2:]) / 2,
        row[probe_ring],
    )
    is_shell = mark_run_starts(polygon)
    inner = probe_ring[probe_idx]
    is_sibling = (polygon[inner] == polygon[outer]) & (inner != outer)
    in_own_shell = np.isin(
        np.arange(len(probe_ring)), probe_idx[is_sibling & is_shell[outer]]
    )
    yield "hole lies outside its shell", probe_ring[
        ~is_shell[probe_ring] & ~in_own_shell
    ]
    yield "holes overlap", inner[is_sibling & ~is_shell[outer]]
    # A ring inside another polygon's hole is valid: the shell (+1) and the hole (-1) cancel out.
    in_other_polygon = polygon[inner] != polygon[outer]
    depth = np.bincount(
        probe_idx[in_other_polygon],
        np.where(is_shell[outer[in_other_polygon]], 1, -1),
        len(probe_ring),
    )
    yield "polygons overlap", probe_ring[depth != 0]


def _find_ring_cycles(
    edges: np.ndarray, ring: np.ndarray, touches: EdgeIntersections
) -> np.ndarray:
    """Return the rings that close a cycle of touching rings, which disconnects the interior."""
    pair_idx, points = compute_intersection_points(edges, touches)
    ring_pairs = np.stack(
        [ring[touches.first[pair_idx]], ring[touches.second[pair_idx]]]
    )
    # Rings that share a point all touch the one with the lowest index; only those links count.
    min_ring: dict[tuple, int] = {}
    for low, high, x, y in zip(ring_pairs.min(axis=0), ring_pairs.max(axis=0), *points):
        min_ring[high, x, y] = min(low, min_ring.get((high, x, y), low))
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parent:
            parent[node] = node = parent.get(parent[node], parent[node])
        return node

    cycle_rings = []
    for (high, _, _), low in min_ring.items():
        if find_root(high) == find_root(low):
            cycle_rings.append(high)
        else:
            parent[find_root(high)] = find_root(low)
    return np.array(cycle_rings, int)
