"""Centroids and areas for a batch of polygons.

Computing the same sums with nested SQL aggregates over the positions is more than ten times slower,
because Spark interprets lambdas instead of compiling them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from greensward.functions.ellipsoid import (
    ECCENTRICITY_SQUARED,
    QUADRATURE,
    SQUARE_DEGREE_SQM,
)
from greensward.kernels.segments import (
    build_path_edges,
    flatten_positions,
    mark_run_starts,
    unnest,
)

MEASURES_TYPE = "lon double, lat double, area_sqm double, square_degrees double"


def polygon_measures(parts: pa.Array) -> pa.Array:
    """Compute the planar centroid, ellipsoidal area and square-degree area of valid geometries."""
    polygons, row_of_polygon = unnest(parts)
    paths, polygon = unnest(polygons)
    edges, ring = build_path_edges(*flatten_positions(paths))
    row = row_of_polygon[polygon[ring]]
    # Use each geometry's first position as the origin to avoid precision loss on small geometries.
    origin = np.zeros((2, len(parts)))
    origin[:, row[mark_run_starts(row)]] = edges[:2, mark_run_starts(row)]
    x0, y0, x1, y1 = edges - np.tile(origin[:, row], (2, 1))
    cross = x0 * y1 - x1 * y0
    sign = (
        np.sign(np.bincount(ring, cross, len(paths)))
        * np.where(mark_run_starts(polygon), 1, -1)
    )[ring]

    def sum_by_row(terms: np.ndarray) -> np.ndarray:
        return np.bincount(row, sign * terms, len(parts)).astype(float)

    planar_area = sum_by_row(cross) / 2
    moments = (
        np.stack([sum_by_row((x0 + x1) * cross), sum_by_row((y0 + y1) * cross)]) / 6
    )
    centroid = origin + np.divide(
        moments, planar_area, out=np.zeros_like(moments), where=planar_area != 0
    )
    fields = [*centroid, sum_by_row(band_area(edges[1], y1 - y0, x0, x1)), planar_area]
    return pa.StructArray.from_arrays(
        fields, ["lon", "lat", "area_sqm", "square_degrees"]
    )


def band_area(
    start_lat: np.ndarray, delta_lat: np.ndarray, width0: np.ndarray, width1: np.ndarray
) -> np.ndarray:
    """Return the signed area in square metres of latitude bands whose width varies linearly."""
    total = 0
    for position, weight in QUADRATURE:
        cos = np.cos(np.radians(start_lat + position * delta_lat))
        density = cos / (1 - ECCENTRICITY_SQUARED * (1 - cos * cos)) ** 2
        total += weight * density * (width0 + position * (width1 - width0))
    return SQUARE_DEGREE_SQM * delta_lat * total
