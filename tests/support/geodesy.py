"""Reference geodesy functions using standard algorithms that differ from the library's."""

from __future__ import annotations

import numpy as np

SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
SEMI_MINOR_AXIS = SEMI_MAJOR_AXIS * (1 - FLATTENING)
ECCENTRICITY = np.sqrt(FLATTENING * (2 - FLATTENING))


def vincenty_distance(lon1, lat1, lon2, lat2):
    """Return the geodesic distance in metres between points or point arrays (Vincenty, 1975)."""
    u1, u2 = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat))) for lat in (lat1, lat2)
    )
    s1 = np.sin(u1)
    c1 = np.cos(u1)
    s2 = np.sin(u2)
    c2 = np.cos(u2)
    lam = delta_lon = np.radians(np.subtract(lon2, lon1))
    for _ in range(8):
        sin_sigma = np.hypot(c2 * np.sin(lam), c1 * s2 - s1 * c2 * np.cos(lam)) + 1e-300
        cos_sigma = s1 * s2 + c1 * c2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * np.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2 + 1e-300
        cos_2sigma_m = cos_sigma - 2 * s1 * s2 / cos_sq_alpha
        c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
        lam_series = sigma + c * sin_sigma * (
            cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1)
        )
        lam = delta_lon + (1 - c) * FLATTENING * sin_alpha * lam_series
    u_sq = cos_sq_alpha * (SEMI_MAJOR_AXIS**2 - SEMI_MINOR_AXIS**2) / SEMI_MINOR_AXIS**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    sigma_series = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        SEMI_MINOR_AXIS
        * a
        * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * sigma_series))
    )


def extract_edges(polygons: list) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of all edges, closing any unclosed rings."""
    rings = [
        np.array([p[:2] for p in ring], float)
        for rings in polygons
        for ring in rings
        if ring
    ]
    return np.vstack(rings), np.vstack([np.roll(ring, -1, axis=0) for ring in rings])


def contains_points(polygons: list, x, y):
    """Run an even-odd point-in-polygon test on a point or an array of points."""
    (x0, y0), (x1, y1) = (endpoints.T for endpoints in extract_edges(polygons))
    x = np.asarray(x)[..., None]
    y = np.asarray(y)[..., None]
    crossing_x = x0 + (y - y0) * (x1 - x0) / np.where(y0 == y1, 1, y1 - y0)
    return (((y0 > y) != (y1 > y)) & (crossing_x < x)).sum(axis=-1) % 2 == 1


def distance_m(lon: float, lat: float, polygons: list) -> float:
    """Return the point-to-polygon distance in metres using coarse-to-fine edge sampling."""
    if contains_points(polygons, lon, lat):
        return 0.0
    start, end = extract_edges(polygons)
    best_fraction = np.full((len(start), 1), 0.5)
    for half_width in 0.5 / 8.0 ** np.arange(7):
        fractions = (best_fraction + half_width * np.linspace(-1, 1, 17)).clip(0, 1)
        x, y = (
            start[:, [axis]] + fractions * (end - start)[:, [axis]] for axis in (0, 1)
        )
        distances = vincenty_distance(lon, lat, x, y)
        best_fraction = np.take_along_axis(
            fractions, distances.argmin(axis=1)[:, None], axis=1
        )
        step_m = np.abs(end - start).sum(axis=1) * 112_000 * half_width / 8
        is_candidate = distances.min(axis=1) - step_m <= distances.min()
        start, end, best_fraction = (
            start[is_candidate],
            end[is_candidate],
            best_fraction[is_candidate],
        )
    return float(distances.min())


def area_sqm(polygons: list) -> float:
    """Compute area by integrating the authalic latitude function along each edge (Snyder, 1987)."""

    def authalic_q(lat: np.ndarray) -> np.ndarray:
        sin_lat = np.sin(np.radians(lat))
        return (1 - ECCENTRICITY**2) * (
            sin_lat / (1 - (ECCENTRICITY * sin_lat) ** 2)
            + np.arctanh(ECCENTRICITY * sin_lat) / ECCENTRICITY
        )

    nodes, weights = np.polynomial.legendre.leggauss(8)
    total = 0.0
    for rings in polygons:
        for ring_index, ring in enumerate(rings):
            start, end = extract_edges([[ring]])
            lats = start[:, [1]] + (nodes + 1) / 2 * (end - start)[:, [1]]
            mean_delta_q = (authalic_q(lats) - authalic_q(start[0, 1])) @ weights / 2
            area = abs(
                SEMI_MAJOR_AXIS**2
                / 2
                * np.radians(end[:, 0] - start[:, 0])
                @ mean_delta_q
            )
            total += -area if ring_index else area
    return float(total)


def to_mercator(lon: float, lat: float) -> tuple[float, float]:
    return SEMI_MAJOR_AXIS * float(np.radians(lon)), SEMI_MAJOR_AXIS * float(
        np.arcsinh(np.tan(np.radians(lat)))
    )


def from_mercator(x: float, y: float) -> tuple[float, float]:
    return float(np.degrees(x / SEMI_MAJOR_AXIS)), float(
        np.degrees(2 * np.arctan(np.exp(y / SEMI_MAJOR_AXIS)) - np.pi / 2)
    )


def planar_edge_distances_m(points: np.ndarray, polygons: list) -> np.ndarray:
    """Return the distance in metres from each point to the nearest edge.

    Uses a local planar projection with true scale at the points' mean latitude.
    """
    lon, lat = points.mean(axis=0)
    scale = 1000 * vincenty_distance(lon, lat, [lon + 0.001, lon], [lat, lat + 0.001])
    projected_points, start, end = (
        (coords * scale) @ [1, 1j] for coords in (points, *extract_edges(polygons))
    )
    offset = projected_points[:, None] - start[start != end]
    edge = (end - start)[start != end]
    return np.abs(offset - (offset / edge).real.clip(0, 1) * edge).min(axis=1)


def estimate_coverage_fraction(
    zone: list, parks: list, radius_m: float, num_samples: int = 4000
) -> float:
    """Estimate the fraction of a zone in or within ``radius_m`` of a park by quasi-random sampling."""
    vertices = extract_edges(zone)[0]
    unit_samples = np.arange(num_samples)[:, None] * [0.7548776662, 0.5698402910] % 1
    points = vertices.min(axis=0) + unit_samples * np.ptp(vertices, axis=0)
    uncovered = points = points[contains_points(zone, *points.T)]
    for park in parks:
        if len(uncovered):
            uncovered = uncovered[
                ~contains_points(park, *uncovered.T)
                & (planar_edge_distances_m(uncovered, park) > radius_m)
            ]
    return 1 - len(uncovered) / len(points)
