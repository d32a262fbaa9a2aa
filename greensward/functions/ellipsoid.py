"""Lengths and areas on the WGS84 ellipsoid. All angles are in degrees."""

from __future__ import annotations

import math

from greensward.functions.geometry import box
from greensward.functions.sql import Sql, number

# The defining constants of WGS84.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
MIN_RADIUS_M = SEMI_MAJOR_AXIS_M * (1 - ECCENTRICITY_SQUARED)
MAX_RADIUS_M = SEMI_MAJOR_AXIS_M / math.sqrt(1 - ECCENTRICITY_SQUARED)
MIN_DEGREE_LENGTH_M = math.radians(MIN_RADIUS_M)
MAX_DEGREE_LENGTH_M = math.radians(MAX_RADIUS_M)
SQUARE_DEGREE_SQM = math.radians(SEMI_MAJOR_AXIS_M) * MIN_DEGREE_LENGTH_M

_A = number(SEMI_MAJOR_AXIS_M)
_E2 = number(ECCENTRICITY_SQUARED)

# Three-point Gauss-Legendre quadrature on [0, 1], as (node, weight) pairs.
QUADRATURE = (
    (0.5 - math.sqrt(0.15), 5 / 18),
    (0.5, 8 / 18),
    (0.5 + math.sqrt(0.15), 5 / 18),
)


def normal_radius(sin_lat: Sql) -> Sql:
    """Return the prime vertical (east-west) radius of curvature from the sine of the latitude."""
    return f"({_A} / sqrt({_curvature_term(sin_lat)}))"


def meridian_radius(normal_m: Sql) -> Sql:
    """Return the meridional (north-south) radius of curvature from the local ``normal_radius``."""
    scale = (1 - ECCENTRICITY_SQUARED) / SEMI_MAJOR_AXIS_M**2
    return f"({number(scale)} * {normal_m} * {normal_m} * {normal_m})"


def metres_per_degree_east(lat: Sql) -> Sql:
    """Return the length in metres of one degree of longitude at ``lat``."""
    return f"radians({normal_radius(_sin_latitude(lat))} * cos(radians({lat})))"


def metres_per_degree_north(lat: Sql) -> Sql:
    """Return the length in metres of one degree of latitude at ``lat``."""
    return f"radians({meridian_radius(normal_radius(_sin_latitude(lat)))})"


def to_ecef(lon: Sql, lat: Sql) -> tuple[Sql, Sql, Sql]:
    """Convert lon/lat to Earth-centred, Earth-fixed (ECEF) coordinates in metres."""
    normal_m = normal_radius(_sin_latitude(lat))
    parallel_radius = f"{normal_m} * cos(radians({lat}))"
    return (
        f"{parallel_radius} * cos(radians({lon}))",
        f"{parallel_radius} * sin(radians({lon}))",
        f"{normal_m} * {number(1 - ECCENTRICITY_SQUARED)} * {_sin_latitude(lat)}",
    )


def band_area(start_lat: Sql, dlat: Sql, width0: Sql, width1: Sql) -> Sql:
    """Return the signed area in square metres of a latitude band with linearly varying width."""
    terms = []
    for node, weight in QUADRATURE:
        lat = f"({start_lat} + {number(node)} * {dlat})"
        weight0 = number(weight * (1 - node))
        weight1 = number(weight * node)
        area_scale = (
            f"cos(radians({lat})) / pow({_curvature_term(_sin_latitude(lat))}, 2)"
        )
        terms.append(f"({weight0} * {width0} + {weight1} * {width1}) * {area_scale}")
    return f"({number(SQUARE_DEGREE_SQM)} * {dlat} * ({' + '.join(terms)}))"


def buffer_box(bbox: Sql, distance_m: Sql) -> Sql:
    """Expand ``bbox`` to cover every point within ``distance_m`` of it.

    The result spans all longitudes if the buffer crosses a pole or the antimeridian.
    """
    dlat = f"({distance_m} / {number(MIN_DEGREE_LENGTH_M)})"
    max_abs_lat = f"least(90D, greatest(-{bbox}.ymin, {bbox}.ymax) + {dlat})"
    dlon = f"({dlat} / cos(radians({max_abs_lat})))"
    dlon = f"IF(greatest(-{bbox}.xmin, {bbox}.xmax) + {dlon} > 180, 360D, {dlon})"
    return box(
        f"{bbox}.xmin - {dlon}",
        f"{bbox}.ymin - {dlat}",
        f"{bbox}.xmax + {dlon}",
        f"{bbox}.ymax + {dlat}",
    )


def distance_lower_bound(lon: Sql, lat: Sql, bbox: Sql) -> Sql:
    """Return a lower bound on the distance from a point to any point in ``bbox``."""
    direct_dlon = f"greatest(0D, {bbox}.xmin - {lon}, {lon} - {bbox}.xmax)"
    wrapped_dlon = (
        f"greatest(0D, 360 - greatest({bbox}.xmax - {lon}, {lon} - {bbox}.xmin))"
    )
    dlat = f"greatest(0D, {bbox}.ymin - {lat}, {lat} - {bbox}.ymax)"
    max_abs_lat = f"least(90D, greatest(-{bbox}.ymin, {bbox}.ymax))"
    haversine = _haversine(
        f"least({direct_dlon}, {wrapped_dlon})", dlat, lat, max_abs_lat
    )
    return f"({number(2 * MIN_RADIUS_M)} * sqrt({haversine}))"


def distance_upper_bound(lon: Sql, lat: Sql, other_lon: Sql, other_lat: Sql) -> Sql:
    """Return an upper bound on the distance between two points, about 1% high at short range."""
    haversine = _haversine(
        f"{other_lon} - {lon}", f"{other_lat} - {lat}", lat, other_lat
    )
    # sin(x) <= x <= tan(x): the sine gives the lower bound and the tangent the upper bound.
    cotangent = f"sqrt(greatest(1e-30, 1 / greatest(1e-60, {haversine}) - 1))"
    return f"({number(2 * MAX_RADIUS_M)} / {cotangent})"


def _haversine(dlon: Sql, dlat: Sql, lat: Sql, other_lat: Sql) -> Sql:
    return f"""(pow(sin(radians({dlat}) / 2), 2)
        + abs(cos(radians({lat})) * cos(radians({other_lat}))) * pow(sin(radians({dlon}) / 2), 2))"""


def _sin_latitude(lat: Sql) -> Sql:
    return f"sin(radians({lat}))"


def _curvature_term(sin_lat: Sql) -> Sql:
    return f"(1 - {_E2} * pow({sin_lat}, 2))"
