"""Reprojection between lon/lat degrees (EPSG:4326) and Web Mercator metres (EPSG:3857)."""

from __future__ import annotations

from greensward.functions.geometry import LON_LAT, NAD83, WEB_MERCATOR, make_geometry
from greensward.functions.sql import Sql, let, number

MERCATOR_RADIUS_M = 6378137
_R = number(MERCATOR_RADIUS_M)


def resolve_srid(srid: Sql, accept_nad83: bool) -> Sql:
    """Return ``srid``, treating NAD83 as EPSG:4326 if ``accept_nad83`` is set."""
    return f"IF({srid} = {NAD83}, {LON_LAT}, {srid})" if accept_nad83 else srid


def to_web_mercator(geometry: Sql = "geometry") -> Sql:
    """Reproject a geometry from lon/lat to EPSG:3857. The poles map to infinity."""
    y = f"IF(abs(y) < 90, {_R} * ln(tan(pi() / 4 + radians(y) / 2)), sign(y) * double('inf'))"
    return _map_positions(geometry, f"{_R} * radians(x)", y, WEB_MERCATOR)


def to_lon_lat(geometry: Sql = "geometry") -> Sql:
    """Reproject a geometry from EPSG:3857 to lon/lat."""
    y = f"degrees(2 * atan(exp(y / {_R})) - pi() / 2)"
    return _map_positions(geometry, f"degrees(x / {_R})", y, LON_LAT)


def _map_positions(geometry: Sql, new_x: Sql, new_y: Sql, srid: int) -> Sql:
    new_parts = f"""transform({geometry}.parts, part -> transform(part, path -> named_struct(
        'x', transform(path.x, x -> {new_x}), 'y', transform(path.y, y -> {new_y}))))"""
    new_geometry = make_geometry(
        f"{geometry}.kind", "moved", srid, f"{geometry}.part_kinds"
    )
    return let("moved", new_parts, new_geometry)
