"""Geometry column schema, constructors and basic accessors.

A geometry is a struct of native Spark types, or null if missing:

``kind``
    The GeoJSON type name.
``parts``
    One entry per point, line or polygon. A part is a list of paths, each with ``x`` and ``y``
    arrays. A polygon's first path is its shell and the others are holes; winding order is not
    significant. Z coordinates are dropped.
``part_kinds``
    For a GeometryCollection, the type of each part: Point, LineString or Polygon. Otherwise null.
``bbox``
    The bounding box; null for an empty geometry or a GeometryCollection.
``srid``
    The EPSG code of the coordinate reference system; null if unknown.
"""

from __future__ import annotations

from greensward.functions.sql import Sql, let

LON_LAT = 4326
WEB_MERCATOR = 3857

# The geographic CRS of census boundary files. It matches EPSG:4326 to within about two metres.
NAD83 = 4269

BOUNDS = ("xmin", "ymin", "xmax", "ymax")
BOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"
PARTS_TYPE = "array<array<struct<x:array<double>,y:array<double>>>>"
GEOMETRY_TYPE = f"struct<kind:string,parts:{PARTS_TYPE},part_kinds:array<string>,bbox:{BOX_TYPE},srid:int>"


def box(xmin: Sql, ymin: Sql, xmax: Sql, ymax: Sql) -> Sql:
    """Build a bounding box struct from its four bounds."""
    return (
        f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
    )


def box_from_coordinates(xs: Sql, ys: Sql) -> Sql:
    """Compute a bounding box from arrays of x and y coordinates."""
    return box(
        f"array_min({xs})", f"array_min({ys})", f"array_max({xs})", f"array_max({ys})"
    )


def extent(bbox: Sql) -> Sql:
    """Aggregate a group's bounding boxes into one that covers them all."""
    return box(
        f"min({bbox}.xmin)",
        f"min({bbox}.ymin)",
        f"max({bbox}.xmax)",
        f"max({bbox}.ymax)",
    )


def latitudes_overlap(a: Sql, b: Sql) -> Sql:
    """Check whether the latitude ranges of two bounding boxes overlap or touch."""
    return f"({a}.ymin <= {b}.ymax AND {b}.ymin <= {a}.ymax)"


def boxes_intersect(a: Sql, b: Sql) -> Sql:
    """Check whether two bounding boxes overlap or touch."""
    return (
        f"({a}.xmin <= {b}.xmax AND {b}.xmin <= {a}.xmax AND {latitudes_overlap(a, b)})"
    )


def make_geometry(
    kind: Sql, parts: Sql, srid: Sql | int, part_kinds: Sql = "NULL"
) -> Sql:
    """Build a geometry struct. ``parts`` is evaluated twice, so it should be cheap."""
    bbox = let(
        "xs",
        "flatten(paths.x)",
        let("ys", "flatten(paths.y)", box_from_coordinates("xs", "ys")),
    )
    bbox_or_null = let("bounds", bbox, "IF(bounds.xmin IS NULL, NULL, bounds)")
    is_collection = f"{kind} = 'GeometryCollection'"
    fields = f"""named_struct(
        'kind', {kind},
        'parts', {parts},
        'part_kinds', IF({is_collection}, {part_kinds}, NULL),
        'bbox', IF({is_collection}, NULL, {let("paths", f"flatten({parts})", bbox_or_null)}),
        'srid', {srid})"""
    return f"CAST({fields} AS {GEOMETRY_TYPE})"


def make_polygon(parts: Sql) -> Sql:
    """Build a lon/lat Polygon from one part or a MultiPolygon from several; null if empty."""
    kind = f"IF(size({parts}) = 1, 'Polygon', 'MultiPolygon')"
    return f"IF(size({parts}) > 0, {make_geometry(kind, parts, LON_LAT)}, NULL)"


def make_line(xs: Sql, ys: Sql) -> Sql:
    """Build a LineString from arrays of longitudes and latitudes."""
    parts = f"array(array(named_struct('x', {xs}, 'y', {ys})))"
    return make_geometry("'LineString'", parts, LON_LAT)


def make_point(lon: Sql, lat: Sql) -> Sql:
    """Build a Point from a longitude and latitude."""
    parts = f"array(array(named_struct('x', array({lon}), 'y', array({lat}))))"
    return make_geometry("'Point'", parts, LON_LAT)


def is_polygon(geometry: Sql = "geometry") -> Sql:
    """Check whether a geometry is a Polygon or MultiPolygon, regardless of validity."""
    return f"{geometry}.kind IN ('Polygon', 'MultiPolygon')"


def position_count(geometry: Sql = "geometry") -> Sql:
    """Count all vertices, including closing and duplicate ones; null for a null geometry."""
    return f"aggregate(flatten({geometry}.parts), 0L, (total, path) -> total + size(path.x))"


def polygon_count(geometry: Sql = "geometry") -> Sql:
    """Count the parts of a polygonal geometry."""
    return f"array_size({geometry}.parts)"


def hole_count(geometry: Sql = "geometry") -> Sql:
    """Count the interior rings of a polygonal geometry."""
    return f"(array_size(flatten({geometry}.parts)) - array_size({geometry}.parts))"


def shape_columns(geometry: Sql = "geometry") -> list[Sql]:
    """Return the ``geometry_kind`` and ``position_count`` columns used in reports."""
    return [
        f"{geometry}.kind AS geometry_kind",
        f"{position_count(geometry)} AS position_count",
    ]


def bounds_columns(geometry: Sql = "geometry") -> list[Sql]:
    """Return ``xmin``, ``ymin``, ``xmax`` and ``ymax`` columns; null unless the y extent is finite."""
    is_bounded = f"{geometry}.bbox.ymax - {geometry}.bbox.ymin < double('inf')"
    return [
        f"IF({is_bounded}, {geometry}.bbox.{bound}, NULL) AS {bound}"
        for bound in BOUNDS
    ]
