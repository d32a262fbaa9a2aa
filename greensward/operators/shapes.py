"""Row-level geometry parsing, serialization, validation and measurement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.functions.geojson import format_geometry, parse_geometry
from greensward.functions.geometry import LON_LAT, PARTS_TYPE, is_polygon, make_geometry
from greensward.functions.sql import Sql, compute_once, extend
from greensward.kernels import wkb
from greensward.kernels.batches import chunked_kernel
from greensward.kernels.defects import polygon_defects
from greensward.kernels.measures import MEASURES_TYPE, polygon_measures

VALIDITY_COLUMNS = ("geometry_status", "invalid_reason")

_POLYGON_PARTS = (
    f"IF({is_polygon()} AND geometry.bbox IS NOT NULL, geometry.parts, NULL)"
)


def with_geometry(
    df: DataFrame, text: Sql = "geometry", srid: Sql | int = LON_LAT
) -> DataFrame:
    """Parse GeoJSON text into the ``geometry`` column; malformed text becomes null."""
    return compute_once(df, "geometry", parse_geometry(text, srid))


def with_geojson_text(layer: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its GeoJSON text."""
    return layer.withColumn("geometry", F.expr(format_geometry()))


def to_wkb(layer: DataFrame) -> DataFrame:
    """Encode ``geometry`` as well-known binary (WKB), which does not store the SRID."""
    encode_udf = F.arrow_udf(chunked_kernel(wkb.encode), "binary")
    encoded = encode_udf("geometry.kind", "geometry.parts", "geometry.part_kinds")
    return layer.withColumn("geometry", encoded)


def from_wkb(df: DataFrame, column: str, srid: Sql | int) -> DataFrame:
    """Replace a well-known binary (WKB) column with the decoded ``geometry`` column."""
    schema = f"kind string, parts {PARTS_TYPE}, part_kinds array<string>"
    decode_udf = F.arrow_udf(chunked_kernel(wkb.decode), schema)
    decoded = df.withColumn("_shape", decode_udf(column)).drop(column)
    geometry = make_geometry("_shape.kind", "_shape.parts", srid, "_shape.part_kinds")
    return extend(decoded, geometry=f"IF(_shape.kind IS NULL, NULL, {geometry})").drop(
        "_shape"
    )


def with_geometry_kind(layer: DataFrame) -> DataFrame:
    """Add ``geometry_kind``, the GeoJSON type."""
    return extend(layer, geometry_kind="geometry.kind")


def keep_polygons(layer: DataFrame) -> DataFrame:
    """Keep rows whose geometry is a Polygon or MultiPolygon, valid or not."""
    return layer.where(is_polygon())


def with_validity(layer: DataFrame) -> DataFrame:
    """Add ``geometry_status`` and, for invalid geometries, ``invalid_reason``.

    The status is ``missing``, ``not_polygon``, ``empty``, ``valid`` or ``invalid``, following the
    Simple Features standard. An already validated layer keeps its results, so a geometry can be
    validated in its source coordinate system and retain that status after reprojection.
    """
    return (
        layer
        if "geometry_status" in layer.columns
        else _with_geometry_properties(layer)
    )


def keep_valid(layer: DataFrame) -> DataFrame:
    """Keep rows whose geometry is a valid, non-empty polygon."""
    return with_validity(layer).where("geometry_status = 'valid'")


def with_measures(layer: DataFrame, *measures: str) -> DataFrame:
    """Add any of ``lon``, ``lat``, ``area_sqm`` and ``square_degrees``.

    Values are null unless the geometry is a valid polygon.
    """
    measures_struct = F.arrow_udf(chunked_kernel(polygon_measures), MEASURES_TYPE)(
        F.expr(_POLYGON_PARTS)
    )
    validated = _with_geometry_properties(
        layer.drop(*measures), measures_struct.alias("_measures")
    )
    measure_exprs = {
        name: f"IF(geometry_status = 'valid', _measures.{name}, NULL)"
        for name in measures
    }
    return extend(validated, **measure_exprs).drop("_measures")


def with_centroid(layer: DataFrame) -> DataFrame:
    """Add the centroid as ``lon`` and ``lat``, treating degrees as planar coordinates."""
    return with_measures(layer, "lon", "lat")


def with_area_sqm(layer: DataFrame) -> DataFrame:
    """Add ``area_sqm``: the area on the ellipsoid, treating edges as straight in lon/lat space."""
    return with_measures(layer, "area_sqm")


def _with_geometry_properties(layer: DataFrame, *properties: Column) -> DataFrame:
    """Add ``properties`` and, if missing, the validity columns in one Python UDF round trip."""
    if "geometry_status" in layer.columns:
        return layer.select("*", F.inline(F.array(F.struct(*properties))))
    validate_udf = F.arrow_udf(chunked_kernel(polygon_defects), "string")
    invalid_reason = validate_udf(F.expr(_POLYGON_PARTS)).alias("invalid_reason")
    return extend(
        layer.select("*", F.inline(F.array(F.struct(invalid_reason, *properties)))),
        geometry_status=f"""CASE
            WHEN geometry IS NULL THEN 'missing'
            WHEN NOT {is_polygon()} THEN 'not_polygon'
            WHEN geometry.bbox IS NULL THEN 'empty'
            WHEN invalid_reason IS NULL THEN 'valid'
            ELSE 'invalid' END""",
    )
