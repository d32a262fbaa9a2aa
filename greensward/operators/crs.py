"""Reprojection of layers to a common coordinate reference system (CRS)."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from greensward.errors import DataError
from greensward.functions.geometry import LON_LAT, WEB_MERCATOR, make_geometry
from greensward.functions.projection import to_lon_lat, to_web_mercator
from greensward.functions.sql import Sql, compute_once, extend

OnMissing = Literal["set_aside", "error", "assume"]

_CONVERSIONS = {
    LON_LAT: (WEB_MERCATOR, to_lon_lat),
    WEB_MERCATOR: (LON_LAT, to_web_mercator),
}


def crs_outcome(on_missing: OnMissing = "set_aside") -> Sql:
    """Build an expression that classifies each row by how its CRS is handled.

    Outcomes are ``no_geometry``, ``missing_crs``, ``kept``, ``reprojected`` or ``unsupported_crs``.
    For geometries without a CRS, ``on_missing`` can instead fail the job or assume EPSG:4326.
    """
    missing_outcome = {
        "set_aside": "'missing_crs'",
        "error": "raise_error('A shape has no coordinate system')",
        "assume": "'kept'",
    }[on_missing]
    return f"""CASE
        WHEN geometry IS NULL THEN 'no_geometry'
        WHEN geometry.srid IS NULL THEN {missing_outcome}
        WHEN geometry.srid = {LON_LAT} THEN 'kept'
        WHEN geometry.srid = {WEB_MERCATOR} THEN 'reprojected'
        ELSE 'unsupported_crs' END"""


def with_crs_outcome(
    layer: DataFrame, on_missing: OnMissing = "set_aside"
) -> DataFrame:
    """Add ``crs_outcome`` and reproject geometries to EPSG:4326 where possible."""
    classified = extend(layer.drop("crs_outcome"), crs_outcome=crs_outcome(on_missing))
    assumed_lon_lat = make_geometry(
        "geometry.kind", "geometry.parts", LON_LAT, "geometry.part_kinds"
    )
    converted = f"""CASE
        WHEN crs_outcome = 'reprojected' THEN {to_lon_lat()}
        WHEN crs_outcome = 'kept' AND geometry.srid IS NULL THEN {assumed_lon_lat}
        ELSE geometry END"""
    return compute_once(classified, "geometry", converted)


def ensure_crs(layer: DataFrame, on_missing: OnMissing = "set_aside") -> DataFrame:
    """Convert geometries to EPSG:4326, dropping rows that cannot be converted."""
    converted = with_crs_outcome(layer, on_missing)
    return converted.where("crs_outcome IN ('kept', 'reprojected')").drop("crs_outcome")


def reproject(layer: DataFrame, srid: int) -> DataFrame:
    """Reproject to EPSG:4326 or EPSG:3857; a missing or unsupported CRS fails the job."""
    if srid not in _CONVERSIONS:
        raise DataError(f"Unsupported coordinate system: EPSG:{srid}")
    source_srid, convert = _CONVERSIONS[srid]
    converted = f"""CASE
        WHEN geometry IS NULL OR geometry.srid = {srid} THEN geometry
        WHEN geometry.srid = {source_srid} THEN {convert()}
        WHEN geometry.srid IS NULL THEN raise_error('A shape has no coordinate system')
        ELSE raise_error(concat('Unsupported coordinate system: EPSG:', geometry.srid)) END"""
    return compute_once(layer, "geometry", converted).select(*layer.columns)
