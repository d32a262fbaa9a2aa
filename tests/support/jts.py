"""Reference geometry operations backed by the JTS library bundled with Spark."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession


class JtsConverter:
    """Converts between GeoJSON dictionaries and JTS geometries."""

    def __init__(self, spark: SparkSession):
        package = spark._jvm.org.locationtech.jts
        self._reader = package.io.WKTReader()
        self._overlay = package.operation.overlayng.OverlayNGRobust

    def shape(self, geometry: dict):
        return self._reader.read(_to_wkt(geometry))

    def point(self, lon: float, lat: float):
        return self.shape({"type": "Point", "coordinates": [lon, lat]})

    def is_valid(self, geometry: dict) -> bool:
        polygons = polygons_of(geometry)
        rings = [ring for polygon in polygons for ring in polygon]
        rings_closed = all(
            len(ring) >= 4 and ring[0][:2] == ring[-1][:2] for ring in rings
        )
        return all(polygons) and rings_closed and self.shape(geometry).isValid()

    def contact(self, a, b) -> str:
        """Classify the contact between two intersecting polygons as overlap, edge or corner."""
        de9im = a.relate(b).toString()
        return "overlap" if de9im[0] == "2" else "edge" if de9im[4] == "1" else "corner"

    def intersection(self, a, b):
        return self._overlay.overlay(a, b, 1)

    def union(self, shapes: list):
        return self._overlay.union(shapes)

    def polygons(self, shape) -> list:
        """Return the coordinates of all polygons in a JTS geometry, ignoring points and lines."""
        polygons = []
        for multi_prefix, body in re.findall(
            r"(MULTI)?POLYGON (\([-+.,()\dE ]*\))", shape.toText()
        ):
            bracketed = re.sub(r"([-+.\dE]+) ([-+.\dE]+)", r"[\1,\2]", body)
            coordinates = json.loads(bracketed.replace("(", "[").replace(")", "]"))
            polygons += coordinates if multi_prefix else [coordinates]
        return polygons


def polygons_of(geometry: dict) -> list:
    return (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )


def extract_positions(geometry: dict | list | None) -> list:
    if not geometry:
        return []
    if isinstance(geometry, dict):
        return extract_positions(
            geometry.get("coordinates") or geometry.get("geometries")
        )
    if isinstance(geometry[0], int | float):
        return [tuple(geometry[:2])]
    return [position for item in geometry for position in extract_positions(item)]


def _to_wkt(geometry: dict) -> str:
    def format_coordinates(coords: list) -> str:
        if isinstance(coords[0], int | float):
            return f"{float(coords[0])!r} {float(coords[1])!r}"
        return f"({', '.join(map(format_coordinates, coords))})"

    geometry_type = geometry["type"]
    body = format_coordinates(geometry["coordinates"])
    return f"Point ({body})" if geometry_type == "Point" else geometry_type + body
