"""PROJJSON definitions of the two supported EPSG coordinate systems, as required by GeoParquet."""

from __future__ import annotations

from greensward.functions.ellipsoid import FLATTENING, SEMI_MAJOR_AXIS_M
from greensward.functions.geometry import LON_LAT, WEB_MERCATOR


def _epsg(code: int) -> dict:
    return {"authority": "EPSG", "code": code}


def _axis(name: str, abbreviation: str, direction: str, unit: str) -> dict:
    return {
        "name": name,
        "abbreviation": abbreviation,
        "direction": direction,
        "unit": unit,
    }


def _zero_parameter(name: str, unit: str, code: int) -> dict:
    return {"name": name, "value": 0, "unit": unit, "id": _epsg(code)}


_WGS84 = {
    "type": "GeographicCRS",
    "name": "WGS 84",
    "datum": {
        "type": "GeodeticReferenceFrame",
        "name": "World Geodetic System 1984",
        "ellipsoid": {
            "name": "WGS 84",
            "semi_major_axis": SEMI_MAJOR_AXIS_M,
            "inverse_flattening": 1 / FLATTENING,
        },
    },
    "coordinate_system": {
        "subtype": "ellipsoidal",
        "axis": [
            _axis("Geodetic latitude", "Lat", "north", "degree"),
            _axis("Geodetic longitude", "Lon", "east", "degree"),
        ],
    },
    "id": _epsg(LON_LAT),
}

_PSEUDO_MERCATOR = {
    "type": "ProjectedCRS",
    "name": "WGS 84 / Pseudo-Mercator",
    "base_crs": _WGS84,
    "conversion": {
        "name": "Popular Visualisation Pseudo-Mercator",
        "method": {"name": "Popular Visualisation Pseudo Mercator", "id": _epsg(1024)},
        "parameters": [
            _zero_parameter("Latitude of natural origin", "degree", 8801),
            _zero_parameter("Longitude of natural origin", "degree", 8802),
            _zero_parameter("False easting", "metre", 8806),
            _zero_parameter("False northing", "metre", 8807),
        ],
    },
    "coordinate_system": {
        "subtype": "Cartesian",
        "axis": [
            _axis("Easting", "X", "east", "metre"),
            _axis("Northing", "Y", "north", "metre"),
        ],
    },
    "id": _epsg(WEB_MERCATOR),
}

PROJJSON = {LON_LAT: _WGS84, WEB_MERCATOR: _PSEUDO_MERCATOR}
