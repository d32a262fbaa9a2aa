"""Builders for test geometries and layers, and assertions for results with no unique representation."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from greensward.operators.shapes import with_geojson_text, with_geometry
from greensward.runtime import materialize
from tests.support import geodesy
from tests.support.jts import JtsConverter, polygons_of, extract_positions
from tests.support.model import ReferenceLayer, transform_positions


def make_ring(*vertices: tuple[float, float]) -> list:
    return [list(vertex) for vertex in (*vertices, vertices[0])]


def make_bbox_ring(west: float, south: float, east: float, north: float) -> list:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_polygon(*rings: list) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def make_multipolygon(*polygons: list) -> dict:
    return {"type": "MultiPolygon", "coordinates": list(polygons)}


GEOMETRY_TYPE_SAMPLES = [
    {"type": "Point", "coordinates": [-89.12345678901234, 1e-7]},
    {"type": "MultiPoint", "coordinates": [[1, 2], [3, 4]]},
    {"type": "LineString", "coordinates": [[1, 2], [3, 4], [3, 4]]},
    {"type": "MultiLineString", "coordinates": [[[1, 2], [3, 4]], [[5, 6], [7, 8]]]},
    make_polygon(make_bbox_ring(0, 0, 6, 6), make_bbox_ring(1, 1, 2, 2)),
    make_polygon(make_bbox_ring(0, 0, 6, 6)[:-1]),
    make_multipolygon(
        [make_bbox_ring(0, 0, 6, 6), make_bbox_ring(1, 1, 2, 2)],
        [make_bbox_ring(7, 7, 8, 8)],
    ),
    make_multipolygon([make_bbox_ring(0, 0, 1, 1)]),
    {
        "type": "GeometryCollection",
        "geometries": [
            {"type": "Point", "coordinates": [1, 2]},
            make_polygon(make_bbox_ring(0, 0, 1, 1)),
        ],
    },
    {"type": "GeometryCollection", "geometries": []},
    *(
        {"type": k, "coordinates": []}
        for k in ("Point", "LineString", "Polygon", "MultiPolygon")
    ),
    None,
]


def on_earth(geometry: dict) -> dict:
    """Convert grid coordinates to lon/lat near 43 degrees north, at about 100 metres per unit.

    The scale factor is a power of two, so collinear grid points remain exactly collinear.
    """
    return transform_positions(geometry, lambda x, y: (-89.5 + x / 1024, 43 + y / 1024))


def make_layer(
    spark: SparkSession, geometries: Iterable, key_col: str = "id", srid="4326"
) -> DataFrame:
    """Build a layer with ``key_col`` numbered from 0. Geometries may be dicts, raw text or None."""
    geojson_strings = [json.dumps(g) if isinstance(g, dict) else g for g in geometries]
    df = spark.createDataFrame(
        list(enumerate(geojson_strings)), f"{key_col} long, geometry string"
    )
    return materialize(with_geometry(df, srid=srid))


def collect_geometries(df: DataFrame, key_col: str = "id") -> dict:
    rows = with_geojson_text(df).select(key_col, "geometry").collect()
    return {row[key_col]: json.loads(row.geometry or "null") for row in rows}


def make_random_geometry(rng: random.Random, size: int = 6) -> dict:
    """Generate a random (multi)polygon on a small grid, so shared vertices and edges are common."""

    def make_random_ring() -> list:
        if rng.random() < 0.4:
            (west, east), (south, north) = (
                sorted(rng.sample(range(size + 1), 2)) for _ in "xy"
            )
            return make_bbox_ring(west, south, east, north)[:: rng.choice([1, -1])]
        num_vertices = rng.choice([3, 3, 3, 4, 5, 7])
        return make_ring(
            *((rng.randint(0, size), rng.randint(0, size)) for _ in range(num_vertices))
        )

    def make_random_polygon() -> list:
        holes = [make_random_ring() for _ in range(rng.choice([0, 0, 1, 2]))]
        return [
            (
                make_bbox_ring(0, 0, size, size)
                if holes and rng.random() < 0.8
                else make_random_ring()
            ),
            *holes,
        ]

    polygons = [make_random_polygon() for _ in range(rng.choice([1, 1, 2]))]
    return (
        make_multipolygon(*polygons)
        if len(polygons) > 1
        else make_polygon(*polygons[0])
    )


def make_valid_random_geometries(
    jts: JtsConverter, seed: int, count: int, spread: int
) -> list[dict]:
    """Generate valid random geometries, each offset by up to ``spread`` grid units per axis."""
    rng, geometries = random.Random(seed), []
    while len(geometries) < count:
        geometry, dx, dy = (
            make_random_geometry(rng),
            rng.randint(0, spread),
            rng.randint(0, spread),
        )
        if jts.is_valid(geometry):
            geometries.append(
                on_earth(transform_positions(geometry, lambda x, y: (x + dx, y + dy)))
            )
    return geometries


def assert_covers_even_odd(
    jts: JtsConverter, repaired: dict | None, original: dict
) -> None:
    """Assert that ``repaired`` is valid and contains the same sample points as ``original``.

    A point is inside ``original`` if any of its polygons contains it under the even-odd rule.
    """
    vertices = np.array(extract_positions(original))
    x, y = (
        np.random.default_rng(0)
        .uniform(vertices.min(axis=0), vertices.max(axis=0), (400, 2))
        .T
    )
    inside = np.any(
        [geodesy.contains_points([rings], x, y) for rings in polygons_of(original)],
        axis=0,
    )
    if repaired is None:
        assert not inside.any(), original
    else:
        assert jts.is_valid(repaired), original
        assert (
            geodesy.contains_points(polygons_of(repaired), x, y) == inside
        ).all(), original


def assert_simplified(
    jts: JtsConverter, before: dict, after: dict, tolerance_m: float
) -> None:
    """Assert that simplification preserves validity and introduces no new overlaps.

    Each geometry must use a subset of its original vertices and stay within ``tolerance_m``.
    """
    assert after.keys() == before.keys()
    retained_positions = {
        position
        for geometry in after.values()
        for position in extract_positions(geometry)
    }
    for key, old in before.items():
        new = after[key]
        assert jts.is_valid(new), key
        assert [*map(len, polygons_of(new))] == [*map(len, polygons_of(old))]
        assert set(extract_positions(new)) == retained_positions & set(
            extract_positions(old)
        )
        assert (
            geodesy.planar_edge_distances_m(
                np.array(extract_positions(old)), polygons_of(new)
            ).max()
            <= tolerance_m
        )
    simplified_layer = ReferenceLayer(
        jts, ({"key": key, "geometry": geometry} for key, geometry in after.items())
    )
    for left in simplified_layer:
        for right in simplified_layer.meeting(left):
            if left["key"] < right["key"] and not left["shape"].touches(right["shape"]):
                originals = jts.shape(before[left["key"]]), jts.shape(
                    before[right["key"]]
                )
                assert originals[0].relate(originals[1], "2********")
