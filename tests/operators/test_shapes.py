import json
import random

import pytest

from greensward.functions.geometry import bounds_columns, shape_columns
from greensward.operators.crs import ensure_crs, reproject, with_crs_outcome
from greensward.operators.shapes import keep_polygons, with_measures, with_validity
from tests.support import geodesy
from tests.support.compare import column
from tests.support.jts import polygons_of, extract_positions
from tests.support.model import transform_positions
from tests.support.shapes import (
    GEOMETRY_TYPE_SAMPLES,
    collect_geometries,
    make_layer,
    make_multipolygon,
    on_earth,
    make_polygon,
    make_ring,
    make_random_geometry,
    make_bbox_ring,
    make_valid_random_geometries,
)

SQUARE = json.dumps(make_polygon(make_bbox_ring(0, 0, 1, 1)))

# Synthetic GeoJSON inputs, each malformed in one way.
UNREADABLE = [
    None,
    "",
    "null",
    SQUARE[:-1],
    SQUARE + " x",
    SQUARE + "}",
    f"[{SQUARE}]",
    SQUARE.replace('"', "'"),
    SQUARE.replace("Polygon", "polygon"),
    SQUARE.replace("Polygon", "MultiPolygon"),
    SQUARE.replace("Polygon", "LineString"),
    '{"type":"Polygon"}',
    '{"type":"Polygon","coordinates":null}',
    '{"type":"Polygon","coordinates":[null]}',
    '{"type":"Point","coordinates":[1]}',
    '{"type":"Point","coordinates":[1,null]}',
    '{"type":"Point","coordinates":["1","2"]}',
    '{"type":"Point","coordinates":[NaN,2]}',
    '{"type":"Point","coordinates":[1e999,2]}',
    '{"type":"GeometryCollection"}',
    '{"type":"GeometryCollection","geometries":[]} x',
]

SHELL = make_bbox_ring(0, 0, 6, 6)
POLYGON_WITH_HOLE = on_earth(make_polygon(SHELL, make_bbox_ring(1, 1, 2, 2)))
VALID = {
    "doubled position": make_polygon(make_ring((0, 0), (4, 0), (4, 0), (0, 4))),
    "hole touching the shell once": make_polygon(
        SHELL, make_ring((0, 3), (2, 2), (2, 4))
    ),
    "three rings in one point": make_polygon(
        SHELL, make_ring((0, 3), (2, 1), (2, 2)), make_ring((0, 3), (2, 4), (2, 5))
    ),
    "members meeting at a corner": make_multipolygon(
        [make_bbox_ring(0, 0, 1, 1)], [make_bbox_ring(1, 1, 2, 2)]
    ),
    "island in a hole": make_multipolygon(
        [SHELL, make_bbox_ring(1, 1, 5, 5)], [make_bbox_ring(2, 2, 3, 3)]
    ),
}
INVALID = [
    ("ring is not closed", make_polygon(SHELL[:-1])),
    (
        "ring has fewer than three distinct positions",
        make_polygon(make_ring((0, 0), (1, 1), (1, 1))),
    ),
    ("polygon has no rings", make_multipolygon([SHELL], [])),
    (
        "ring crosses or touches itself",
        make_polygon(make_ring((0, 0), (2, 2), (2, 0), (0, 2))),
    ),
    (
        "ring crosses or touches itself",
        make_polygon(make_ring((0, 0), (4, 0), (2, 0), (2, 2))),
    ),
    ("rings cross", make_polygon(SHELL, make_bbox_ring(5, 5, 7, 7))),
    (
        "rings share an edge",
        make_multipolygon([make_bbox_ring(0, 0, 1, 1)], [make_bbox_ring(1, 0, 2, 1)]),
    ),
    ("hole lies outside its shell", make_polygon(SHELL, make_bbox_ring(7, 7, 8, 8))),
    (
        "holes overlap",
        make_polygon(SHELL, make_bbox_ring(1, 1, 5, 5), make_bbox_ring(2, 2, 3, 3)),
    ),
    ("polygons overlap", make_multipolygon([SHELL], [make_bbox_ring(1, 1, 2, 2)])),
    (
        "interior is disconnected",
        make_polygon(SHELL, make_ring((0, 3), (3, 2), (6, 3))),
    ),
]


def test_all_geometry_types_round_trip(spark):
    assert (
        list(collect_geometries(make_layer(spark, GEOMETRY_TYPE_SAMPLES)).values())
        == GEOMETRY_TYPE_SAMPLES
    )


def test_parser_ignores_json_formatting_and_z_coordinates(spark):
    geojson = ' {\n "coordinates" : [ [1, 2, 30.5], [3e0, 4] ], "bbox": [], "type" : "LineString" } '
    expected = {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}
    assert collect_geometries(make_layer(spark, [geojson])) == {0: expected}


def test_malformed_geojson_parses_to_null(spark):
    parsed = collect_geometries(make_layer(spark, UNREADABLE))
    assert [
        geojson for geojson, geometry in zip(UNREADABLE, parsed.values()) if geometry
    ] == []


def test_position_count_matches_input(spark):
    counts = column(
        make_layer(spark, GEOMETRY_TYPE_SAMPLES).selectExpr(*shape_columns()),
        "position_count",
    )
    assert counts == [
        geometry and len(extract_positions(geometry))
        for geometry in GEOMETRY_TYPE_SAMPLES
    ]


def test_keep_polygons(spark):
    polygons = collect_geometries(
        keep_polygons(make_layer(spark, GEOMETRY_TYPE_SAMPLES))
    ).values()
    assert list(polygons) == [
        geometry
        for geometry in GEOMETRY_TYPE_SAMPLES
        if geometry and "Polygon" in geometry["type"]
    ]


def test_with_validity_assigns_geometry_status(spark):
    geometries = [
        None,
        GEOMETRY_TYPE_SAMPLES[0],
        make_polygon(),
        make_polygon([]),
        *VALID.values(),
    ]
    statuses = column(with_validity(make_layer(spark, geometries)), "geometry_status")
    assert statuses == ["missing", "not_polygon", "empty", "empty"] + ["valid"] * len(
        VALID
    )


def test_with_validity_reports_invalid_reason(spark):
    reasons, geometries = zip(*INVALID)
    assert column(
        with_validity(make_layer(spark, geometries)), "invalid_reason"
    ) == list(reasons)


def test_validity_matches_jts_on_degenerate_geometries(spark, jts):
    rng = random.Random(1)
    geometries = [make_random_geometry(rng) for _ in range(4000)]
    expected = [
        "valid" if jts.is_valid(geometry) else "invalid" for geometry in geometries
    ]
    # Collinear decimal coordinates are no longer exactly collinear once parsed as doubles.
    decimal_geometries = [
        transform_positions(g, lambda x, y: ((x - 99_700) / 1e3, (y + 43_100) / 1e3))
        for g in geometries
    ]
    for transformed in (map(on_earth, geometries), decimal_geometries):
        assert (
            column(with_validity(make_layer(spark, transformed)), "geometry_status")
            == expected
        )


def test_rectangle_area_is_independent_of_winding_order(spark):
    rectangle = make_bbox_ring(-89.40, 43.00, -89.39, 43.01)
    df = make_layer(
        spark,
        [
            make_polygon(rectangle),
            make_polygon(rectangle[::-1]),
            make_polygon(rectangle[:-1]),
        ],
    )
    areas = column(with_measures(df, "area_sqm"), "area_sqm")
    assert areas == pytest.approx([905_788.26, 905_788.26, None], abs=0.01)


def test_centroid_and_area_match_reference_implementations(spark, jts):
    geometries = make_valid_random_geometries(jts, seed=2, count=60, spread=50)
    geometries.append(make_polygon(make_ring((10, -40), (25, -38), (12, -30))))
    rows = with_measures(
        make_layer(spark, geometries), "lon", "lat", "area_sqm"
    ).collect()
    for geometry, row in zip(geometries, rows):
        centroid = jts.shape(geometry).getCentroid()
        assert (row.lon, row.lat) == pytest.approx(
            (centroid.getX(), centroid.getY()), abs=1e-11
        )
        assert row.area_sqm == pytest.approx(
            geodesy.area_sqm(polygons_of(geometry)), rel=1e-8
        )


@pytest.fixture(scope="module")
def mixed(spark):
    geometries = [
        POLYGON_WITH_HOLE,
        transform_positions(POLYGON_WITH_HOLE, geodesy.to_mercator),
        POLYGON_WITH_HOLE,
        POLYGON_WITH_HOLE,
        None,
    ]
    return make_layer(
        spark, geometries, srid="array(4326, 3857, NULL, 4269, 4326)[int(id)]"
    )


class TestCoordinateSystems:
    def test_assigns_crs_outcome(self, mixed):
        outcomes = column(with_crs_outcome(mixed), "crs_outcome")
        assert outcomes == [
            "kept",
            "reprojected",
            "missing_crs",
            "unsupported_crs",
            "no_geometry",
        ]

    def test_ensure_crs_preserves_accepted_geometries_and_is_idempotent(self, mixed):
        first_pass = collect_geometries(ensure_crs(mixed, "assume"))
        assert first_pass == collect_geometries(ensure_crs(ensure_crs(mixed, "assume")))
        assert first_pass[0] == first_pass[2] == POLYGON_WITH_HOLE
        for actual, expected in zip(
            extract_positions(first_pass[1]),
            extract_positions(POLYGON_WITH_HOLE),
            strict=True,
        ):
            assert actual == pytest.approx(expected, abs=1e-12)

    def test_missing_crs_raises_in_error_mode(self, mixed):
        with pytest.raises(Exception, match="no coordinate system"):
            ensure_crs(mixed, "error").collect()

    def test_reproject_raises_on_unsupported_crs(self, mixed):
        with pytest.raises(Exception, match="EPSG:4269"):
            reproject(mixed.where("id = 3"), 3857).collect()

    def test_geometry_at_pole_has_null_bounds_in_web_mercator(self, spark):
        projected_df = reproject(
            make_layer(spark, [make_polygon(make_bbox_ring(0, 80, 1, 90))]), 3857
        )
        row = projected_df.selectExpr(*shape_columns(), *bounds_columns()).first()
        assert tuple(row) == ("Polygon", 5, None, None, None, None)
