"""Check spatial joins against brute-force pairwise comparisons."""

import random
import re

import numpy as np
import pytest

from greensward.functions.curve import hilbert_key
from greensward.functions.geometry import box
from greensward.operators.blocks import block_layer
from greensward.operators.distance import with_distance_m
from greensward.operators.overlay import (
    intersects_join,
    overlay_areas,
    relate_join,
    relate_self_join,
)
from greensward.operators.proximity import nearest_join, within_distance
from tests.support import geodesy
from tests.support.compare import assert_rows_match, column, get_query_plan
from tests.support.jts import polygons_of
from tests.support.shapes import (
    make_layer,
    on_earth,
    make_polygon,
    make_ring,
    make_bbox_ring,
    make_valid_random_geometries,
)

JIT_LIMIT_BYTES = 8000


def make_points(spark, coordinates):
    rows = [
        (point_id, float(lon), float(lat))
        for point_id, (lon, lat) in enumerate(coordinates)
    ]
    return spark.createDataFrame(rows, "point long, lon double, lat double")


def make_blocked_layer(spark, geometries):
    return block_layer(make_layer(spark, geometries, "other"), ["other"])


def expected_relations(jts, left, right):
    right_geoms = list(map(jts.shape, right))
    for left_id, left_geom in enumerate(map(jts.shape, left)):
        for right_id, right_geom in enumerate(right_geoms):
            if left_geom.intersects(right_geom):
                area = geodesy.area_sqm(
                    jts.polygons(jts.intersection(left_geom, right_geom))
                )
                yield {
                    "id": left_id,
                    "other": right_id,
                    "contact": jts.contact(left_geom, right_geom),
                    "shared_sqm": area,
                }


@pytest.fixture(scope="module")
def scribbles(jts):
    return make_valid_random_geometries(jts, seed=3, count=150, spread=22)


@pytest.fixture(scope="module")
def scribble_blocks(spark, scribbles):
    return make_blocked_layer(spark, scribbles)


def test_consecutive_hilbert_keys_map_to_adjacent_cells(spark):
    cells_df = spark.range(64 * 64).selectExpr("id % 64 AS x", "id div 64 AS y")
    centre = [f"({axis} + 0.5D) * 360 / 4096" for axis in "xy"]
    keyed_cells = np.array(
        cells_df.selectExpr(hilbert_key(box(*centre, *centre)), "x", "y").collect()
    )
    assert (
        np.abs(np.diff(keyed_cells[keyed_cells[:, 0].argsort(), 1:], axis=0)).sum(
            axis=1
        )
        == 1
    ).all()


def test_relate_join(spark, jts, scribbles, scribble_blocks, either_strategy):
    geometries = (
        make_valid_random_geometries(jts, seed=4, count=70, spread=22) + scribbles[:5]
    )
    expected = list(expected_relations(jts, geometries, scribbles))
    assert {pair["contact"] for pair in expected} == {"overlap", "edge", "corner"}
    assert_rows_match(
        relate_join(make_layer(spark, geometries), scribble_blocks),
        expected,
        slack=1e-5,
    )


def test_relate_self_join_returns_each_pair_once(spark):
    adjacent_squares = [
        on_earth(make_polygon(make_bbox_ring(x, 0, x + 1, 1))) for x in range(70)
    ]
    pairs = relate_self_join(make_blocked_layer(spark, adjacent_squares)).collect()
    assert sorted(map(tuple, pairs)) == [(x, x + 1, "edge", 0) for x in range(69)]


def test_tile_overlay_areas_sum_to_complex_polygon_area(spark):
    angles = np.linspace(0, 2 * np.pi, 3000, endpoint=False)
    boundary = (15 + 4 * np.sin(37 * angles)) * np.exp(1j * angles) + 20 + 20j
    polygon = on_earth(
        make_polygon(
            make_ring(*zip(boundary.real, boundary.imag)),
            make_bbox_ring(17.5, 17.5, 22.5, 22.5),
        )
    )
    tiles = [
        on_earth(make_polygon(make_bbox_ring(x, y, x + 1, y + 1)))
        for x in range(40)
        for y in range(40)
    ]
    for left, right in ((tiles, [polygon]), ([polygon], tiles)):
        areas = column(
            overlay_areas(make_layer(spark, left), make_blocked_layer(spark, right)),
            "shared_sqm",
        )
        assert sum(areas) == pytest.approx(
            geodesy.area_sqm(polygons_of(polygon)), rel=1e-10
        )


def test_vertex_on_diagonal_decimal_edge_touches_without_overlap(spark):
    lower_triangle = make_polygon(
        make_ring((-99.71, 43.11), (-99.69, 43.11), (-99.69, 43.13))
    )
    upper_triangles = [
        make_polygon(make_ring((-99.703, 43.117), (-99.697, 43.123), (-99.71, 43.13))),
        make_polygon(make_ring((-99.701, 43.119), (-99.705, 43.13), (-99.71, 43.13))),
        make_polygon(
            make_ring((-99.701, 43.1189999), (-99.705, 43.13), (-99.71, 43.13))
        ),
    ]
    pairs_df = relate_join(
        make_layer(spark, upper_triangles), make_blocked_layer(spark, [lower_triangle])
    ).orderBy("id")
    assert column(pairs_df, "contact") == ["edge", "corner", "overlap"]


def test_intersects_join_supports_points_and_lines(
    spark, jts, scribbles, scribble_blocks
):
    rng = random.Random(5)
    points = [[rng.randint(0, 56) / 2, rng.randint(0, 56) / 2] for _ in range(60)]
    geometries = [{"type": "Point", "coordinates": point} for point in points]
    geometries += [
        {"type": "LineString", "coordinates": [p, [p[0] + 1, p[1] + 2]]}
        for p in points[:20]
    ]
    geometries = [*map(on_earth, geometries), *scribbles[:15]]
    joined_df = intersects_join(
        make_layer(spark, [*geometries, None, make_polygon()]), scribble_blocks
    )
    assert_rows_match(joined_df, expected_relations(jts, geometries, scribbles))


def test_point_distances_match_vincenty(spark):
    rng = np.random.default_rng(6)
    start = rng.uniform([-170, -75], [170, 75], (300, 2))
    end = start + rng.uniform(-6, 6, (300, 2)) * 10.0 ** rng.integers(-5, 1, (300, 1))
    pairs_df = spark.createDataFrame(
        np.hstack([start, end]).tolist(), ["a", "b", "c", "d"]
    )
    distances_m = column(
        with_distance_m(pairs_df, ("a", "b"), ("c", "d")), "distance_m"
    )
    assert distances_m == pytest.approx(
        geodesy.vincenty_distance(*start.T, *end.T), rel=1e-7, abs=1e-6
    )


def test_nearest_and_within_distance_match_brute_force(
    spark, scribbles, scribble_blocks, either_strategy
):
    rng = np.random.default_rng(7)
    points = [-89.49, 43.01] + rng.normal(size=(16, 2)) * 10 ** rng.uniform(
        -2.5, 0, (16, 1)
    )
    ranked = [
        {
            "point": point_id,
            "other": geometry_id,
            "rank": rank,
            "distance_m": distance_m,
        }
        for point_id, point in enumerate(points)
        for rank, (distance_m, geometry_id) in enumerate(
            sorted(
                (
                    round(geodesy.distance_m(*point, polygons_of(geometry)), 6),
                    geometry_id,
                )
                for geometry_id, geometry in enumerate(scribbles)
            ),
            start=1,
        )
    ]
    nearest_df = nearest_join(
        make_points(spark, points), scribble_blocks, "geodesic", count=3
    )
    within_distance_df = within_distance(
        make_points(spark, points), scribble_blocks, 400
    )
    tolerances = {"rel": 1e-8, "slack": 1e-5}
    assert_rows_match(
        nearest_df[list(ranked[0])], [r for r in ranked if r["rank"] <= 3], **tolerances
    )
    assert_rows_match(
        within_distance_df.drop("lon", "lat"),
        [r for r in ranked if r["distance_m"] <= 400],
        **tolerances,
    )


def test_planar_and_geodesic_nearest_neighbours_can_differ(spark):
    east = make_polygon(make_ring((-89.395, 43), (-89.39, 42.999), (-89.39, 43.001)))
    north = make_polygon(
        make_ring((-89.4, 43.0045), (-89.401, 43.01), (-89.399, 43.01))
    )
    point_df = make_points(spark, [(-89.4, 43)])
    parks = make_blocked_layer(spark, [east, north])
    planar, geodesic = (
        nearest_join(point_df, parks, metric).first()
        for metric in ("planar", "geodesic")
    )
    assert (planar.other, round(planar.distance_m, 2)) == (1, 499.92)
    assert (geodesic.other, round(geodesic.distance_m, 2)) == (0, 407.70)


def test_nearest_join_handles_ties_holes_and_edges(spark):
    polygon_with_hole = make_polygon(
        make_bbox_ring(0, 0, 8, 8), make_bbox_ring(3, 3, 5, 5)
    )
    parks = make_blocked_layer(
        spark, [make_polygon(make_bbox_ring(7, 7, 9, 9)), *[polygon_with_hole] * 100]
    )
    nearest_df = nearest_join(
        make_points(spark, [(7.5, 7.5), (0, 1), (3.5, 4), (-120, 4)]), parks
    )
    inside, on_edge, in_hole, far = nearest_df.orderBy("point").collect()
    assert (inside.other, inside.distance_m) == (0, 0)
    assert (on_edge.other, on_edge.distance_m) == (1, 0)
    assert (in_hole.other, far.other) == (1, 1)
    assert in_hole.distance_m == pytest.approx(
        geodesy.distance_m(3.5, 4, polygons_of(polygon_with_hole))
    )
    assert far.distance_m == pytest.approx(
        geodesy.distance_m(-120, 4, polygons_of(polygon_with_hole))
    )


def test_proximity_joins_match_across_antimeridian(spark):
    geometries = [
        make_polygon(make_bbox_ring(179.9, 52, 179.91, 52.01)),
        make_polygon(make_bbox_ring(-179.999, 52, -179.9, 53)),
    ]
    point_df = make_points(spark, [(179.999, 52.005)])
    parks = make_blocked_layer(spark, geometries)
    assert nearest_join(point_df, parks, "geodesic").first().other == 1
    assert column(within_distance(point_df, parks, 200), "other") == [1]


def test_join_with_empty_layer_returns_no_rows(spark, scribbles):
    empty_layer = make_blocked_layer(spark, [None, make_polygon()])
    assert nearest_join(make_points(spark, [(0, 0)]), empty_layer).isEmpty()
    assert relate_join(make_layer(spark, scribbles[:3]), empty_layer).isEmpty()


def test_joins_plan_as_equi_joins_with_codegen_under_jit_limit(
    spark, scribbles, scribble_blocks, configure
):
    configure("spark.sql.adaptive.enabled", False)
    joined_dfs = [
        relate_join(make_layer(spark, scribbles), scribble_blocks),
        intersects_join(make_layer(spark, scribbles), scribble_blocks),
        nearest_join(make_points(spark, [(0, 0)]), scribble_blocks),
        within_distance(make_points(spark, [(0, 0)]), scribble_blocks, 100),
    ]
    for joined_df in joined_dfs:
        codegen_plan = get_query_plan(joined_df, "codegen")
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_query_plan(joined_df)
        )
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_plan)))
            < JIT_LIMIT_BYTES
        )
