"""Test simplification and coverage, including random geometries with shared vertices and edges."""

import random

import numpy as np
import pytest

from greensward.operators.blocks import block_layer
from greensward.operators.reach import share_within_reach
from greensward.operators.simplify import simplify_polygons
from tests.support import geodesy
from tests.support.jts import polygons_of, extract_positions
from tests.support.shapes import (
    assert_simplified,
    collect_geometries,
    make_layer,
    make_multipolygon,
    on_earth,
    make_polygon,
    make_ring,
    make_bbox_ring,
    make_valid_random_geometries,
)


def test_simplify_preserves_islands_slivers_and_shared_borders(spark, jts):
    border = [(10 + 0.3 * np.sin(y), y / 2) for y in range(41)]
    bulge = [(0, 0), (2, -0.6), (4, -0.8), (6, -0.6), border[0]]
    island = make_bbox_ring(3.9, -0.6, 4.1, -0.4)
    sliver = [border[-1], (12, 20.3), (14, 20.2), (20, 20)]
    geometries = [
        make_polygon(make_ring(*bulge, *border[1:], (0, 20)), island),
        make_polygon(island[::-1]),
        make_polygon(make_ring(*border, (20, 20), (20, 20), (20, 0))),
        make_polygon(make_ring(*sliver)),
        make_multipolygon(
            [make_bbox_ring(30, 0, 30.1, 0.1)],
            [make_ring((31, 0), (32, 0), (33, 0), (32, 0.1))],
        ),
    ]
    original = dict(enumerate(map(on_earth, geometries)))
    simplified = collect_geometries(
        simplify_polygons(make_layer(spark, original.values()), "id", 100)
    )
    assert_simplified(jts, original, simplified, 100)
    assert len(extract_positions(simplified[2])) < 10


def test_simplify_preserves_validity_of_random_geometries(spark, jts):
    original = dict(
        enumerate(make_valid_random_geometries(jts, seed=12, count=400, spread=120))
    )
    simplified = collect_geometries(
        simplify_polygons(make_layer(spark, original.values()), "id", 400)
    )
    assert_simplified(jts, original, simplified, 400)


def test_coverage_of_irregular_zones_matches_reference_estimate(spark):
    parks = [
        make_polygon(make_bbox_ring(0, 0, 60, 60), make_bbox_ring(20, 20, 50, 50)),
        make_polygon(make_bbox_ring(99, 4, 100, 5)),
    ]
    zones = [
        make_polygon(make_bbox_ring(9, 9, 11, 11)),
        make_polygon(make_bbox_ring(33, 33, 37, 37)),
        make_polygon(make_bbox_ring(15, 15, 40, 40), make_bbox_ring(16, 16, 24, 39)),
        make_polygon(
            make_ring((70, 0), (110, 0), (110, 40), (109, 40), (109, 1), (70, 1))
        ),
        make_polygon(make_ring((50, 50), (90, 89), (90, 90))),
        make_multipolygon(
            [make_bbox_ring(61, 0, 63, 2)], [make_bbox_ring(80, 30, 82, 34)]
        ),
    ]
    parks = list(map(on_earth, parks))
    zones = list(map(on_earth, zones))
    park_blocks = block_layer(make_layer(spark, parks, "park"), ["park"])
    coverage = dict(
        share_within_reach(make_layer(spark, zones), "id", park_blocks, 457).collect()
    )
    assert (coverage[0], coverage[1]) == (1, 0)
    for zone_id, zone in enumerate(map(polygons_of, zones)):
        expected = geodesy.estimate_coverage_fraction(
            zone, list(map(polygons_of, parks)), 457, 200_000
        )
        assert coverage[zone_id] == pytest.approx(expected, abs=0.015)


def test_coverage_detects_gaps_between_east_west_parks(spark):
    def make_latitude_band(south_m, north_m, margin=0.0):
        return make_polygon(
            make_bbox_ring(
                -89.5 - margin, 43 + south_m / 111_095, -89.47, 43 + north_m / 111_095
            )
        )

    parks = [
        make_latitude_band(492 + 990 * n, 498 + 990 * n, margin=0.01) for n in range(5)
    ]
    park_blocks = block_layer(make_layer(spark, parks, "park"), ["park"])
    coverage_df = share_within_reach(
        make_layer(spark, [make_latitude_band(0, 4400)]), "id", park_blocks, 457
    )
    assert coverage_df.first().covered_share == pytest.approx(
        1 - (35 + 4 * 70) / 4400, abs=0.01
    )
