"""Check how much data spatial joins shuffle and materialize when neither side can be broadcast."""

import numpy as np
import pytest

from greensward import runtime
from greensward.operators import keys, proximity
from greensward.operators.blocks import block_layer
from greensward.operators.overlay import relate_self_join
from greensward.operators.proximity import nearest_join
from tests.support.shapes import (
    make_layer,
    on_earth,
    make_polygon,
    make_ring,
    make_bbox_ring,
)
from tests.support.traffic import traffic

SIDE, CORNERS = 16, 200
POSITION_BYTES = SIDE * SIDE * CORNERS * 16


@pytest.fixture(scope="module")
def discs(spark):
    rng = np.random.default_rng(8)
    angles = np.linspace(0, 2 * np.pi, CORNERS, endpoint=False)
    unit_circle = np.column_stack([np.cos(angles), np.sin(angles)])
    centres = 3 * np.argwhere(np.ones((SIDE, SIDE))) + rng.uniform(
        0, 0.5, (SIDE * SIDE, 2)
    )
    geometries = [
        on_earth(make_polygon(make_ring(*(centre + unit_circle).tolist())))
        for centre in centres
    ]
    return block_layer(make_layer(spark, geometries), ["id"])


@pytest.fixture
def only_blocks_are_broadcast(configure, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 4000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def make_homes(spark, count, extent):
    points = np.random.default_rng(9).uniform(0, extent, (count, 2)).tolist()
    rows = [(home_id, *on_earth(point)) for home_id, point in enumerate(points)]
    return spark.createDataFrame(rows, "home long, lon double, lat double")


def test_join_does_not_rematerialize_geometries(
    spark, discs, only_blocks_are_broadcast
):
    with traffic(spark) as metrics:
        assert relate_self_join(discs).count() == 0
    assert metrics.stored < POSITION_BYTES / 10


def test_nearest_join_shuffles_only_candidate_geometries(
    spark, discs, only_blocks_are_broadcast
):
    with traffic(spark) as metrics:
        assert len(nearest_join(make_homes(spark, 5, 6), discs).collect()) == 5
    assert metrics.shuffled < POSITION_BYTES / 4


def test_nearest_join_does_not_shuffle_whole_blocks_per_point(
    spark, discs, only_blocks_are_broadcast
):
    with traffic(spark) as metrics:
        assert (
            len(nearest_join(make_homes(spark, 8000, 3 * SIDE), discs).collect())
            == 8000
        )
    assert metrics.shuffled < POSITION_BYTES + 8000 * 600


def test_shuffled_nearest_join_breaks_ties_by_lowest_id(spark, no_broadcasts):
    duplicates = [on_earth(make_polygon(make_ring([0, 0], [1, 0], [1, 1])))] * 70
    nearest_df = nearest_join(
        make_homes(spark, 1, 6),
        block_layer(make_layer(spark, duplicates), ["id"]),
        count=2,
    )
    assert sorted(nearest_df["rank", "id"].collect()) == [(1, 0), (2, 1)]


@pytest.fixture(scope="module")
def lawns(spark):
    """Return the vertices and blocked layer for enough rectangles to span several block bundles."""
    rng = np.random.default_rng(10)
    bbox_min = rng.uniform(0, 100, (2500, 2))
    bboxes = np.hstack(
        [bbox_min, bbox_min + rng.uniform(0.1, 1.5, bbox_min.shape)]
    ).tolist()
    geometries = [on_earth(make_polygon(make_bbox_ring(*bbox))) for bbox in bboxes]
    vertices = np.array([geometry["coordinates"][0] for geometry in geometries])
    return vertices, block_layer(make_layer(spark, geometries), ["id"])


def capture_materialized(module, monkeypatch):
    """Patch ``module.save_and_reload`` and return a list that collects each materialized DataFrame."""
    materialized_dfs = []

    def save_and_reload_spy(df):
        materialized_dfs.append(runtime.save_and_reload(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(module, "save_and_reload", save_and_reload_spy)
    return materialized_dfs


def test_points_are_not_replicated_per_neighbouring_block(spark, lawns, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 20_000)
    materialized_dfs = capture_materialized(keys, monkeypatch)
    assert nearest_join(make_homes(spark, 500, 100), lawns[1]).count() == 500
    assert (
        500
        <= sum(df.count() for df in materialized_dfs if "home" in df.columns)
        < 2 * 500
    )


def test_nearest_edge_of_long_polygon_prunes_farther_candidates(
    spark, monkeypatch, no_broadcasts
):
    strip = make_polygon(make_bbox_ring(-50, 0, -1, 1))
    farther_polygons = [
        make_polygon(make_ring([20, 0], [20, 1], [apex_x, 0]))
        for apex_x in (10, 11, 12)
    ]
    blocked_layer = block_layer(
        make_layer(spark, map(on_earth, [strip, *farther_polygons])), ["id"]
    )
    materialized_dfs = capture_materialized(proximity, monkeypatch)
    assert nearest_join(make_homes(spark, 1, 1), blocked_layer).first().id == 0
    assert [candidates_df.count() for candidates_df in materialized_dfs] == [1]


@pytest.mark.parametrize("count", [1, 3])
def test_planar_nearest_join_matches_brute_force(spark, lawns, either_strategy, count):
    (vertices, blocked_layer), points_df = lawns, make_homes(spark, 200, 130)
    bbox_min = vertices.min(axis=1)
    bbox_max = vertices.max(axis=1)
    expected = []
    for home_id, *point in points_df.collect():
        distances_deg = np.hypot(
            *np.maximum(0, np.maximum(bbox_min - point, point - bbox_max)).T
        )
        nearest_ids = np.argsort(distances_deg, kind="stable")[:count]
        expected += [
            (home_id, rank, geometry_id)
            for rank, geometry_id in enumerate(nearest_ids, start=1)
        ]
    nearest_df = nearest_join(points_df, blocked_layer, count=count)
    assert sorted(nearest_df["home", "rank", "id"].collect()) == expected
