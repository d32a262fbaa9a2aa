"""Check that coverage sampling shuffles geometries, not samples, and is independent of chunk sizes."""

import pytest

from greensward.operators import reach
from greensward.operators.blocks import block_layer
from tests.support.shapes import make_layer, on_earth, make_polygon, make_bbox_ring
from tests.support.traffic import traffic


def make_squares(spark, id_col, grid_size, spacing, side):
    origins = [
        (spacing * x + y / 7, spacing * y + x / 9)
        for x in range(grid_size)
        for y in range(grid_size)
    ]
    geometries = [
        on_earth(make_polygon(make_bbox_ring(x, y, x + side, y + side)))
        for x, y in origins
    ]
    return make_layer(spark, geometries, id_col)


@pytest.fixture(scope="module")
def parks(spark):
    return block_layer(make_squares(spark, "park", 5, 37, 13), ["park"])


def test_samples_are_not_shuffled_or_materialized(spark, parks):
    zones_df = make_squares(spark, "id", 20, 9, 9)
    with traffic(spark) as metrics:
        coverage = dict(reach.share_within_reach(zones_df, "id", parks, 457).collect())
    assert len(coverage) == 400
    assert metrics.shuffled + metrics.stored < 3000 * len(coverage)


def test_coverage_is_independent_of_batch_and_strip_size(spark, parks, monkeypatch):
    zones_df = make_squares(spark, "id", 3, 50, 45)
    baseline = dict(reach.share_within_reach(zones_df, "id", parks, 457).collect())
    monkeypatch.setattr(reach, "SHAPES_PER_LOT", 2)
    monkeypatch.setattr(reach, "STRIP_PARALLELS", 14)
    assert all(0 < fraction < 1 for fraction in baseline.values())
    assert (
        dict(reach.share_within_reach(zones_df, "id", parks, 457).collect()) == baseline
    )
