"""Statistics on empty, constant or all-null tables return null instead of raising."""

import pytest

from greensward.analysis import clusters, equity, thresholds
from greensward.models.regression import distance_regression
from greensward.models.typology import tract_typology
from greensward.plans.settings import HIGH, LOW
from tests.support.compare import column
from tests.support.shapes import make_layer
from tests.support.town import make_rectangle


@pytest.fixture(scope="module")
def alike(spark):
    """Twelve adjacent tracts with identical values, plus a mostly null tract in another state."""
    return make_layer(
        spark, [make_rectangle(x, 0, x + 1, 1) for x in range(12)] + [None]
    ).selectExpr(
        "concat(IF(id < 12, '01', '02'), '025', lpad(id, 6, '0')) AS geoid",
        "100L AS total_pop",
        "IF(id < 12, 0.1D, NULL) AS med_income",
        "med_income AS pct_renter",
        "0D AS park_area_sqm",
        "0D AS park_sqm_per_capita",
        "med_income AS nearest_park_distance_m",
        f"'{LOW}' AS access_tier",
        "geometry",
    )


def test_correlation_and_inequality_are_null_for_constant_input(alike):
    correlations = equity.compute_income_access_correlation(alike).drop(
        "social_measure", "access_measure"
    )
    assert sorted(correlations.collect()) == sorted(
        [("all", 12, None, None), ("01", 12, None, None), ("02", 0, None, None)] * 4
    )
    assert (
        equity.compute_access_inequality(alike)["gini", "concentration"].collect()
        == [(None, None)] * 2
    )


def test_rollup_handles_region_with_null_distances(alike):
    state = equity.rollup_access_by_region(alike).where("region_id = '02'").first()
    assert (state.mean_distance_m, state.median_distance_m) == (None, None)
    assert state.low_access_share == 1


def test_spatial_statistics_are_null_for_constant_input(alike):
    adjacency = clusters.build_zone_adjacency(alike)
    moran = clusters.morans_i(alike, adjacency)
    assert set(moran["tract_count", "morans_i"].collect()) == {(12, None), (0, None)}
    hotspots = clusters.compute_getis_ord_hotspots(alike, adjacency).drop("geoid")
    assert set(hotspots.collect()) == {(2, None, "neither"), (3, None, "neither")}


def test_identical_tracts_get_high_local_tier(alike):
    assert (
        column(thresholds.assign_local_tiers(alike.limit(3)), "local_tier")
        == [HIGH] * 3
    )


def test_models_handle_degenerate_input(alike):
    assert set(column(distance_regression(alike), "r_squared")) == {None}
    tracts, types = tract_typology(alike)
    assert set(tracts.drop("geoid").collect()) == {(1, 0)}
    assert column(types, "tract_count") == [12]
    assert tract_typology(alike.limit(0)).tracts.isEmpty()
