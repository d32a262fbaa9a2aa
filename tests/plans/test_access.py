import json

import pytest

from greensward.plans.access import classify_access
from greensward.plans.settings import HIGH, LOW, MODERATE, VERY_LOW
from greensward.plans.study import Study
from tests.support import geodesy
from tests.support.compare import column
from tests.support.jts import polygons_of
from tests.support.shapes import on_earth, make_polygon, make_bbox_ring
from tests.support.town import (
    ACS_HEADER,
    cells,
    geoid,
    make_park,
    make_rectangle,
    make_response,
    tract,
    write_town_dataset,
)

TIER_BOUNDARY_CASES = [
    (111.0, 107.0, HIGH),
    (111.0, 107.1, MODERATE),
    (23.0, 457.0, MODERATE),
    (22.9, 457.0, LOW),
    (500.0, 457.1, LOW),
    (22.9, 457.1, VERY_LOW),
    (500.0, None, MODERATE),
    (0.0, None, LOW),
]


def test_classifies_tiers_at_threshold_boundaries(spark):
    schema = (
        "park_sqm_per_capita double, nearest_park_distance_m double, expected string"
    )
    classified_df = classify_access(spark.createDataFrame(TIER_BOUNDARY_CASES, schema))
    assert column(classified_df, "access_tier") == column(classified_df, "expected")


def test_handles_overlapping_parks_touching_parks_and_invalid_geometries(
    spark, tmp_path
):
    full_tract = make_rectangle(0, 0, 10, 10)
    unclosed = on_earth(make_polygon(make_bbox_ring(10, 0, 20, 10)[:-1]))
    input_dir = write_town_dataset(
        tmp_path,
        tract_features=[
            tract(0),
            tract(1),
            tract(2, geometry=json.dumps(unclosed)),
            tract(3),
        ],
        survey_responses=[
            make_response(
                1, [ACS_HEADER, cells(0), cells(1, "9", ""), cells(2), cells(3, "0")]
            )
        ],
        tagged_features=[
            make_park(1, unclosed),
            make_park(2, full_tract),
            make_park(3, full_tract),
        ],
    )
    covered, adjacent, invalid = (
        Study(spark, input_dir).access.orderBy("geoid").collect()
    )
    assert (covered.intersecting_park_count, covered.nearest_park_id) == (2, 2)
    assert covered.park_area_sqm == pytest.approx(
        2 * geodesy.area_sqm(polygons_of(full_tract))
    )
    assert (covered.nearest_park_distance_m, covered.access_tier) == (0, HIGH)
    assert (
        adjacent.intersecting_park_count,
        adjacent.park_area_sqm,
        adjacent.access_tier,
    ) == (0, 0, LOW)
    assert adjacent.nearest_park_distance_m == pytest.approx(398.1, abs=0.1)
    assert (invalid.geoid, invalid.park_sqm_per_capita, invalid.nearest_park_id) == (
        geoid(2),
        0,
        None,
    )


def test_all_tracts_have_low_access_without_parks(spark, tmp_path):
    access_df = Study(spark, write_town_dataset(tmp_path, tagged_features=[])).access
    metrics = access_df.select(
        "park_area_sqm", "nearest_park_distance_m", "access_tier"
    ).collect()
    assert metrics == [(0, None, LOW)] * 8
