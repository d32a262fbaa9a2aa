"""Tests for preparing zones, attributes and parks from small edge-case inputs."""

import pytest

from greensward.errors import DataError
from greensward.plans.amenities import prepare_amenities
from greensward.plans.attributes import clean_attributes
from greensward.plans.zones import enrich_zones, prepare_zones
from greensward.sources.replies import read_place_boundaries
from tests.support import geodesy
from tests.support.compare import column
from tests.support.model import transform_positions
from tests.support.shapes import on_earth, make_polygon, make_ring, make_bbox_ring
from tests.support.town import (
    ACS_HEADER,
    cells,
    geoid,
    make_park,
    make_place,
    make_rectangle,
    make_response,
    table,
    tract,
)


def test_prepare_zones_ignores_missing_columns_and_matches_regions_exactly(spark):
    rows = [tract(1), tract(2, county="25"), tract(3, state="55")]
    features_df = table(spark, "tract_features", rows).drop("basename", "areawater")
    assert column(prepare_zones(features_df, "01", "025"), "geoid") == [geoid(1)]
    assert "tract_basename" not in prepare_zones(features_df).columns


def test_keeps_latest_survey_row_without_merging_older_values(spark):
    responses = [
        make_response(
            9,
            [ACS_HEADER, cells(1, "1"), cells(2, "1"), cells(3, "1"), cells(4)[:-1]],
            0,
        ),
        make_response(5, [ACS_HEADER, cells(1, "2"), cells(2, "2")], 1),
        make_response(6, [ACS_HEADER, cells(1, "3"), cells(1, "4", "-666666666")], 1),
        make_response(7, [ACS_HEADER, cells(1, "5")], 2, survey_year=2023),
    ]
    valid_df, quarantined_df = clean_attributes(
        table(spark, "survey_responses", responses)
    )
    assert sorted(
        valid_df.select("geoid", "total_pop", "med_income", "pct_renter").collect()
    ) == [
        (geoid(1), 4, None, 25),
        (geoid(2), 2, 50000, 25),
        (geoid(3), 1, 50000, 25),
    ]
    assert quarantined_df.select("response_id", "row_no", "reason").collect() == [
        (9, 4, "no_geoid")
    ]


def test_enrichment_flags_zones_and_quarantines_conflicts(spark):
    conflicting_invalid_tracts = [tract(6, geometry=None), tract(6, geometry="{")]
    tracts = [*map(tract, [1, 1, 2, 3, 4, 5]), *conflicting_invalid_tracts]
    survey = [
        ACS_HEADER,
        cells(1),
        cells(2, "0", None),
        cells(3, None),
        cells(4, "5", None),
        cells(9),
    ]
    zones_df = prepare_zones(table(spark, "tract_features", tracts))
    attributes_df = clean_attributes(
        table(spark, "survey_responses", [make_response(1, survey)])
    ).kept
    enriched_df, quarantined_df = enrich_zones(zones_df, attributes_df)
    assert enriched_df.orderBy("geoid").select(
        "tract_data_status", "is_matched"
    ).collect() == [
        ("usable", True),
        ("zero_population", True),
        ("zero_population", True),
        ("missing_income", True),
        ("zero_population", False),
    ]
    assert column(quarantined_df, "geoid") == [geoid(6)]
    with pytest.raises(DataError, match=geoid(6)):
        enrich_zones(zones_df, attributes_df, strict=True)


def test_prepare_amenities_filters_and_deduplicates_park_features(
    spark, either_strategy
):
    boundary = on_earth(
        make_polygon(make_bbox_ring(0, 0, 30, 30), make_bbox_ring(10, 10, 20, 20))
    )
    places_df = read_place_boundaries(
        table(
            spark,
            "place_responses",
            [make_place(1, boundary), {"place_id": 2, "body": "[]"}],
        )
    )
    included_rows = [
        make_park(7, make_rectangle(1, 1, 2, 2), element="relation"),
        make_park(1, make_rectangle(30, 30, 31, 31)),
        make_park(2, make_rectangle(-5, -5, 40, 40)),
        make_park(3, on_earth(make_polygon(make_ring((1, 1), (3, 3), (3, 1), (1, 3))))),
        make_park(
            4,
            transform_positions(make_rectangle(1, 1, 2, 2), geodesy.to_mercator),
            srid=3857,
        ),
        make_park(
            5,
            make_rectangle(1, 1, 2, 2),
            version=2,
            tags={"leisure": "park", "name": "Second"},
        ),
    ]
    excluded_rows = [
        make_park(5, make_rectangle(1, 1, 2, 2)),
        make_park(5, make_rectangle(50, 50, 51, 51), version=3, place_id=2),
        make_park(10, make_rectangle(12, 12, 13, 13)),
        make_park(11, make_rectangle(1, 1, 2, 2), place_id=3),
        make_park(12, make_rectangle(1, 1, 2, 2), tags=None),
        make_park(13, on_earth({"type": "Point", "coordinates": [1, 1]})),
        make_park(14, make_polygon()),
        make_park(15, make_rectangle(1, 1, 2, 2), srid=None),
        make_park(16, make_rectangle(1, 1, 2, 2), srid=4269),
    ]
    features_df = table(
        spark, "tagged_features", excluded_rows + included_rows[::-1] + included_rows
    )
    parks_df, quarantined_df = prepare_amenities(features_df, places_df)
    assert parks_df.select("park_id", "osm_id", "name").collect() == [
        (park_id, row["id"], row["tags"].get("name"))
        for park_id, row in enumerate(included_rows, 1)
    ]
    assert column(parks_df.where("geometry_status != 'valid'"), "osm_id") == [3]
    assert dict(quarantined_df["id", "reason"].collect()) == {
        15: "missing_crs",
        16: "unsupported_crs",
    }
    with pytest.raises(DataError):
        prepare_amenities(features_df, places_df, strict=True)
