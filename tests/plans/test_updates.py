"""Tests that incremental updates give the same tables regardless of batching, order or replays."""

import pytest

from greensward.plans.refresh import AccessTable
from greensward.plans.settings import HIGH
from greensward.plans.study import Study
from greensward.plans.updates import FeatureTable, ZoneTable, zone_changes
from greensward.plans.zones import prepare_zones
from greensward.sources.tables import KeyedTable
from tests.support.compare import assert_rows_match, column, collect_rows
from tests.support.shapes import collect_geometries, make_polygon, make_bbox_ring
from tests.support.town import (
    make_edit,
    geoid,
    make_park,
    make_rectangle,
    make_response,
    table,
    tract,
    write_town_dataset,
)

SHAPE = make_rectangle(0, 0, 1, 1)


def test_stale_boundary_response_does_not_overwrite_newer_record(spark, tmp_path):
    def make_responses_df(response_id, fetch_time, *geoids):
        features = [{"properties": {"GEOID": key}, "geometry": None} for key in geoids]
        body = {"type": "FeatureCollection", "features": features}
        return table(
            spark, "boundary_responses", [make_response(response_id, body, fetch_time)]
        )

    zone_table = ZoneTable(spark, tmp_path)
    zone_table.start(
        prepare_zones(table(spark, "tract_features", [tract(1), tract(2)]))
    )
    assert column(
        zone_table.apply(make_responses_df(5, 2, geoid(2), geoid(3), None)), "reason"
    ) == ["no_geoid"]
    zone_table.apply(
        make_responses_df(6, 1, geoid(2), geoid(3), geoid(4)).union(
            make_responses_df(7, 3, geoid(3))
        )
    )
    merged_df = zone_table.read().orderBy("geoid")
    assert merged_df["merge_action", "response_id", "geometry.kind"].collect() == [
        ("kept", None, "Polygon"),
        ("replaced", 5, None),
        ("inserted", 7, None),
        ("inserted", 6, None),
    ]


def test_boundary_responses_in_other_crs_are_reprojected_or_quarantined(spark):
    def make_response_with_crs(srid):
        geometries = {
            geoid(srid): {"type": "Point", "coordinates": [111319.49079, 0]},
            str(srid): None,
        }
        features = [
            {"properties": {"GEOID": key}, "geometry": g}
            for key, g in geometries.items()
        ]
        crs = {"type": "name", "properties": {"name": f"EPSG:{srid}"}}
        return make_response(
            srid, {"type": "FeatureCollection", "crs": crs, "features": features}
        )

    valid_df, quarantined_df = zone_changes(
        table(spark, "boundary_responses", [*map(make_response_with_crs, (3857, 2263))])
    )
    lons = dict(valid_df["geoid", "geometry.bbox.xmin"].collect())
    assert lons == {geoid(3857): pytest.approx(1), "3857": None, "2263": None}
    assert quarantined_df["response_id", "feature_no", "reason"].collect() == [
        (2263, 1, "unsupported_crs")
    ]


def test_late_arriving_edit_does_not_restore_deleted_feature(spark, tmp_path):
    feature_table = FeatureTable(spark, tmp_path)
    feature_table.start(
        table(
            spark,
            "tagged_features",
            [make_park(n, SHAPE, version=2) for n in (1, 2, 3)],
        )
    )
    deletes = [
        make_edit(10, 1, 4, None),
        make_edit(11, 2, 3, None),
        make_edit(12, 3, 2, None),
    ]
    first_batch = [*deletes, make_edit(13, 4, 1, SHAPE)]
    second_batch = [
        make_edit(14, 1, 3, SHAPE),
        make_edit(15, 2, 4, SHAPE),
        make_edit(16, 4, 1, SHAPE),
        *first_batch,
    ]
    for edits in (first_batch, second_batch):
        feature_table.apply(table(spark, "feature_edits", edits))
    assert dict(feature_table.read()["id", "edit_id"].collect()) == {
        2: 15,
        3: None,
        4: 16,
    }


def test_incremental_refresh_updates_subset_of_zones_and_matches_full_recompute(
    spark, tmp_path
):
    study = Study(spark, write_town_dataset(tmp_path / "before"))
    access_table = AccessTable(spark, tmp_path / "table", study.places)
    access_table.start(study.enriched_zones, study.table("tagged_features"))
    new_geometry = make_rectangle(44, 4, 45, 6)
    stale_edit = make_edit(3, 1, 1, None)
    edits_df = table(
        spark,
        "feature_edits",
        [make_edit(1, 3, 2, None), make_edit(2, 4, 1, new_geometry), stale_edit],
    )
    assert 4 <= access_table.refresh(edits_df) < 8
    assert access_table.refresh(edits_df) == 0

    edited_parks = [
        make_park(1, make_rectangle(0, 0, 10, 10)),
        make_park(2, make_rectangle(15, 5, 16, 6)),
        make_park(4, new_geometry),
    ]
    recomputed_df = Study(
        spark, write_town_dataset(tmp_path / "after", tagged_features=edited_parks)
    ).access
    compare_cols = "geoid", "park_area_sqm", "nearest_park_distance_m", "access_tier"
    assert_rows_match(
        access_table.read()[compare_cols], collect_rows(recomputed_df[compare_cols])
    )
    last_tract = access_table.read().where(f"geoid = '{geoid(7)}'").first()
    assert last_tract.previous_tier == HIGH != last_tract.access_tier


def test_refresh_preserves_unpacked_geometry_format(spark, tmp_path, monkeypatch):
    study = Study(spark, write_town_dataset(tmp_path / "town", tagged_features=[]))
    access_table = AccessTable(spark, tmp_path / "table", study.places)
    with monkeypatch.context() as patch:
        patch.setattr("greensward.plans.refresh.packed", lambda df: df)
        access_table.start(study.enriched_zones, study.table("tagged_features"))
    new_geometry = make_polygon(make_bbox_ring(-89.499, 43.001, -89.498, 43.002))
    assert (
        access_table.refresh(
            table(spark, "feature_edits", [make_edit(1, 4, 1, new_geometry)])
        )
        == 8
    )
    assert column(access_table.read(), "nearest_osm_id") == [4] * 8
    feature_table = KeyedTable(spark, tmp_path / "table/features", ["element", "id"])
    assert collect_geometries(feature_table.read()) == {4: new_geometry}
