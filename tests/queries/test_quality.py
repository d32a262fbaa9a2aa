import hashlib
import json
from collections import Counter

import numpy as np
import pytest

from greensward.queries import quality
from tests.support import geodesy
from tests.support.compare import assert_rows_match, index_by_key
from tests.support.jts import polygons_of
from tests.support.model import BBOX_COLUMNS, group_by_key
from tests.support.shapes import assert_covers_even_odd


def extent(rows):
    bboxes = np.array(
        [[row[b] for b in BBOX_COLUMNS] for row in rows if row["xmin"] is not None]
    )
    bounds = (
        [*bboxes.min(axis=0)[:2], *bboxes.max(axis=0)[2:]]
        if len(bboxes)
        else [None] * 4
    )
    return dict(zip(BBOX_COLUMNS, bounds))


@pytest.fixture(scope="module")
def raw_shapes(model):
    zones = [{**z, "layer": "zones", "srid": 4326} for z in model.zone_rows]
    rows = zones + [{**feature, "layer": "features"} for feature in model.features]
    return [
        {**r, "feature_key": r.get("geoid") or f"{r['element']}/{r['id']}"}
        for r in rows
    ]


def test_geometry_validity(run, raw_shapes):
    rows = run(quality.geometry_validity)
    assert all(
        (row.pop("reason") is not None) == (row["status"] == "invalid") for row in rows
    )
    assert_rows_match(rows, raw_shapes)


def test_layer_quality(run, raw_shapes):
    groups = group_by_key(
        raw_shapes, lambda row: (row["layer"], row["srid"], row["geometry_kind"])
    )
    expected = [
        {
            "layer": layer,
            "crs": "unknown" if srid is None else f"EPSG:{srid}",
            "geometry_kind": kind or "missing",
            "row_count": len(rows),
            "duplicate_keys": len(rows) - len({row["feature_key"] for row in rows}),
            "empty_count": sum(row["status"] == "empty" for row in rows),
            "invalid_count": sum(
                row["status"] in ("invalid", "missing") for row in rows
            ),
            **extent(rows),
        }
        for (layer, srid, kind), rows in groups.items()
    ]
    assert_rows_match(run(quality.layer_quality), expected)


def test_total_bounds(run, model):
    layers = {"zones": model.zone_rows, "parks": model.all_parks}
    assert_rows_match(
        run(quality.total_bounds),
        [{"layer": n, **extent(r)} for n, r in layers.items()],
    )


def test_distinct_srids(run, model):
    srids = {feature["srid"] for feature in model.features}
    assert_rows_match(run(quality.distinct_srids), [{"srid": srid} for srid in srids])


def test_null_counts(run, model):
    counts = {row["column_name"]: row["null_count"] for row in run(quality.null_counts)}
    for name in (
        "geoid",
        "tract_name",
        "total_pop",
        "med_income",
        "pct_renter",
        "geometry",
    ):
        assert counts[name] == sum(zone[name] is None for zone in model.enriched)


def test_value_counts_are_sorted_by_descending_frequency(run, model):
    counts = Counter(zone["tract_data_status"] for zone in model.enriched)
    expected = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    assert [tuple(row.values()) for row in run(quality.value_counts)] == expected


def test_park_tag_profile(run, model):
    parks = [
        {**p, "has_name": "no" if p["name"] is None else "yes"} for p in model.all_parks
    ]
    expected = []
    for tag in ("leisure", "access", "operator", "landuse", "has_name"):
        counts = Counter(park[tag] for park in parks)
        ranked = sorted(
            counts.items(), key=lambda item: (-item[1], item[0] is None, item[0])
        )
        for rank, (value, park_count) in enumerate(ranked, 1):
            row = {
                "tag": tag,
                "value_rank": rank,
                "tag_value": value,
                "park_count": park_count,
            }
            expected.append({**row, "share": park_count / len(parks)})
    assert_rows_match(run(quality.park_tag_profile), expected)


def test_approx_tag_cardinality(run, model):
    entries = group_by_key(
        (
            (k, v, f["element"], f["id"])
            for f in model.features
            for k, v in f["tags"].items()
        ),
        lambda entry: entry[0] if entry[1] is not None else None,
    )
    actual = index_by_key(run(quality.approx_tag_cardinality), "tag_key")
    assert actual.keys() == entries.keys() - {None}
    for key, row in actual.items():
        features = {e[2:] for e in entries[key]}
        values = {e[1] for e in entries[key]}
        assert row["row_count"] == len(entries[key])
        assert row["approx_features"] == pytest.approx(len(features), rel=0.03, abs=1)
        assert row["approx_values"] == pytest.approx(len(values), rel=0.03, abs=1)


def test_sample_parks(run, model):
    def hash_park_key(park):
        return hashlib.md5(f"42:{park['element']}:{park['id']}".encode()).hexdigest()

    sample = sorted(model.all_parks, key=hash_park_key)[:20]
    assert_rows_match(
        run(quality.sample_parks),
        [{**p, "draw_no": n} for n, p in enumerate(sample, 1)],
    )


def test_repair_parks(run, model, jts):
    invalid_parks = index_by_key(
        (park for park in model.all_parks if park["status"] == "invalid"), "park_id"
    )
    repairs = index_by_key(run(quality.repair_parks), "park_id")
    assert repairs.keys() == invalid_parks.keys()
    for park_id, row in repairs.items():
        repaired = json.loads(row["geometry"] or "null")
        assert_covers_even_odd(jts, repaired, invalid_parks[park_id]["geometry"])
        assert row["is_repaired"] == bool(repaired)
        area = geodesy.area_sqm(polygons_of(repaired)) if repaired else 0
        assert row["area_sqm"] == pytest.approx(area, rel=1e-8)


def test_duplicate_parks(run, model):
    overlapping_pairs = [
        {
            "park_id_a": a["park_id"],
            "park_id_b": b["park_id"],
            "shared_sqm": shared_sqm,
            "overlap_ratio": shared_sqm / (a["area_sqm"] + b["area_sqm"] - shared_sqm),
            "same_name": (
                None if None in (a["name"], b["name"]) else a["name"] == b["name"]
            ),
        }
        for a in model.parks
        for b, shared_sqm in model.parks.overlaps(a)
        if a["park_id"] < b["park_id"]
    ]
    expected = [pair for pair in overlapping_pairs if pair["overlap_ratio"] >= 0.9]
    assert_rows_match(run(quality.duplicate_parks), expected, rel=1e-8)
