from greensward.queries import changes
from tests.support.compare import assert_rows_match, index_by_key
from tests.support.model import group_by_key, map_zone_fields


def latest_updates(model):
    keyed_updates = (
        update for update in model.zone_updates if update["geoid"] is not None
    )
    sorted_updates = sorted(
        keyed_updates,
        key=lambda u: (u["fetched_at"], u["response_id"], u["feature_no"]),
    )
    return index_by_key(sorted_updates, "geoid")


def test_upsert_zones(run, model):
    expected = {
        geoid: {
            **zone,
            **map_zone_fields(zone),
            "merge_action": "kept",
            "response_id": None,
        }
        for geoid, zone in model.unique_zones.items()
    }
    for geoid, update in latest_updates(model).items():
        expected[geoid] = {
            **update,
            "merge_action": "replaced" if geoid in expected else "inserted",
        }
    assert_rows_match(run(changes.upsert_zones), expected.values())


def test_boundary_crosswalk(run, model):
    overlaps = []
    for new_zone in model.valid(latest_updates(model).values()):
        for old_zone, overlap_sqm in model.zones.overlaps(new_zone):
            population = model.attributes.get(old_zone["geoid"], {}).get("total_pop")
            share = overlap_sqm / old_zone["area_sqm"]
            overlaps.append(
                {
                    "old_geoid": old_zone["geoid"],
                    "new_geoid": new_zone["geoid"],
                    "shared_sqm": overlap_sqm,
                    "old_share": share,
                    "moved_pop": (
                        None
                        if population is None or population < 0
                        else share * population
                    ),
                }
            )
    expected = [pair for pair in overlaps if pair["shared_sqm"] > 1]
    assert_rows_match(run(changes.boundary_crosswalk), expected, rel=1e-8)


def test_refresh_access_matches_full_recompute_on_edited_features(run, model):
    key_cols = "element", "id"
    existing = index_by_key(model.latest(model.features), *key_cols)
    edits = sorted(
        model.read_features("feature_edits"), key=lambda e: (e["version"], e["edit_id"])
    )
    applied_edits = {
        key: edit
        for key, edit in index_by_key(edits, *key_cols).items()
        if key not in existing or existing[key]["version"] < edit["version"]
    }
    features = [
        f for f in model.features if (f["element"], f["id"]) not in applied_edits
    ]
    features += [
        edit for edit in applied_edits.values() if edit["edit_type"] != "delete"
    ]
    parks = model.valid(model.select_parks(features))
    expected = [
        model.rate(tract | model.measure(tract, parks))
        | {"previous_tier": tract["access_tier"]}
        for tract in model.access
    ]
    assert_rows_match(run(changes.refresh_access), expected, slack=1e-5)


def test_stream_stale_zones(run, model):
    edits = index_by_key(
        model.in_degrees(model.read_features("feature_edits")), "edit_id"
    ).values()
    park_edits = model.valid(
        edit
        for edit in edits
        if edit["edit_type"] != "delete"
        and edit["tags"].get("leisure") in ("park", "recreation_ground")
    )
    matches = (
        {**edit, "geoid": z["geoid"]}
        for edit in park_edits
        for z in model.zones.meeting(edit)
    )
    expected = [
        {
            "geoid": geoid,
            "edit_count": len(zone_edits),
            "park_count": len(index_by_key(zone_edits, "element", "id")),
            "first_edited_at": min(edit["edited_at"] for edit in zone_edits),
            "last_edited_at": max(edit["edited_at"] for edit in zone_edits),
        }
        for geoid, zone_edits in group_by_key(matches, lambda row: row["geoid"]).items()
    ]
    assert_rows_match(run(changes.stream_stale_zones), expected)
