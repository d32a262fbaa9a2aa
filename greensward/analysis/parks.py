"""Park-level analysis. Measures are computed for valid parks only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.geometry import bounds_columns, hole_count, polygon_count
from greensward.functions.sql import extend, number, summarize
from greensward.operators.blocks import BlockedLayer, block_layer
from greensward.operators.dissolve import SHAPE_PRINT, distinct_shapes, repair_polygons
from greensward.operators.ordering import with_running_totals
from greensward.operators.overlay import (
    intersects_join,
    relate_self_join,
    touching_groups,
)
from greensward.operators.shapes import keep_valid, with_area_sqm, with_validity
from greensward.operators.tags import has_any_tag
from greensward.plans.amenities import PARK_KEY
from greensward.runtime import materialize

# Tags that identify each facility type.
FACILITY_TAGS = {
    "playgrounds": {"leisure": ["playground"]},
    "toilets": {"amenity": ["toilets"]},
    "drinking_water": {"amenity": ["drinking_water"]},
    "seats": {"amenity": ["bench"], "leisure": ["picnic_table"]},
}


def get_valid_parks_with_area(parks: DataFrame) -> DataFrame:
    """Return the valid parks with an ``area_sqm`` column."""
    return with_area_sqm(keep_valid(parks))


def compute_park_measures(parks: DataFrame) -> DataFrame:
    """Compute each park's area, polygon count, hole count and bounding box."""
    return get_valid_parks_with_area(parks).selectExpr(
        "park_id",
        *PARK_KEY,
        "area_sqm",
        f"{polygon_count()} AS polygon_count",
        f"{hole_count()} AS hole_count",
        *bounds_columns(),
    )


def profile_park_tags(parks: DataFrame) -> DataFrame:
    """Count tag values across all parks and rank them by frequency within each tag."""
    flagged_parks = extend(parks, has_name="IF(name IS NULL, 'no', 'yes')")
    tags = ["leisure", "access", "operator", "landuse", "has_name"]
    tag_values = flagged_parks.unpivot([], tags, "tag", "tag_value")
    ranked = with_running_totals(
        summarize(tag_values, ["tag", "tag_value"], park_count="count(*)"),
        ["tag"],
        [F.desc("park_count"), F.asc_nulls_last("tag_value")],
        {"values": "1", "parks": "park_count"},
    )
    return ranked.selectExpr(
        "tag",
        "values_before + 1 AS value_rank",
        "tag_value",
        "park_count",
        "park_count / parks_total AS share",
    )


def repair_parks(parks: DataFrame) -> DataFrame:
    """Return the invalid parks with their repaired ``geometry`` and recovered area."""
    invalid_parks = with_validity(parks).where("geometry_status = 'invalid'")
    return with_area_sqm(repair_polygons(invalid_parks)).selectExpr(
        "park_id",
        "geometry IS NOT NULL AS is_repaired",
        "coalesce(area_sqm, 0D) AS area_sqm",
        "geometry",
    )


def find_duplicate_parks(parks: DataFrame, min_iou: float = 0.9) -> DataFrame:
    """Find pairs of parks whose intersection over union (IoU) is at least ``min_iou``.

    Geometries are deduplicated first, so each is overlaid once however many parks share it.
    """
    members, unique_shapes = _group_parks_by_shape(parks)
    # IoU cannot exceed the ratio of the two areas, which prunes most pairs before the overlay.
    area_filter = f"""least(area_sqm_a, area_sqm_b)
        >= {number(min_iou * (1 - 1e-9))} * greatest(area_sqm_a, area_sqm_b)"""
    iou = "least(1D, try_divide(shared_sqm, area_sqm_a + area_sqm_b - shared_sqm))"
    overlaps = relate_self_join(
        block_layer(unique_shapes, ["park_id"], ["area_sqm"]), area_filter
    ).selectExpr(
        "park_id_a AS shape_a",
        "park_id_b AS shape_b",
        "shared_sqm",
        f"{iou} AS overlap_ratio",
    )
    exact_matches = unique_shapes.where("copies > 1").selectExpr(
        "park_id", "park_id", "area_sqm", "1D"
    )
    pairs = overlaps.union(exact_matches).where(F.col("overlap_ratio") >= min_iou)
    for side in "ab":
        aliases = f"shape AS shape_{side}", f"park_id AS {side}", f"name AS name_{side}"
        pairs = pairs.join(members.selectExpr(*aliases), f"shape_{side}")
    return pairs.where("shape_a != shape_b OR a < b").selectExpr(
        "least(a, b) AS park_id_a",
        "greatest(a, b) AS park_id_b",
        "shared_sqm",
        "overlap_ratio",
        "name_a = name_b AS same_name",
    )


def find_park_complexes(parks: DataFrame) -> DataFrame:
    """Assign each park to a complex: a connected component of touching parks."""
    members, unique_shapes = _group_parks_by_shape(parks)
    components = touching_groups(block_layer(unique_shapes, ["park_id"]), "complex_id")
    members = materialize(
        members.join(components.withColumnRenamed("park_id", "shape"), "shape")
    )
    complexes = summarize(
        members, ["complex_id"], park_count="count(*)", summed_sqm="sum(area_sqm)"
    )
    return members.join(complexes, "complex_id").select("park_id", *complexes.columns)


def count_park_facilities(parks: BlockedLayer, points: DataFrame) -> DataFrame:
    """Count the tagged ``points`` that intersect each park, in total and by facility type."""
    flags = (has_any_tag(tags).alias(name) for name, tags in FACILITY_TAGS.items())
    counts = summarize(
        intersects_join(points.select("geometry", *flags), parks.keys_only()),
        ["park_id"],
        point_count="count(*)",
        **{name: f"count_if({name})" for name in FACILITY_TAGS},
    )
    return parks.shapes.select("park_id").join(counts, "park_id", "left").fillna(0)


def _group_parks_by_shape(parks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid parks and their deduplicated geometries.

    Each park's ``shape`` column holds the ID of the first park with the same geometry.
    """
    valid_parks = materialize(
        get_valid_parks_with_area(parks).select(
            "park_id", "name", "area_sqm", "geometry"
        )
    )
    unique_shapes = materialize(distinct_shapes(valid_parks, "park_id", ["area_sqm"]))
    canonical_ids = unique_shapes.selectExpr("_print", "park_id AS shape")
    members = extend(valid_parks, _print=SHAPE_PRINT).join(canonical_ids, "_print")
    return members.select("park_id", "name", "area_sqm", "shape"), unique_shapes
