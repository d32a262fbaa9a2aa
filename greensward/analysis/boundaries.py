"""Analysis of tract and study-area boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.analysis.scopes import with_county_id
from greensward.functions.geometry import hole_count, polygon_count, position_count
from greensward.functions.sql import extend, number, summarize
from greensward.operators.blocks import block_layer
from greensward.operators.dissolve import dissolve
from greensward.operators.overlay import intersects_join, overlay_areas
from greensward.operators.shapes import keep_valid, with_area_sqm, with_measures
from greensward.operators.simplify import simplify_polygons
from greensward.plans.amenities import FEATURE_KEY, current_features
from greensward.runtime import materialize

# Overlaps of old and new tracts up to this area are slivers caused by slightly shifted borders.
SLIVER_THRESHOLD_SQM = 1


def compute_zone_measures(zones: DataFrame) -> DataFrame:
    """Compute each valid zone's centroid, area and ratio of computed to declared area."""
    declared_area = "(double(area_land_m2_raw) + area_water_m2_raw)"
    return keep_valid(with_measures(zones, "lon", "lat", "area_sqm")).selectExpr(
        "geoid",
        "lon AS centroid_lon",
        "lat AS centroid_lat",
        "area_sqm",
        f"IF({declared_area} > 0, area_sqm / {declared_area}, NULL) AS declared_ratio",
    )


def dissolve_zones_by_county(zones: DataFrame) -> DataFrame:
    """Dissolve valid zones into one geometry per county. Gaps in the layer become holes."""
    tracts = materialize(
        with_county_id(keep_valid(zones)).select("county_id", "geometry")
    )
    counts = summarize(tracts, ["county_id"], tract_count="count(*)")
    return counts.join(
        with_area_sqm(dissolve(tracts, ["county_id"])), "county_id"
    ).selectExpr(
        *counts.columns,
        f"{polygon_count()} AS polygon_count",
        f"{hole_count()} AS hole_count",
        "area_sqm",
        "geometry",
    )


def simplify_zones(zones: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Simplify valid zones for a web map and report vertex counts before and after."""
    valid_zones = materialize(keep_valid(zones).select("geoid", "geometry"))
    counts_before = valid_zones.selectExpr(
        "geoid", f"{position_count()} AS positions_before"
    )
    return counts_before.join(
        simplify_polygons(valid_zones, "geoid", tolerance_m), "geoid"
    ).selectExpr(
        "geoid",
        f"{polygon_count()} AS polygon_count",
        f"{hole_count()} AS hole_count",
        "positions_before",
        f"{position_count()} AS positions_after",
        "geometry",
    )


def build_boundary_crosswalk(
    old_zones: DataFrame, new_zones: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Apportion each valid old zone's area and population to the valid new zones it overlaps."""
    sources = with_area_sqm(keep_valid(old_zones)).select(
        "geoid", "area_sqm", "geometry"
    )
    targets = materialize(
        keep_valid(new_zones).selectExpr("geoid AS new_geoid", "geometry")
    )
    overlaps = overlay_areas(sources, block_layer(targets, ["new_geoid"]))
    population = attributes.where("total_pop >= 0").select("geoid", "total_pop")
    return (
        overlaps.where(f"shared_sqm > {number(SLIVER_THRESHOLD_SQM)}")
        .join(population, "geoid", "left")
        .selectExpr(
            "geoid AS old_geoid",
            "new_geoid",
            "shared_sqm",
            "shared_sqm / area_sqm AS old_share",
            "old_share * total_pop AS moved_pop",
        )
    )


def join_features_to_places(features: DataFrame, places: DataFrame) -> DataFrame:
    """Join each place that has a valid boundary to the raw features that intersect it.

    ``was_downloaded`` indicates whether the feature was in that place's own download.
    """
    usable_features = current_features(features).where("geometry_status != 'invalid'")
    shapes = usable_features.selectExpr(
        *FEATURE_KEY, "geometry.kind AS geometry_kind", "geometry"
    )
    valid_places = materialize(keep_valid(places).select("place_id", "geometry"))
    matches = intersects_join(shapes, block_layer(valid_places, ["place_id"]))
    join_keys = ["place_id", *FEATURE_KEY]
    downloaded = extend(features.select(*join_keys).distinct(), was_downloaded="true")
    return matches.join(downloaded, join_keys, "left").fillna(False, "was_downloaded")
