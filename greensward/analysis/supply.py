"""Park supply metrics that supplement the two measures used to assign access tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.analysis.parks import get_valid_parks_with_area
from greensward.functions.sql import summarize
from greensward.operators.blocks import BlockedLayer, block_layer
from greensward.operators.dissolve import covered_areas
from greensward.operators.proximity import nearest_join, within_distance
from greensward.operators.reach import share_within_reach
from greensward.operators.shapes import keep_valid, with_area_sqm, with_centroid
from greensward.plans.access import PROXIMITY
from greensward.plans.settings import Thresholds
from greensward.runtime import materialize

CATCHMENT_RADIUS_M = Thresholds().far_distance_m


def find_nearest_parks_geodesic(
    centroids: DataFrame, parks: BlockedLayer, k: int = 3
) -> DataFrame:
    """Find each centroid's ``k`` nearest parks by geodesic distance and flag the planar nearest."""
    park_layer = parks.keys_only()
    planar_nearest = nearest_join(centroids, park_layer).selectExpr(
        "geoid", "park_id AS planar_id"
    )
    return (
        nearest_join(centroids, park_layer, "geodesic", k)
        .join(planar_nearest, "geoid")
        .selectExpr(
            "geoid",
            "rank AS park_rank",
            "park_id",
            "distance_m",
            "park_id = planar_id AS is_planar_choice",
        )
    )


def compute_park_catchments(access: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute each valid park's nearest-park catchment population and area per person."""
    catchment_stats = summarize(
        access.withColumnRenamed("nearest_park_id", "park_id"),
        ["park_id"],
        tract_count="count(*)",
        population="sum(total_pop)",
        max_distance_m=f"max({PROXIMITY})",
    )
    return (
        get_valid_parks_with_area(parks)
        .join(catchment_stats, "park_id", "left")
        .selectExpr(
            "park_id",
            "coalesce(tract_count, 0) AS tract_count",
            "coalesce(population, 0) AS population",
            "try_divide(area_sqm, population) AS sqm_per_person",
            "max_distance_m",
        )
    )


def find_parks_within_distance(
    zones: DataFrame, parks: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Join each zone to all parks within ``radius_m`` of its centroid, with their full areas."""
    parks_with_area = get_valid_parks_with_area(parks).withColumnRenamed(
        "area_sqm", "park_sqm"
    )
    centroids = with_centroid(zones).select("geoid", "lon", "lat")
    pairs = within_distance(
        centroids, block_layer(parks_with_area, ["park_id"], ["park_sqm"]), radius_m
    )
    return pairs.select("geoid", "park_id", "distance_m", "park_sqm")


def compute_shared_park_supply(
    access: DataFrame, parks: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Compute park area per capita, dividing each park among the population within ``radius_m``.

    This is the two-step floating catchment area (2SFCA) method (Luo and Wang, 2003).
    """
    population = access.select("geoid", "total_pop")
    pairs = materialize(
        find_parks_within_distance(access, parks, radius_m).join(population, "geoid")
    )
    supply_ratios = summarize(
        pairs, ["park_id"], supply="max(park_sqm) / sum(total_pop)"
    )
    tract_supply = summarize(
        pairs.join(supply_ratios, "park_id"),
        ["geoid"],
        reachable_parks="count(*)",
        shared_sqm_per_capita="sum(supply)",
    )
    return population.join(tract_supply, "geoid", "left").fillna(
        0, tract_supply.columns[1:]
    )


def compute_dissolved_coverage(zones: DataFrame, parks: DataFrame) -> DataFrame:
    """Compute each valid zone's park area, both as a plain sum and with overlaps dissolved."""
    zones_with_area = materialize(
        with_area_sqm(keep_valid(zones)).select("geoid", "area_sqm", "geometry")
    )
    areas = covered_areas(zones_with_area, "geoid", keep_valid(parks), "park_id")
    return (
        zones_with_area.join(areas, "geoid", "left")
        .fillna(0, ["summed_sqm", "covered_sqm"])
        .selectExpr(
            *areas.columns, "try_divide(covered_sqm, area_sqm) AS covered_share"
        )
    )


def compute_park_buffer_coverage(
    tracts: DataFrame, parks: BlockedLayer, radius_m: float = CATCHMENT_RADIUS_M
) -> DataFrame:
    """Compute the area share and prorated population within ``radius_m`` of a park per valid tract."""
    shares = share_within_reach(keep_valid(tracts), "geoid", parks, radius_m)
    return tracts.join(shares, "geoid").selectExpr(
        "geoid",
        "total_pop",
        "covered_share",
        "covered_share * total_pop AS covered_pop",
    )
