"""Scenario analysis: rerun the study with different parks, boundaries or survey years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.analysis.scopes import with_county_id
from greensward.functions.sql import extend, summarize
from greensward.operators.blocks import BlockedLayer, block_layer
from greensward.operators.columns import with_per_capita
from greensward.operators.overlay import intersects_join
from greensward.operators.shapes import keep_valid, with_centroid
from greensward.plans.access import (
    AVAILABILITY,
    PROXIMITY,
    classify_access,
    measure_zones,
    rate_zones,
)
from greensward.plans.settings import Thresholds
from greensward.runtime import materialize

# Values of the access tag that mark a park as closed to the public.
RESTRICTED_ACCESS_VALUES = ("private", "no", "customers")
NOT_RATED = "Not Rated"


def compute_public_park_tiers(
    access: DataFrame,
    parks: DataFrame,
    thresholds: Thresholds = Thresholds(),
    zones_with_centroids: DataFrame | None = None,
) -> DataFrame:
    """Compute each tract's measures and ``public_tier`` using only public parks.

    If the originally rated zones are passed as ``zones_with_centroids``, ``access`` needs no
    geometry column.
    """
    public_parks = keep_valid(parks).where(
        f"coalesce(lower(trim(access)) NOT IN {RESTRICTED_ACCESS_VALUES}, true)"
    )
    tracts = _prepare_zones_for_rating(access, zones_with_centroids)
    rated = rate_zones(tracts, block_layer(public_parks, ["park_id"]), thresholds)
    return _with_original_tier(rated, access).selectExpr(
        "geoid",
        "intersecting_park_count",
        AVAILABILITY,
        "nearest_park_id",
        PROXIMITY,
        "original_tier AS access_tier",
        "access_tier AS public_tier",
    )


def run_county_studies(
    access: DataFrame,
    parks: DataFrame,
    places: DataFrame,
    thresholds: Thresholds = Thresholds(),
    zones_with_centroids: DataFrame | None = None,
) -> DataFrame:
    """Rate each county's tracts independently, using only the parks that intersect the county.

    All counties are processed in one job by including the county in every join key.
    If the originally rated zones are passed as ``zones_with_centroids``, ``access`` needs no
    geometry column.
    """
    counties = places.where("county IS NOT NULL").selectExpr(
        "place_id", "concat(state, county) AS county_id", "geometry"
    )
    valid_parks = keep_valid(parks).select("park_id", "geometry")
    boundaries = block_layer(counties, ["place_id"], ["county_id"])
    matches = intersects_join(valid_parks, boundaries, is_stored=True)
    county_parks = (
        matches.select("county_id", "park_id").distinct().join(valid_parks, "park_id")
    )
    rated = rate_zones(
        with_county_id(_prepare_zones_for_rating(access, zones_with_centroids)),
        block_layer(county_parks, ["park_id"], scope=["county_id"]),
        thresholds,
    )
    return _with_original_tier(rated, access).selectExpr(
        "geoid",
        "county_id",
        AVAILABILITY,
        "nearest_park_id",
        PROXIMITY,
        "access_tier",
        "access_tier != original_tier AS tier_differs",
    )


def compute_tier_transitions(
    zones: DataFrame,
    yearly_attributes: DataFrame,
    parks: BlockedLayer,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count tier transitions between consecutive survey years. ``zones`` must be deduplicated.

    Only populations differ between years, so the spatial measures are computed once and reused.
    """
    measured = measure_zones(
        materialize(with_centroid(zones.select("geoid", "geometry"))), parks
    )
    population = materialize(
        yearly_attributes.select("geoid", "survey_year", "total_pop")
    )
    years = population.agg(F.sort_array(F.collect_set("survey_year"))).scalar()
    histories = summarize(
        population,
        ["geoid"],
        history="map_from_entries(collect_list((survey_year, total_pop)))",
    )
    transitions = (
        measured.join(histories, "geoid", "left")
        .withColumn("years", years)
        .selectExpr("*", "posexplode(years) AS (year_no, to_year)")
        .where("year_no > 0")
        .transform(extend, from_year="get(years, year_no - 1)")
    )
    for side in ("from", "to"):
        transitions = (
            extend(
                transitions, **{f"{side}_pop": f"try_element_at(history, {side}_year)"}
            )
            .transform(with_per_capita, "park_area_sqm", f"{side}_pop", AVAILABILITY)
            .transform(classify_access, thresholds, "tier")
            .transform(
                extend, **{f"{side}_tier": f"IF({side}_pop > 0, tier, '{NOT_RATED}')"}
            )
            .drop("tier")
        )
    return summarize(
        transitions,
        ["from_year", "to_year", "from_tier", "to_tier"],
        tract_count="count(*)",
        population_change="sum(IF(from_pop > 0 AND to_pop > 0, to_pop - from_pop, NULL))",
    )


def _prepare_zones_for_rating(
    access: DataFrame, zones_with_centroids: DataFrame | None
) -> DataFrame:
    if zones_with_centroids is not None:
        return zones_with_centroids
    return materialize(with_centroid(access.select("geoid", "total_pop", "geometry")))


def _with_original_tier(rated: DataFrame, access: DataFrame) -> DataFrame:
    tiers = access.selectExpr("geoid AS _tract", "access_tier AS original_tier")
    return rated.join(tiers, F.expr("geoid <=> _tract"))
