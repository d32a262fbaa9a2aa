"""Build the access table: park area per capita, distance to the nearest park and access tier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.functions.sql import Sql, as_sql, extend, summarize
from greensward.operators.blocks import BlockedLayer, block_layer
from greensward.operators.columns import existing_columns, with_per_capita
from greensward.operators.overlay import overlay_areas
from greensward.operators.packing import packed, match_packing, unpacked
from greensward.operators.proximity import nearest_join
from greensward.operators.shapes import keep_valid, with_centroid
from greensward.plans.attributes import NUMERIC_COLUMNS
from greensward.plans.settings import (
    HIGH,
    LOW,
    LOW_TIERS,
    MODERATE,
    VERY_LOW,
    Thresholds,
)
from greensward.runtime import run_concurrently, materialize

AVAILABILITY = "park_sqm_per_capita"
PROXIMITY = "nearest_park_distance_m"
ACCESS_MEASURES = (AVAILABILITY, PROXIMITY)
SOCIAL_MEASURES = ("med_income", "pct_renter")
HAS_LOW_ACCESS = f"access_tier IN {LOW_TIERS}"

RESIDENT_COLUMNS = ("geoid", "tract_name", *NUMERIC_COLUMNS, "tract_data_status")
ACCESS_COLUMNS = (
    *RESIDENT_COLUMNS,
    "intersecting_park_count",
    "park_area_sqm",
    AVAILABILITY,
    "nearest_park_id",
    "nearest_park_name",
    PROXIMITY,
    "access_tier",
)

_LOCATION_COLUMNS = ("geometry_status", "lon", "lat")


def zone_access(
    zones: DataFrame, parks: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the access table, with geometry, for the enriched ``zones`` that are populated."""
    with_centroids, park_index = run_concurrently(
        zones.sparkSession, lambda: locate_zones(zones), lambda: block_parks(parks)
    )
    return rate_zones(with_centroids, park_index, thresholds).select(
        *ACCESS_COLUMNS, "geometry"
    )


def populated_zones(zones: DataFrame) -> DataFrame:
    """Return the zones to classify: all populated zones, including those with missing income."""
    location_cols = existing_columns(zones, _LOCATION_COLUMNS)
    return zones.where("has_population").select(
        *RESIDENT_COLUMNS, *location_cols, "geometry"
    )


def locate_zones(zones: DataFrame, pack: bool = False) -> DataFrame:
    """Return the populated zones with geometry status and centroid, materialized for reuse.

    If ``pack`` is set, geometries are materialized and returned packed. A stored table that already
    has geometry status and centroids is used as is.
    """
    populated = populated_zones(zones)
    if set(_LOCATION_COLUMNS) <= set(populated.columns):
        return populated
    with_centroids = with_centroid(populated)
    return materialize(packed(with_centroids) if pack else with_centroids)


def block_parks(parks: DataFrame) -> BlockedLayer:
    """Index the valid parks for spatial joins, keeping ``park_id`` and ``park_name``."""
    valid_parks = keep_valid(parks).withColumnRenamed("name", "park_name")
    return block_layer(valid_parks, ["park_id"], ["park_name"])


def rate_zones(
    zones: DataFrame, parks: BlockedLayer, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add both access metrics and the access tier to zones prepared by ``locate_zones``."""
    metrics = measure_zones(zones, parks)
    with_availability = with_per_capita(
        metrics, "park_area_sqm", "total_pop", AVAILABILITY
    )
    return classify_access(with_availability, thresholds)


def measure_zones(zones: DataFrame, parks: BlockedLayer) -> DataFrame:
    """Add the spatial metrics: each zone's park coverage and the park nearest to its centroid.

    The nearest park is selected by distance in degrees, then measured in metres. It is identified
    by the columns of ``parks``, prefixed with ``nearest_``.
    """
    valid_zones = keep_valid(zones)
    key_cols = ["geoid", *parks.scope]

    def compute_coverage() -> DataFrame:
        geometries = unpacked(valid_zones.select(*key_cols, "geometry"))
        overlaps = overlay_areas(geometries, parks.keys_only(), is_stored=True)
        return materialize(coverage_by_zone(overlaps))

    def find_nearest() -> DataFrame:
        nearest = nearest_join(valid_zones.select(*key_cols, "lon", "lat"), parks)
        park_cols = (f"{name} AS nearest_{name}" for name in parks.columns)
        distance_cols = (
            "planar_degrees AS nearest_degrees",
            f"distance_m AS {PROXIMITY}",
        )
        return materialize(nearest.selectExpr("geoid", *park_cols, *distance_cols))

    return assemble_metrics(
        zones, *run_concurrently(zones.sparkSession, compute_coverage, find_nearest)
    )


def coverage_by_zone(overlaps: DataFrame) -> DataFrame:
    """Aggregate park count and clipped area per zone. Overlapping park area is double-counted."""
    return summarize(
        overlaps,
        ["geoid"],
        intersecting_park_count="count(*)",
        park_area_sqm="sum(shared_sqm)",
    )


def assemble_metrics(
    zones: DataFrame, coverage: DataFrame, nearest: DataFrame
) -> DataFrame:
    """Left join both metrics to zones. Missing coverage is zero; a missing nearest park is null."""
    joined = (
        packed(zones).join(coverage, "geoid", "left").join(nearest, "geoid", "left")
    )
    return match_packing(joined, zones).fillna(
        0, ["intersecting_park_count", "park_area_sqm"]
    )


def access_tier(thresholds: Thresholds = Thresholds()) -> Sql:
    """Build the tier expression. Comparisons with a null distance or threshold count as false."""
    low, high, near, far = map(as_sql, thresholds)
    return f"""CASE
        WHEN {AVAILABILITY} >= {high} AND {PROXIMITY} <= {near} THEN '{HIGH}'
        WHEN {AVAILABILITY} < {low} AND {PROXIMITY} > {far} THEN '{VERY_LOW}'
        WHEN {AVAILABILITY} < {low} OR {PROXIMITY} > {far} THEN '{LOW}'
        ELSE '{MODERATE}' END"""


def classify_access(
    measured: DataFrame,
    thresholds: Thresholds = Thresholds(),
    name: str = "access_tier",
) -> DataFrame:
    """Add the access tier as the column ``name``."""
    return extend(measured, **{name: access_tier(thresholds)})
