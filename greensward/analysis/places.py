"""Access metrics for study areas, whose boundaries may cut across tracts and overlap each other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.analysis.boundaries import SLIVER_THRESHOLD_SQM
from greensward.errors import Split
from greensward.functions.sql import extend, number, summarize
from greensward.operators.blocks import block_layer
from greensward.operators.overlay import overlay_areas
from greensward.operators.shapes import keep_valid, with_area_sqm, with_validity
from greensward.plans.access import AVAILABILITY, HAS_LOW_ACCESS, PROXIMITY
from greensward.runtime import materialize


def compute_place_access(
    places: DataFrame, access: DataFrame, parks: DataFrame
) -> Split:
    """Compute population, park and access metrics per place, rejecting any with no valid boundary.

    A tract's population is apportioned by the share of its area that lies inside the place.
    """
    reason = "IF(geometry_status = 'valid', NULL, concat(geometry_status, '_boundary'))"
    validated = materialize(with_validity(places.select("place_id", "geometry")))
    valid_places, rejected = Split.by_reason(
        extend(validated, reason=reason), ["place_id"]
    )
    boundaries = block_layer(valid_places, ["place_id"])

    def compute_overlaps(layer: DataFrame) -> DataFrame:
        overlaps = overlay_areas(layer, boundaries, is_stored=True)
        return overlaps.where(f"shared_sqm > {number(SLIVER_THRESHOLD_SQM)}")

    tracts = keep_valid(with_area_sqm(access)).select(
        "geoid", "total_pop", PROXIMITY, "access_tier", "area_sqm", "geometry"
    )
    pop_stats = summarize(
        extend(compute_overlaps(tracts), people="total_pop * shared_sqm / area_sqm"),
        ["place_id"],
        tract_count="count(*)",
        population="sum(people)",
        mean_distance_m=f"""try_divide(
            sum(people * {PROXIMITY}), sum(IF({PROXIMITY} IS NULL, 0D, people)))""",
        low_access_share=f"try_divide(sum(IF({HAS_LOW_ACCESS}, people, 0D)), sum(people))",
    )
    park_stats = summarize(
        compute_overlaps(keep_valid(parks).select("park_id", "geometry")),
        ["place_id"],
        park_count="count(*)",
        park_area_sqm="sum(shared_sqm)",
    )
    total_cols = ["tract_count", "population", "park_count", "park_area_sqm"]
    metrics = valid_places.join(pop_stats, "place_id", "left").join(
        park_stats, "place_id", "left"
    )
    per_capita = f"try_divide(park_area_sqm, population) AS {AVAILABILITY}"
    columns = [
        "place_id",
        *total_cols,
        per_capita,
        "mean_distance_m",
        "low_access_share",
    ]
    return Split(metrics.fillna(0, total_cols).selectExpr(*columns), rejected)
