"""Spatial autocorrelation and clustering. ``adjacency`` comes from ``build_zone_adjacency``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.analysis.scopes import with_county_id, explode_by_scope
from greensward.functions.sql import extend, summarize
from greensward.operators.blocks import block_layer
from greensward.operators.components import connected_components
from greensward.operators.overlay import relate_self_join
from greensward.operators.shapes import keep_valid
from greensward.plans.access import ACCESS_MEASURES, HAS_LOW_ACCESS, PROXIMITY
from greensward.plans.settings import VERY_LOW
from greensward.runtime import materialize

CLUSTER_MEASURES = (*ACCESS_MEASURES, "med_income")

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def build_zone_adjacency(zones: DataFrame) -> DataFrame:
    """Return all pairs of intersecting valid zones in both directions, with ``contact`` type."""
    valid_zones = materialize(keep_valid(zones).select("geoid", "geometry"))
    edges_expr = (
        "stack(2, geoid_a, geoid_b, geoid_b, geoid_a) AS (geoid, neighbor_geoid)"
    )
    return relate_self_join(block_layer(valid_zones, ["geoid"])).selectExpr(
        edges_expr, "contact"
    )


def morans_i(access: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute Moran's I with row-standardised weights for each measure, nationally and by state."""
    tracts = access.select("geoid", *CLUSTER_MEASURES)
    neighbours = tracts.toDF(*(f"neighbor_{name}" for name in tracts.columns))
    stack_args = ", ".join(
        f"'{name}', {name}, neighbor_{name}" for name in CLUSTER_MEASURES
    )
    edges = (
        explode_by_scope(
            adjacency.join(neighbours, "neighbor_geoid").join(tracts, "geoid")
        )
        .where("scope IN ('all', substring(neighbor_geoid, 1, 2))")
        .selectExpr(
            "*",
            f"stack({len(CLUSTER_MEASURES)}, {stack_args}) AS (measure, own, other)",
        )
        .dropna(subset=["own", "other"])
    )
    group_cols = ["scope", "measure"]
    spatial_lags = summarize(edges, [*group_cols, "geoid", "own"], around="avg(other)")
    # Deviations sum to zero, so I is the regression slope of the spatial lag on the tract's value.
    is_defined = "count(*) >= 3 AND min(own) < max(own)"
    stats = summarize(
        spatial_lags,
        group_cols,
        tract_count="count(*)",
        morans_i=f"IF({is_defined}, try_divide(covar_pop(own, around), var_pop(own)), NULL)",
        expected_i=f"IF({is_defined}, try_divide(-1, count(*) - 1), NULL)",
    )
    scopes = explode_by_scope(access).select("scope").distinct()
    all_groups = extend(scopes, measure=f"explode(array{CLUSTER_MEASURES})")
    return all_groups.join(stats, group_cols, "left").fillna(0, "tract_count")


def compute_getis_ord_hotspots(access: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of each tract's park distance within its county."""
    tracts = with_county_id(
        access.selectExpr("geoid", f"{PROXIMITY} AS x").dropna(subset="x")
    )
    neighbours = with_county_id(adjacency).join(
        tracts.withColumnRenamed("geoid", "neighbor_geoid"),
        ["neighbor_geoid", "county_id"],
    )
    neighbour_totals = summarize(
        neighbours, ["geoid"], others="count(*)", others_x="sum(x)"
    )
    county_stats = summarize(
        tracts,
        ["county_id"],
        n="count(*)",
        mean="avg(x)",
        deviation="IF(min(x) < max(x), stddev_pop(x), NULL)",
    )
    scored = extend(
        tracts.join(neighbour_totals, "geoid", "left").join(county_stats, "county_id"),
        window_size="1 + coalesce(others, 0)",
        excess="x + coalesce(others_x, 0) - window_size * mean",
        spread="deviation * sqrt(try_divide(window_size * (n - window_size), n - 1))",
        gi_z="try_divide(excess, spread)",
        spot=f"""CASE WHEN gi_z >= {SIGNIFICANT_Z} THEN 'hot'
            WHEN gi_z <= -{SIGNIFICANT_Z} THEN 'cold' ELSE 'neither' END""",
    )
    return scored.select("geoid", "window_size", "gi_z", "spot")


def find_low_access_regions(access: DataFrame) -> DataFrame:
    """Group low-access tracts into connected regions, ignoring corner-only contact."""
    tracts = access.where(HAS_LOW_ACCESS)
    edges = build_zone_adjacency(tracts).where(
        "contact != 'corner' AND geoid < neighbor_geoid"
    )
    nodes = tracts.select("geoid", "total_pop", "access_tier")
    members = connected_components(nodes, "geoid", edges.drop("contact"), "region_id")
    regions = summarize(
        members,
        ["region_id"],
        tract_count="count(*)",
        population="sum(total_pop)",
        very_low_count=f"count_if(access_tier = '{VERY_LOW}')",
    )
    return members.join(regions, "region_id").select("geoid", *regions.columns)
