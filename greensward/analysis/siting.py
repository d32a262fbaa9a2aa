"""Site selection for new parks, to reduce population-weighted distance to the nearest park."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.analysis.scopes import with_county_id
from greensward.functions.ellipsoid import MAX_DEGREE_LENGTH_M, to_ecef
from greensward.functions.geometry import make_point
from greensward.functions.sql import extend, number, summarize, union_all
from greensward.operators.blocks import BlockedLayer, block_layer
from greensward.operators.distance import with_distance_m
from greensward.operators.keys import JoinSide
from greensward.operators.ordering import first_per_key
from greensward.operators.shapes import with_centroid
from greensward.plans.access import PROXIMITY
from greensward.runtime import materialize, save_and_reload, repartition_for_compute


def site_new_parks(access: DataFrame, max_sites: int = 5) -> DataFrame:
    """Greedily select up to ``max_sites`` tract centroids per county by person-metres saved.

    A site only benefits a tract if it is closer than the tract's current nearest park, and only
    potentially optimal sites are joined to tracts. Each iteration selects the next site for all
    counties at once. ``access`` must have either geometry or centroids as ``lon`` and ``lat``.
    """
    eligible = access.dropna(subset=PROXIMITY)
    tracts = materialize(
        with_county_id(
            with_centroid(eligible) if "geometry" in eligible.columns else eligible
        ).selectExpr(
            "county_id", "geoid", "total_pop", "lon", "lat", f"{PROXIMITY} AS way_m"
        )
    )
    centroids = tracts.selectExpr("county_id", "geoid AS site", "lon AS x", "lat AS y")
    points = extend(centroids, geometry=make_point("x", "y"))
    sites = block_layer(points, ["site"], ["x", "y"], scope=["county_id"])
    selected_sites = []
    for iteration in range(1, max_sites + 1):
        pairs = _find_candidate_pairs(tracts, sites)
        best_sites = materialize(
            _select_best_sites(pairs).join(centroids, ["county_id", "site"])
        )
        selected_sites.append(extend(best_sites, pick_no=str(iteration)))
        if iteration < max_sites:
            tracts = save_and_reload(_update_park_distances(tracts, best_sites))
    return union_all(selected_sites).selectExpr(
        "county_id",
        "pick_no",
        "site AS geoid",
        "double(gain) AS person_metres_saved",
        "people_helped",
    )


def _select_best_sites(pairs: DataFrame) -> DataFrame:
    gains = summarize(
        pairs.where("distance_m < way_m"),
        ["county_id", "site"],
        # Decimal sums are order-independent, so equal gains tie exactly.
        gain="sum(CAST(total_pop * (way_m - distance_m) AS decimal(38, 9)))",
        people_helped="sum(total_pop)",
    )
    return first_per_key(gains, ["county_id"], [F.desc("gain"), "site"])


def _update_park_distances(tracts: DataFrame, sites: DataFrame) -> DataFrame:
    pairs = tracts.join(sites.select("county_id", "x", "y"), "county_id")
    distances = with_distance_m(pairs, ("lon", "lat"), ("x", "y"))
    return distances.withColumn("way_m", F.least("way_m", "distance_m")).select(
        *tracts.columns
    )


def _find_candidate_pairs(tracts: DataFrame, sites: BlockedLayer) -> DataFrame:
    """Return tract-site pairs for the sites that could be the best in their county.

    Where parks are scarce, every site is a candidate for every tract, so the block hierarchy is
    searched by branch and bound. One representative site per block is evaluated exactly, and a
    block is pruned if its upper bound is below the county's best evaluated gain.
    """
    radius = f"""{number(MAX_DEGREE_LENGTH_M)} * hypot(
        greatest(x - _box.xmin, _box.xmax - x), greatest(y - _box.ymin, _box.ymax - y))"""
    representative_coords = [F.min_by(name, "_slot").alias(name) for name in ("x", "y")]
    *levels, leaves = sites.levels(
        sites.shapes.drop("_outline"), *representative_coords
    )

    def find_pairs_in_range(frontier: DataFrame, level: JoinSide) -> DataFrame:
        pairs = extend(sites.members(frontier, level), radius_m=radius)
        distances = with_distance_m(pairs, ("lon", "lat"), ("x", "y"))
        return distances.where("distance_m - radius_m < way_m")

    frontier, block_keys = sites.start(repartition_for_compute(tracts, ["geoid"])), [
        "county_id",
        "_slot",
    ]
    for level in levels:
        pairs = find_pairs_in_range(frontier, level)
        bounds = save_and_reload(_compute_gain_bounds(pairs, block_keys))
        lower_bounds = summarize(
            bounds, ["county_id"], assured="max(at_least) * (1 - 1e-9)"
        )
        candidate_blocks = bounds.join(lower_bounds, "county_id").where(
            "greatest(at_least, at_most) >= assured"
        )
        candidate_pairs = pairs.join(candidate_blocks, block_keys, "left_semi")
        frontier = materialize(
            candidate_pairs.selectExpr(*tracts.columns, "_slot AS _block")
        )
    return find_pairs_in_range(frontier, leaves)


def _compute_gain_bounds(pairs: DataFrame, block_keys: list[str]) -> DataFrame:
    """Compute lower (``at_least``) and upper (``at_most``) bounds on each block's best gain.

    The lower bound is the gain of the block's representative site. By the triangle inequality,
    moving that site saves each resident at most the distance moved. Tracts that benefit from every
    site in the block allow a tighter bound: surface distance is never shorter than the chord, and
    the weighted sum of chord lengths is convex, so it decreases by at most the norm of its gradient
    times the distance moved.
    """
    ecef_coords = zip("xyz", to_ecef("lon", "lat"), to_ecef("x", "y"))
    gradient_terms = extend(
        pairs,
        **{
            f"d{axis}": f"{tract_coord} - {site_coord}"
            for axis, tract_coord, site_coord in ecef_coords
        },
        chord_m="sqrt(dx * dx + dy * dy + dz * dz)",
        is_sure="distance_m + radius_m < way_m AND chord_m > 1",
        pull="IF(is_sure, total_pop / chord_m, 0D)",
    )
    return summarize(
        gradient_terms,
        block_keys,
        at_least="sum(total_pop * greatest(0D, way_m - distance_m))",
        at_most="""sum(total_pop * (way_m - IF(is_sure, chord_m, distance_m - radius_m)))
            + max(radius_m) * hypot(hypot(sum(pull * dx), sum(pull * dy)), sum(pull * dz))""",
    )
