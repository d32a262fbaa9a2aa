"""Distance and nearest-neighbour joins from points to shapes.

``points`` must have ``lon`` and ``lat`` columns. All its columns pass through to the result, and
its non-double columns must uniquely identify a point. Points with null coordinates never match.
"""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.ellipsoid import (
    MAX_DEGREE_LENGTH_M,
    distance_lower_bound,
    distance_upper_bound,
    buffer_box,
)
from greensward.functions.geometry import box
from greensward.functions.sql import (
    Sql,
    as_sql,
    compute_once,
    extend,
    number,
    summarize,
)
from greensward.operators.blocks import (
    BLOCK_BITS,
    BLOCK_SIZE,
    BlockedLayer,
    join_outlines,
)
from greensward.operators.distance import shape_distances, with_distance_m
from greensward.operators.keys import JoinSide
from greensward.operators.ordering import top_per_key
from greensward.runtime import save_and_reload, repartition_for_compute


class _DistanceMetric(NamedTuple):
    """A distance metric, with a lower bound to a bounding box and an upper bound to an anchor.

    Each side of a bounding box touches some shape, so ``to_sides`` are additional upper bounds.
    """

    column: str
    tie: float
    metres_per_unit: float
    to_box: Sql
    to_anchor: Sql
    to_sides: tuple[Sql, ...] = ()


def _side_distance_bound(
    normal_axis: tuple[str, Sql], parallel_axis: tuple[str, Sql]
) -> Sql:
    """Return the distance in degrees to the far end of the nearer of two opposite box sides."""
    normal_offsets, parallel_offsets = (
        f"abs(_box.{axis}min - {coord}), abs(_box.{axis}max - {coord})"
        for axis, coord in (normal_axis, parallel_axis)
    )
    return (
        f"sqrt(pow(least({normal_offsets}), 2) + pow(greatest({parallel_offsets}), 2))"
    )


_MEASURES = {
    "planar": _DistanceMetric(
        column="planar_degrees",
        tie=1e-11,
        metres_per_unit=MAX_DEGREE_LENGTH_M,
        to_box="""sqrt(pow(greatest(0D, _box.xmin - lon, lon - _box.xmax), 2)
            + pow(greatest(0D, _box.ymin - lat, lat - _box.ymax), 2))""",
        to_anchor="sqrt(pow(_x - lon, 2) + pow(_y - lat, 2))",
        to_sides=(
            _side_distance_bound(("x", "lon"), ("y", "lat")),
            _side_distance_bound(("y", "lat"), ("x", "lon")),
        ),
    ),
    "geodesic": _DistanceMetric(
        column="distance_m",
        tie=1e-6,
        metres_per_unit=1,
        to_box=distance_lower_bound("lon", "lat", "_box"),
        to_anchor=distance_upper_bound("lon", "lat", "_x", "_y"),
    ),
}


def within_distance(
    points: DataFrame, shapes: BlockedLayer, radius_m: float | Sql
) -> DataFrame:
    """Join each point to every shape within ``radius_m``, a number or a column of ``points``."""
    radius = as_sql(radius_m)
    columns = [*points.columns, *shapes.columns]
    pairs = shape_distances(
        _candidates_in_range(points, shapes, radius), columns, radius
    )
    return pairs.where(f"distance_m <= {radius}").drop("planar_degrees")


def points_within(
    points: DataFrame, targets: BlockedLayer, radius_m: float | Sql
) -> DataFrame:
    """Join like ``within_distance``, but to point targets, which need no aggregation."""
    radius = as_sql(radius_m)
    pairs = with_distance_m(
        _candidates_in_range(points, targets, radius),
        ("lon", "lat"),
        ("_box.xmin", "_box.ymin"),
    )
    matches = pairs.where(f"distance_m <= {radius}")
    return matches.select(*points.columns, *targets.columns, "distance_m")


def nearest_join(
    points: DataFrame,
    shapes: BlockedLayer,
    rank_by: Literal["planar", "geodesic"] = "planar",
    count: int = 1,
    limit: float | Sql = "double('inf')",
) -> DataFrame:
    """Join each point to its ``count`` nearest shapes.

    Adds ``rank``, ``planar_degrees`` and ``distance_m``. ``planar`` ranks by distance in degrees,
    like a spatial database's nearest-neighbour operator, and ``geodesic`` by metres. Ties are
    broken by the lowest shape key. In both modes, ``distance_m`` is the minimum distance to the
    shape on the ellipsoid. The search is unbounded unless ``limit`` caps the ranking distance.
    """
    metric = _MEASURES[rank_by]
    id_columns = _identity_columns(points)
    radius = f"{as_sql(limit)} + {number(metric.tie)}"
    candidates = _nearest_candidates(
        _drop_null_coordinates(points), shapes, metric, count, radius
    )
    pairs = shape_distances(
        _join_shapes(candidates, shapes, id_columns),
        [*points.columns, *shapes.columns],
        f"(_reach * {number(metric.metres_per_unit)})",
    ).where(f"{metric.column} <= {radius}")
    # Consecutive distances within the tie tolerance get the same dense rank in _ring.
    distance_window = (
        f"OVER (PARTITION BY {', '.join(id_columns)} ORDER BY {metric.column})"
    )
    gap = f"{metric.column} - lag({metric.column}) {distance_window}"
    flagged = extend(pairs, _farther=f"{gap} > {number(metric.tie)}")
    tie_groups = extend(flagged, _ring=f"count_if(_farther) {distance_window}")
    ranked = top_per_key(tie_groups, id_columns, ["_ring", *shapes.key], count, "rank")
    return ranked.select(
        *points.columns, *shapes.columns, "rank", "planar_degrees", "distance_m"
    )


def _identity_columns(points: DataFrame) -> list[str]:
    return [name for name, dtype in points.dtypes if dtype != "double"]


def _drop_null_coordinates(points: DataFrame) -> DataFrame:
    return points.where("lon IS NOT NULL AND lat IS NOT NULL")


def _candidates_in_range(
    points: DataFrame, shapes: BlockedLayer, reach: Sql
) -> DataFrame:
    point_boxes = extend(
        _drop_null_coordinates(points), _point=box("lon", "lat", "lon", "lat")
    )
    return shapes.candidates(
        compute_once(point_boxes, "_window", buffer_box("_point", reach))
    )


def _join_shapes(
    candidates: DataFrame, shapes: BlockedLayer, id_columns: list[str]
) -> DataFrame:
    join_side = shapes.whole()
    if not join_side.is_small:
        candidates = save_and_reload(candidates.drop("_gap"))
        join_side = shapes.narrowed_to(candidates)
    return join_outlines(join_side, candidates, [*shapes.scope, "_slot"], id_columns)


def _nearest_candidates(
    points: DataFrame,
    shapes: BlockedLayer,
    measure: _DistanceMetric,
    count: int,
    reach: Sql,
) -> DataFrame:
    """Find each point's nearest-neighbour candidates by branch and bound over the block index.

    Every block has an *anchor*, a vertex of one of its shapes. The farthest of any ``count``
    anchors bounds a point's search radius, ``_reach``. Each index level tightens the radius and
    prunes the blocks outside it, so the work per point is largely independent of the distance and
    density of the shapes.
    """
    leaves = _limit_duplicate_shapes(shapes, count).select(
        *shapes.scope, "_slot", "_box", "_x", "_y"
    )
    anchor_aggs = [F.expr(f"min_by({axis}, _slot) AS {axis}") for axis in ("_x", "_y")]
    point_window = f"PARTITION BY {', '.join(_identity_columns(points))}"
    upper_bound = measure.to_anchor
    if measure.to_sides:
        upper_bound = f"least({upper_bound}, {', '.join(measure.to_sides)})"
    if count == 1:
        kth_bound = f"min({upper_bound}) OVER ({point_window})"
    else:
        kth_bound = f"""nth_value({upper_bound}, {count}) OVER ({point_window} ORDER BY {upper_bound}
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    new_radius = f"least(_reach, {kth_bound} + {number(2 * measure.tie)}) AS _reach"

    # Partitioning by point first lets all broadcast levels run without another shuffle.
    partitioned = repartition_for_compute(points, _identity_columns(points))
    queries = extend(shapes.start(partitioned), _reach=reach)
    for level in shapes.levels(leaves, *anchor_aggs):
        queries = (
            _members(queries, shapes, level, measure, count)
            .where(f"{measure.to_box} <= _reach")
            .selectExpr(
                *points.columns,
                "_slot AS _block",
                f"{measure.to_box} AS _gap",
                new_radius,
            )
            .where("_gap <= _reach")
        )
    return queries.withColumnRenamed("_block", "_slot")


def _limit_duplicate_shapes(shapes: BlockedLayer, count: int) -> DataFrame:
    """Add anchors and keep the first ``count`` duplicates of each shape.

    Later duplicates always lose the tie-break. Duplicates are ordered by key along the
    space-filling curve, so a large layer shuffles only slots and hashes to find the cutoff slot.
    """
    dedup_keys = [*shapes.scope, "_place", "_print"]
    anchored = extend(shapes.shapes, _x="_outline[0].x[0]", _y="_outline[0].y[0]")
    hashed = extend(anchored, _place="hash(_x, _y)", _print="xxhash64(_outline)")
    if shapes.whole().is_small:
        return top_per_key(hashed, dedup_keys, ["_slot"], count, "_copy")
    ranked = top_per_key(
        hashed.select(*dedup_keys, "_slot"), dedup_keys, ["_slot"], count + 1, "_copy"
    )
    cutoffs = ranked.where(f"_copy > {count}").selectExpr(
        *dedup_keys, "_slot AS _surplus"
    )
    joined = JoinSide.counted(cutoffs).matched_with(
        hashed, dedup_keys, "left", ["_slot"]
    )
    return joined.where("_surplus IS NULL OR _slot < _surplus")


def _members(
    queries: DataFrame,
    shapes: BlockedLayer,
    level: JoinSide,
    measure: _DistanceMetric,
    count: int,
) -> DataFrame:
    """Join each query to the members of its block.

    If a level is too large to broadcast, its pairs must be shuffled back by point. To keep that
    shuffle small, each point is joined once per group of sibling blocks, where the anchors of all
    its candidate blocks tighten the search radius together. Few members then survive pruning.
    """
    if level.is_small:
        return shapes.members(queries, level)
    join_keys = [*shapes.scope, "_bundle"]
    grouped_queries = summarize(
        extend(queries, _bundle=f"shiftright(_block, {BLOCK_BITS})"),
        [*queries.drop("_block", "_gap").columns, "_bundle"],
        _wanted=f"collect_list(tinyint(_block % {BLOCK_SIZE}))",
    )
    members = extend(
        level.rows,
        _bundle=f"shiftright(_slot, {2 * BLOCK_BITS})",
        _place=f"shiftright(_slot, {BLOCK_BITS}) % {BLOCK_SIZE}",
    )
    salted_queries, salted_members = level._replace(rows=members).salted_with(
        grouped_queries, join_keys
    )
    join_keys.append("_salt")
    member_struct = "(_slot, _box, _x, _y)"
    blocks = (
        f"collect_list(IF(_place = {n}, {member_struct}, NULL))"
        for n in range(BLOCK_SIZE)
    )
    block_groups = summarize(
        salted_members, join_keys, _blocks=f"array({', '.join(blocks)})"
    )
    candidate_members = "flatten(transform(_wanted, _place -> _blocks[_place]))"
    joined = compute_once(
        salted_queries.join(block_groups, join_keys), "_members", candidate_members
    )
    anchor_distances = f"sort_array(zip_with(_members._x, _members._y, (_x, _y) -> {measure.to_anchor}))"
    radius = f"least(_reach, get({anchor_distances}, {count - 1}) + {number(2 * measure.tie)})"
    pairs = joined.drop("_bundle", "_salt", "_wanted", "_blocks")
    return compute_once(pairs, "_reach", radius).selectExpr("*", "inline(_members)")
