"""Buffer coverage: the fraction of each zone within a given distance of any shape.

A zone is sampled along evenly spaced parallels. Each segment of a parallel inside the zone is a
*transect* with 64 sample points, one per bit of a long. An edge of a nearby shape covers a run of
those bits, and a shape's interior is the XOR of the runs east of its edges. Bitwise operations
then merge any number of shapes without constructing a buffer geometry.

Each sample represents the cell around it. Counting the samples within the distance minus the
cell's radius, and again within the distance plus that radius, gives lower and upper bounds on the
coverage. A zone whose bounds are too far apart is resampled at twice the resolution.

Samples far outnumber vertices, so only outlines are joined and materialized. Transects are
generated in the task that uses them, and shuffled only for polygons whose nearby shapes span
several buckets (the ``lot`` column).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from greensward.functions.ellipsoid import (
    MAX_DEGREE_LENGTH_M,
    metres_per_degree_east,
    metres_per_degree_north,
    buffer_box,
)
from greensward.functions.geometry import latitudes_overlap, make_polygon
from greensward.functions.outline import outline
from greensward.functions.sql import (
    clamp,
    compute_once,
    extend,
    number,
    summarize,
    union_all,
)
from greensward.kernels.batches import split_batch
from greensward.kernels.transects import SAMPLES_PER_TRANSECT, compute_transect_coverage
from greensward.operators.blocks import BlockedLayer
from greensward.operators.keys import JoinSide
from greensward.operators.shapes import with_measures
from greensward.runtime import save_and_reload, repartition_for_compute

# Bucket size along the space-filling curve. Caps the number of shapes collected into one row.
SHAPES_PER_LOT = 4096

# Parallels per strip at the base resolution. Strips hold fewer as the resolution increases.
STRIP_PARALLELS = 2048

_BOUNDS = ("at_least", "at_most")

# Fractions of the error tolerance for discretizing the zone into cells and for cells with uncertain
# coverage. The remainder allows for the local planar approximation.
_MISFIT_SHARE, _UNDECIDED_SHARE = 0.35, 0.6


def share_within_reach(
    zones: DataFrame,
    key: str,
    shapes: BlockedLayer,
    radius_m: float,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return ``key`` and ``covered_share`` for each valid zone, accurate to within ``tolerance``.

    The result is deterministic, and exactly 0 for a zone with no shape within ``radius_m``.
    """
    polygons = save_and_reload(_explode_polygons(zones, key, tolerance))
    buckets = save_and_reload(_with_near_chains(polygons, key, shapes, radius_m))
    pending, converged, fineness = buckets, [], 1
    while True:
        coverage = save_and_reload(
            extend(
                _share_bounds(_build_strips(pending, fineness), key, radius_m),
                covered_share="IF(at_least = 0, 0D, (at_least + at_most) / 2)",
                is_sure=f"at_most - covered_share <= {number(_UNDECIDED_SHARE * tolerance)}",
            )
        )
        converged.append(coverage.where("is_sure").select(key, "covered_share"))
        unconverged = JoinSide.counted(coverage.where("NOT is_sure").select(key))
        if not unconverged.size:
            return union_all(converged)
        pending = buckets.join(unconverged.hinted, key, "left_semi")
        fineness *= 2


def _explode_polygons(zones: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Explode zones into polygons, each with its ``chains`` and maximum spacing between parallels.

    The area error per edge is at most half the spacing times the edge's east-west extent.
    """
    east_west_length = """aggregate(flatten(geometry.parts), 0D, (total, path) -> aggregate(
        transform(path.x, (x, i) -> abs(x - path.x[greatest(i - 1, 0)])),
        total, (so_far, step) -> so_far + step))"""
    parts = with_measures(zones, "square_degrees").selectExpr(
        key,
        "geometry.bbox.ymin AS south",
        f"{number(2 * _MISFIT_SHARE * tolerance)} * square_degrees / {east_west_length} AS widest",
        "posexplode(geometry.parts) AS (part_no, rings)",
    )
    polygons = compute_once(parts, "geometry", make_polygon("array(rings)"))
    geometry_exprs = "geometry.bbox AS bounds", f"{outline()} AS chains"
    return polygons.selectExpr(key, "part_no", "south", "widest", *geometry_exprs)


def _with_near_chains(
    polygons: DataFrame, key: str, shapes: BlockedLayer, radius_m: float
) -> DataFrame:
    """Collect each polygon's nearby chains into ``near``, one row per bucket.

    The ``lots`` column holds the number of rows for the polygon.
    """
    polygon_keys = [key, "part_no"]
    cell_diagonal = (
        f"hypot((bounds.xmax - bounds.xmin) / {SAMPLES_PER_TRANSECT}, widest)"
    )
    search_radius = (
        f"({number(radius_m)} + {cell_diagonal} * {number(MAX_DEGREE_LENGTH_M / 2)})"
    )
    queries = compute_once(polygons, "_window", buffer_box("bounds", search_radius))
    pairs = shapes.keys_only().candidates(
        queries.selectExpr(*polygon_keys, "_window", "bounds.ymin AS lat")
    )
    # A shape narrower than twice the radius is fully covered by the buffer of its own edges.
    min_extent_m = f"""least((_box.xmax - _box.xmin) * {metres_per_degree_east("lat")},
        (_box.ymax - _box.ymin) * {metres_per_degree_north("lat")})"""
    wide_shape_id = f"IF({min_extent_m} > {number(1.5 * radius_m)}, _slot, -1)"
    relevant_chains = f"""filter(_outline, chain -> {latitudes_overlap("chain.box", "_window")}
        AND chain.box.xmin <= _window.xmax
        AND (wide_shape >= 0 OR chain.box.xmax >= _window.xmin))"""
    pruned = extend(pairs, wide_shape=wide_shape_id).selectExpr(
        *polygon_keys,
        f"_slot div {SHAPES_PER_LOT} AS lot",
        f"""transform({relevant_chains}, chain ->
            named_struct('x', chain.x, 'y', chain.y, 'wide_shape', wide_shape)) AS near""",
    )
    buckets = summarize(
        repartition_for_compute(pruned, polygon_keys),
        [*polygon_keys, "lot"],
        near="flatten(collect_list(near))",
    )
    joined = repartition_for_compute(polygons, polygon_keys).join(
        buckets, polygon_keys, "left"
    )
    return extend(joined, lots=f"count(*) OVER (PARTITION BY {key}, part_no)")


def _build_strips(lots: DataFrame, fineness: int) -> DataFrame:
    """Split each polygon into strips of parallels, indexed from ``first`` to ``last``."""
    strip_size = max(1, STRIP_PARALLELS // fineness)
    strip_bounds = (
        f"floor((bounds.{field} - south) / spacing) div {strip_size}"
        for field in ("ymin", "ymax")
    )
    with_spacing = extend(
        lots, spacing=f"widest / {fineness}", base="south + spacing / 2"
    )
    return extend(
        extend(with_spacing, strip=f"explode(sequence({', '.join(strip_bounds)}))"),
        first=f"strip * {strip_size}",
        last=f"(strip + 1) * {strip_size} - 1",
        fineness=f"{fineness}L",
    )


def _share_bounds(strips: DataFrame, key: str, radius_m: float) -> DataFrame:
    """Compute lower and upper bounds on each zone's coverage.

    ``at_least`` counts fully covered cells, and ``at_most`` also counts partially covered ones.
    """
    strip_keys = [key, "part_no", "strip"]
    merged = summarize(
        _transects(strips.where("lots > 1"), strip_keys, radius_m),
        [*strip_keys, "transect_no", "weight"],
        **{bound: f"bit_or({bound})" for bound in _BOUNDS},
    )
    transects = _transects(strips.where("lots = 1"), strip_keys, radius_m).unionByName(
        merged
    )
    total_weight = f"{SAMPLES_PER_TRANSECT} * sum(weight)"
    coverage_aggs = {
        bound: clamp(f"try_divide(sum(bit_count({bound}) * weight), {total_weight})")
        for bound in _BOUNDS
    }
    return summarize(transects, [key], **coverage_aggs)


def _transects(strips: DataFrame, id_columns: list[str], radius_m: float) -> DataFrame:
    """Run ``compute_transect_coverage`` on all strips, prepending each strip's ``id_columns``."""
    coverage_columns = ["transect_no", "weight", *_BOUNDS]

    def compute_coverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                coverage = compute_transect_coverage(chunk, radius_m)
                strip_ids = chunk.select(id_columns).take(coverage["row"])
                columns = strip_ids.columns + coverage.select(coverage_columns).columns
                yield pa.record_batch(columns, names=id_columns + coverage_columns)

    schema = strips.selectExpr(
        *id_columns, *(f"0L AS {name}" for name in coverage_columns)
    ).schema
    grid_columns = "base", "spacing", "first", "last", "fineness"
    return strips.select(*id_columns, *grid_columns, "chains", "near").mapInArrow(
        compute_coverage, schema.toNullable()
    )
