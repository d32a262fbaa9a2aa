"""Topology-preserving simplification of adjacent polygons, without introducing gaps or overlaps.

Rings are split into *arcs* at junctions, where shared boundaries diverge. Each distinct arc is
simplified once for all polygons that share it. A span of vertices is replaced by a shortcut only if
the sliver between the two contains no other vertex of the layer, which prevents rings from crossing
(de Berg, van Kreveld and Schirra, 1998). The check is a spatial join between shortcuts and arcs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.geometry import box_from_coordinates, make_geometry, make_line
from greensward.functions.outline import Edge, crosses_west_ray, side_of_edge
from greensward.functions.sql import compute_once, extend, summarize
from greensward.kernels.thinning import find_shortcuts
from greensward.operators.blocks import block_layer
from greensward.runtime import materialize

# If a shortcut is rejected, fall back to shortcuts within these fractions of the tolerance.
_TOLERANCE_FACTORS = (1, 1 / 4, 1 / 16)


def simplify_polygons(layer: DataFrame, key: str, tolerance_m: float) -> DataFrame:
    """Return ``key`` and the simplified ``geometry`` of valid polygons, preserving validity.

    No new vertices are introduced, and no boundary moves by more than ``tolerance_m``.
    """
    ring_arcs = materialize(
        _split_rings_into_arcs(materialize(_extract_rings(layer, key)), key)
    )
    simplified = ring_arcs.drop("arc").join(
        _simplify_arcs(ring_arcs, tolerance_m), "arc_id"
    )
    arc_points = "slice(IF(is_reversed, reverse(arc), arc), 1, size(arc) - 1)"
    geom_keys = [key, "kind", "srid"]
    rings = summarize(
        simplified.repartition(key),
        [*geom_keys, "part_no", "ring_no"],
        points=f"flatten(sort_array(collect_list(struct(arc_no, {arc_points} AS points))).points)",
    )
    x, y = (
        f"concat(points.{axis}, array(points[0].{axis})) AS {axis}" for axis in "xy"
    )
    parts = summarize(
        rings,
        [*geom_keys, "part_no"],
        paths=f"sort_array(collect_list(struct(ring_no, struct({x}, {y}) AS path))).path",
    )
    polygons = summarize(
        parts, geom_keys, parts="sort_array(collect_list(struct(part_no, paths))).paths"
    )
    rebuilt = compute_once(polygons, "geometry", make_geometry("kind", "parts", "srid"))
    return rebuilt.select(key, "geometry")


def _extract_rings(layer: DataFrame, key: str) -> DataFrame:
    """Every ring as a cycle of ``points``, without closing or doubled positions."""
    differs_from_prev = (
        "i > 0 AND (point.x != get(path.x, i - 1) OR point.y != get(path.y, i - 1))"
    )
    points = f"filter(arrays_zip(path.x, path.y), (point, i) -> {differs_from_prev})"
    geom_keys = [key, "kind", "srid"]
    return (
        layer.select(key, "geometry.*")
        .selectExpr(*geom_keys, "posexplode(parts) AS (part_no, paths)")
        .selectExpr(*geom_keys, "part_no", "posexplode(paths) AS (ring_no, path)")
        .selectExpr(*geom_keys, "part_no", "ring_no", f"{points} AS points")
    )


def _split_rings_into_arcs(rings: DataFrame, key: str) -> DataFrame:
    """Split rings into ordered arcs, normalizing direction so that shared arcs are identical."""
    ring_keys = [key, "part_no", "ring_no"]
    prev_hash, next_hash = (
        f"xxhash64(points[pmod(i {sign} 1, size(points))])" for sign in "-+"
    )
    vertices = rings.selectExpr(
        *ring_keys, "points", "posexplode(points) AS (i, point)"
    ).selectExpr(*ring_keys, "i", "point.*", f"{prev_hash} ^ {next_hash} AS neighbours")
    junction_flags = summarize(
        vertices, ["x", "y"], parts="min(neighbours) != max(neighbours)"
    )
    junctions = summarize(
        vertices.join(junction_flags.where("parts"), ["x", "y"], "left_semi"),
        ring_keys,
        found="sort_array(collect_list(i))",
    )
    # A ring with no junctions starts at its minimum vertex, so coincident rings yield the same arc.
    with_splits = extend(
        rings.join(junctions, ring_keys, "left"),
        stops="coalesce(found, array(int(array_position(points, array_min(points))) - 1))",
    )
    length = "coalesce(get(stops, n + 1), stops[0] + size(points)) - stop + 1"
    arcs_expr = f"transform(stops, (stop, n) -> slice(twice, stop + 1, {length}))"
    directed_arcs = compute_once(
        with_splits, "twice", "concat(points, points)"
    ).selectExpr(
        *ring_keys, "kind", "srid", f"posexplode({arcs_expr}) AS (arc_no, walk)"
    )
    return extend(
        directed_arcs,
        is_reversed="reverse(walk) < walk",
        arc="IF(is_reversed, reverse(walk), walk)",
        arc_id="struct(xxhash64(arc) AS forward, xxhash64(reverse(arc)) AS backward)",
    ).drop("walk")


def _simplify_arcs(ring_arcs: DataFrame, tolerance_m: float) -> DataFrame:
    """Deduplicate arcs and drop the vertices that accepted shortcuts skip."""
    arcs = extend(
        ring_arcs.select("arc_id", "arc").dropDuplicates(["arc_id"]),
        ends="xxhash64(arc[0], element_at(arc, -1))",
    )
    # To enclose an area, a closed arc needs two interior vertices; arcs sharing both ends, one each.
    endpoint_counts = summarize(arcs, ["ends"], rivals="count(*)")
    min_splits = F.expr("IF(arc[0] = element_at(arc, -1), 2, IF(rivals > 1, 1, 0))")
    tolerances = [tolerance_m * factor for factor in _TOLERANCE_FACTORS]
    spans_udf = F.arrow_udf(
        lambda arc, splits: find_shortcuts(arc, splits, tolerances),
        "array<struct<first:int,last:int>>",
    )
    candidates = materialize(
        arcs.join(endpoint_counts, "ends").select(
            "arc_id", "arc", spans_udf("arc", min_splits).alias("spans")
        )
    )
    validated = candidates.join(_find_rejected_spans(candidates), "arc_id", "left")
    accepted = compute_once(
        validated, "taken", "coalesce(array_except(spans, refused), spans)"
    )
    is_skipped = "exists(taken, span -> span.first < i AND i < span.last)"
    return accepted.selectExpr(
        "arc_id", f"filter(arc, (point, i) -> NOT {is_skipped}) AS arc"
    )


def _find_rejected_spans(candidates: DataFrame) -> DataFrame:
    """Return, per arc, the spans whose sliver contains or touches a vertex not in the span."""
    lines = candidates.selectExpr(
        "arc_id AS other_id", f"{make_line('arc.x', 'arc.y')} AS geometry"
    )
    slivers = (
        candidates.selectExpr("arc_id", "arc", "explode(spans) AS span")
        .transform(
            compute_once,
            "sliver",
            "slice(arc, span.first + 1, span.last - span.first + 1)",
        )
        .transform(
            compute_once, "_window", box_from_coordinates("sliver.x", "sliver.y")
        )
    )
    endpoint_indices = ("k", "(k + 1) % size(sliver)")
    edge = Edge(
        *(f"sliver[{index}].{axis}" for index in endpoint_indices for axis in "xy")
    )
    edge_indices = "sequence(0, size(sliver) - 1)"
    is_on_edge = f"""p.x >= least({edge.x0}, {edge.x1}) AND p.x <= greatest({edge.x0}, {edge.x1})
        AND p.y >= least({edge.y0}, {edge.y1}) AND p.y <= greatest({edge.y0}, {edge.y1})
        AND {side_of_edge(edge, "p.x", "p.y")} = 0"""
    has_conflict = f"""exists(_outline, chain -> exists(zip_with(chain.x, chain.y, (x, y) -> (x, y)),
        p -> p.x >= _window.xmin AND p.x <= _window.xmax
            AND p.y >= _window.ymin AND p.y <= _window.ymax
            AND NOT array_contains(sliver, p)
            AND (size(filter({edge_indices}, k -> {crosses_west_ray(edge, "p.x", "p.y")})) % 2 = 1
                OR exists({edge_indices}, k -> {is_on_edge}))))"""
    conflicts = block_layer(lines, ["other_id"]).candidates(
        slivers.drop("arc"), has_conflict
    )
    return summarize(conflicts, ["arc_id"], refused="collect_set(span)")
