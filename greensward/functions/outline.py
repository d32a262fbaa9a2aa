"""Outlines: the geometry representation used for measurements and spatial predicates.

An outline is a list of *chains*, each holding up to ``EDGES_PER_CHAIN`` consecutive edges and its
own bounding box. This lets operations prune nearly all edges of a geometry with thousands of
vertices. A chain has the fields ``box``, ``x``, ``y`` and ``side``: 1 if the interior is on its
left, -1 if it is on its right, and 0 for points and lines, which enclose no area.
"""

from __future__ import annotations

from typing import NamedTuple

from greensward.functions.geometry import (
    box_from_coordinates,
    boxes_intersect,
    is_polygon,
)
from greensward.functions.sql import Sql, let, number

EDGES_PER_CHAIN = 24

# Maximum rounding error in degrees (5 nanometres) from converting decimal coordinates to doubles.
# A point within this distance of an edge is treated as lying on it.
EDGE_TOLERANCE_DEGREES = 5e-14


class Edge(NamedTuple):
    """SQL expressions for the two endpoints of an edge."""

    x0: Sql
    y0: Sql
    x1: Sql
    y1: Sql


def chain_edge(chain: Sql, end_index: Sql) -> Edge:
    """Return the edge of ``chain`` that ends at vertex ``end_index``."""
    return Edge(
        *(
            f"get({chain}.{axis}, {index})"
            for index in (f"{end_index} - 1", end_index)
            for axis in "xy"
        )
    )


def exploded_edge(chain: Sql, end_index: Sql) -> Edge:
    """Return a non-nullable ``chain_edge`` for large expressions over exploded rows.

    Non-nullable endpoints let codegen omit null checks in downstream arithmetic. That keeps the
    generated method below the JVM's size limit for JIT compilation.
    """
    return Edge(*(f"coalesce({coord}, 0D)" for coord in chain_edge(chain, end_index)))


def outline(geometry: Sql = "geometry") -> Sql:
    """Split a geometry into chains, closing open rings and treating points as zero-length edges."""
    is_open = (
        "path.x[0] != element_at(path.x, -1) OR path.y[0] != element_at(path.y, -1)"
    )
    closed_path = f"""IF(size(path.x) = 1 OR ({is_polygon(geometry)} AND ({is_open})),
        named_struct('x', concat(path.x, array(path.x[0])), 'y', concat(path.y, array(path.y[0]))),
        path)"""
    interior_side = f"IF({is_polygon(geometry)}, IF({_is_counter_clockwise('ring')} = (path_no = 0), 1, -1), 0)"
    chunks = f"""IF(size(ring.x) <= {EDGES_PER_CHAIN + 1}, array(ring),
        transform(sequence(1, size(ring.x) - 1, {EDGES_PER_CHAIN}), start -> named_struct(
            'x', slice(ring.x, start, {EDGES_PER_CHAIN + 1}),
            'y', slice(ring.y, start, {EDGES_PER_CHAIN + 1}))))"""
    chains = f"""transform({chunks}, run ->
        named_struct('box', {box_from_coordinates("run.x", "run.y")}, 'x', run.x, 'y', run.y, 'side', inward))"""
    path_chains = let("ring", closed_path, let("inward", interior_side, chains))
    return f"""flatten(flatten(transform({geometry}.parts, part ->
        transform(part, (path, path_no) -> IF(size(path.x) = 0, array(), {path_chains})))))"""


def estimate_outline_bytes(chains: Sql) -> Sql:
    """Estimate the size in bytes of an outline stored in a row."""
    return f"(128L * size({chains}) + 16L * size(flatten({chains}.x)))"


def side_of_edge(edge: Edge, x: Sql, y: Sql) -> Sql:
    """Return 1 if a point is left of the line through ``edge``, -1 if right and 0 if collinear."""
    dx = f"({edge.x1} - {edge.x0})"
    dy = f"({edge.y1} - {edge.y0})"
    tolerance = f"{number(EDGE_TOLERANCE_DEGREES)} * (abs({dx}) + abs({dy}))"
    cross = _cross_product(edge, x, y)
    return f"IF(abs({cross}) > {tolerance}, IF({cross} > 0, 1, -1), 0)"


def crosses_west_ray(edge: Edge, x: Sql, y: Sql) -> Sql:
    """Check whether ``edge`` crosses a ray cast west from a point."""
    straddles = f"({edge.y0} > {y}) != ({edge.y1} > {y})"
    return f"({straddles} AND ({_cross_product(edge, x, y)} < 0) = ({edge.y1} > {y}))"


def edge_intersects_box(edge: Edge, bbox: Sql) -> Sql:
    """Check whether the bounding box of ``edge`` intersects ``bbox``."""
    return f"""(greatest({edge.y0}, {edge.y1}) >= {bbox}.ymin
        AND least({edge.y0}, {edge.y1}) <= {bbox}.ymax
        AND greatest({edge.x0}, {edge.x1}) >= {bbox}.xmin
        AND least({edge.x0}, {edge.x1}) <= {bbox}.xmax)"""


def overlap_length(a0: Sql, a1: Sql, b0: Sql, b1: Sql) -> Sql:
    """Return the overlap length of two intervals given by their endpoints; negative if disjoint."""
    overlap_end = f"least(greatest({a0}, {a1}), greatest({b0}, {b1}))"
    return f"({overlap_end} - greatest(least({a0}, {a1}), least({b0}, {b1})))"


def encloses(chains: Sql, x: Sql, y: Sql) -> Sql:
    """Test point-in-polygon containment using the even-odd rule; undefined on the boundary."""
    crosses_ray = crosses_west_ray(
        chain_edge("wall", "w")._replace(y1="wall_y"), "at_x", "at_y"
    )
    crossing_count = f"""aggregate({chains}, 0, (crossings, wall) -> IF(
        wall.box.ymin <= at_y AND at_y < wall.box.ymax AND wall.box.xmin < at_x AND wall.side != 0,
        crossings + IF(wall.box.xmax < at_x,
            int((wall.y[0] > at_y) != (element_at(wall.y, -1) > at_y)),
            size(filter(wall.y, (wall_y, w) -> w > 0 AND {crosses_ray}))),
        crossings))"""
    return let("at_x", x, let("at_y", y, f"{crossing_count} % 2 = 1"))


def intersects(a: Sql, b: Sql) -> Sql:
    """Check whether two outlines of any type intersect. Containment uses the even-odd rule."""
    edge_a = chain_edge("one", "i")
    edge_b = chain_edge("other", "j")
    edges_intersect = f"""{overlap_length(edge_a.x0, edge_a.x1, edge_b.x0, edge_b.x1)} >= 0
        AND {overlap_length(edge_a.y0, edge_a.y1, edge_b.y0, edge_b.y1)} >= 0
        AND {side_of_edge(edge_a, edge_b.x0, edge_b.y0)} * {side_of_edge(edge_a, edge_b.x1, edge_b.y1)} <= 0
        AND {side_of_edge(edge_b, edge_a.x0, edge_a.y0)} * {side_of_edge(edge_b, edge_a.x1, edge_a.y1)} <= 0"""
    # Containment is the cheap and common case, so check it before comparing edges.
    return f"""(exists({a}, one -> {encloses(b, "one.x[0]", "one.y[0]")})
        OR exists({b}, other -> {encloses(a, "other.x[0]", "other.y[0]")})
        OR exists({a}, one -> exists({b}, other -> {boxes_intersect("one.box", "other.box")}
            AND exists({_edge_indices("one")}, i -> {edge_intersects_box(edge_a, "other.box")}
                AND exists({_edge_indices("other")}, j -> {edges_intersect})))))"""


def _cross_product(edge: Edge, x: Sql, y: Sql) -> Sql:
    dx = f"({edge.x1} - {edge.x0})"
    dy = f"({edge.y1} - {edge.y0})"
    return f"({dx} * ({y} - {edge.y0}) - {dy} * ({x} - {edge.x0}))"


def _edge_indices(chain: Sql) -> Sql:
    return f"sequence(1, size({chain}.x) - 1)"


def _is_counter_clockwise(ring: Sql) -> Sql:
    """Check whether a closed ring has counter-clockwise winding order.

    Uses the orientation at the westernmost vertex, falling back to the shoelace formula over the
    whole ring only if that vertex is collinear with its neighbours.
    """
    prev_index = f"IF(west = 0, size({ring}.x) - 2, west - 1)"
    incoming_edge = Edge(
        *(
            f"get({ring}.{axis}, {index})"
            for index in (prev_index, "west")
            for axis in "xy"
        )
    )
    orientation = let(
        "west",
        f"int(array_position({ring}.x, array_min({ring}.x))) - 1",
        side_of_edge(
            incoming_edge, f"get({ring}.x, west + 1)", f"get({ring}.y, west + 1)"
        ),
    )
    edge = chain_edge(ring, "i")
    shoelace_sum = f"""aggregate({_edge_indices(ring)}, 0D, (total, i) -> total
        + (({edge.x0} - {ring}.x[0]) + ({edge.x1} - {ring}.x[0])) * ({edge.y1} - {edge.y0}))"""
    return let("turn", orientation, f"IF(turn = 0, {shoelace_sum}, turn) >= 0")
