"""Spatial joins between shapes that touch or overlap, and their intersection areas.

No clipped polygons are constructed. At a given latitude, each of two shapes is a set of intervals,
and their intersection length is a signed sum over pairs of interval endpoints: how far the first
shape's edge lies east of the second's. Integrating over latitude turns the intersection area into
a sum over edge pairs. That is an ordinary aggregation, with no special cases for holes, concave
rings or shared boundaries.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.ellipsoid import band_area
from greensward.functions.geometry import boxes_intersect, latitudes_overlap
from greensward.functions.outline import (
    EDGE_TOLERANCE_DEGREES,
    Edge,
    overlap_length,
    exploded_edge,
    intersects,
    outline,
    side_of_edge,
)
from greensward.functions.sql import Sql, extend, number
from greensward.operators.blocks import BlockedLayer, pair_grouping_keys
from greensward.operators.components import connected_components
from greensward.runtime import materialize

# Overlaps below the numerical precision of the sum are reported with this area instead of zero.
MIN_OVERLAP_SQM = 1e-12

# A shape is first compared with this many of its successors along the space-filling curve.
_CURVE_NEIGHBOURS = 3

_EDGE_A = Edge("_ax0", "_ay0", "_ax1", "_ay1")
_EDGE_B = Edge("_bx0", "_by0", "_bx1", "_by1")


def intersects_join(
    layer: DataFrame, other_layer: BlockedLayer, is_stored: bool = False
) -> DataFrame:
    """Return one row for each pair of intersecting shapes, of any geometry type.

    The result has the non-geometry columns of ``layer``, then those of ``other_layer``.
    Set ``is_stored`` if ``layer`` can be read twice, to avoid materializing copies of its shapes.
    """
    pairs = _candidates(
        layer, other_layer, intersects("_chains", "_outline"), is_stored
    )
    return pairs.select(*_pair_columns(layer, other_layer))


def relate_join(
    layer: DataFrame,
    other_layer: BlockedLayer,
    condition: Sql = "true",
    is_stored: bool = False,
) -> DataFrame:
    """Join valid polygons like ``intersects_join``, adding each pair's spatial relationship.

    ``contact`` is ``overlap`` if the interiors intersect, else ``edge`` if the shapes share a
    boundary segment, else ``corner``. ``shared_sqm`` is the intersection area on the ellipsoid, and
    exactly 0 for shapes that only touch. The columns of ``layer`` must uniquely identify its rows.
    ``condition`` filters pairs before their geometries are compared.
    """
    columns = _pair_columns(layer, other_layer)
    terms = _edge_terms(
        _edge_pairs(_candidates(layer, other_layer, condition, is_stored))
    )
    pair_totals = terms.groupBy(*pair_grouping_keys(terms, columns)).agg(
        *(F.sum(name).alias(name) for name in ("_sqm", "_planar", "_noise")),
        F.max("_meeting").alias("_meeting"),
    )
    classified = extend(
        pair_totals,
        contact="""CASE WHEN _meeting = 3 OR _planar > _noise THEN 'overlap'
            WHEN _meeting = 2 THEN 'edge' WHEN _meeting = 1 THEN 'corner' END""",
        shared_sqm=f"IF(contact = 'overlap', greatest(_sqm, {number(MIN_OVERLAP_SQM)}), 0D)",
    )
    return classified.where("contact IS NOT NULL").select(
        *columns, "contact", "shared_sqm"
    )


def positive_overlaps(pairs: DataFrame) -> DataFrame:
    """Drop the pairs of ``relate_join`` that only touch."""
    return pairs.where("contact = 'overlap'").drop("contact")


def overlay_areas(
    layer: DataFrame,
    other_layer: BlockedLayer,
    condition: Sql = "true",
    is_stored: bool = False,
) -> DataFrame:
    """Return overlapping pairs of valid polygons with their intersection area in ``shared_sqm``."""
    return positive_overlaps(relate_join(layer, other_layer, condition, is_stored))


def relate_self_join(layer: BlockedLayer, condition: Sql = "true") -> DataFrame:
    """Self-join a layer with ``relate_join``. Each pair appears once, with the lower key first.

    The first shape's columns get the suffix ``_a`` and the second's ``_b``.
    """
    left = layer.suffixed("_a")
    right = layer.suffixed("_b")
    is_ordered = f"({', '.join(left.key)}) < ({', '.join(right.key)})"
    return relate_join(
        left.as_searches(), right, f"{is_ordered} AND ({condition})", is_stored=True
    )


def touching_groups(layer: BlockedLayer, output_column: str) -> DataFrame:
    """Return each shape's key and, in ``output_column``, the lowest key in its connected component.

    Shapes are connected if they intersect. Neighbours along the space-filling curve are compared
    first, which already connects dense clusters. The full search then skips shapes known to be
    connected, avoiding an all-pairs comparison within a cluster.
    """
    (key,) = layer.key
    shapes = layer.keys_only().shapes
    queries = shapes.withColumnsRenamed(
        {key: "_from", "_box": "_window", "_outline": "_chains"}
    )
    next_slots = F.explode(F.expr(f"sequence(_slot + 1, _slot + {_CURVE_NEIGHBOURS})"))
    is_intersecting = f"IF({boxes_intersect('_window', '_box')}, {intersects('_chains', '_outline')}, false)"
    neighbours = (
        queries.withColumn("_slot", next_slots)
        .join(shapes, "_slot")
        .where(is_intersecting)
    )
    components = materialize(
        connected_components(shapes, key, neighbours.select("_from", key), "_group")
    )
    component_edges = intersects_join(
        components.selectExpr(
            "_group AS _known", "_box AS _window", "_outline AS _chains"
        ),
        replace(layer, shapes=components, carried=("_group",)),
    )
    component_ids = components.select("_group").distinct()
    merged = connected_components(
        component_ids,
        "_group",
        component_edges.select("_known", "_group"),
        output_column,
    )
    return components.join(merged, "_group").select(key, output_column)


def _pair_columns(layer: DataFrame, other_layer: BlockedLayer) -> list[str]:
    left_columns = [
        name for name in layer.columns if name not in ("geometry", "_window", "_chains")
    ]
    return [*left_columns, *other_layer.columns]


def _candidates(
    layer: DataFrame, other_layer: BlockedLayer, condition: Sql, is_stored: bool
) -> DataFrame:
    if "geometry" in layer.columns:
        layer = extend(layer, _window="geometry.bbox", _chains=outline()).drop(
            "geometry"
        )
    return other_layer.candidates(layer, condition, is_stored)


def _edge_pairs(candidates: DataFrame) -> DataFrame:
    """Explode into edge pairs (A, B) that overlap in latitude, with B not entirely east of A."""
    return (
        candidates.selectExpr("*", "explode(_chains) AS _a")
        .where(f"{latitudes_overlap('_a.box', '_box')} AND _box.xmin <= _a.box.xmax")
        .selectExpr("*", "explode(_outline) AS _b")
        .where(
            f"{latitudes_overlap('_a.box', '_b.box')} AND _b.box.xmin <= _a.box.xmax"
        )
        .selectExpr("*", "posexplode(_a.y) AS (_i, _ay)")
        .transform(extend, **dict(zip(_EDGE_A, exploded_edge("_a", "_i"))))
        .where(
            """_i > 0 AND greatest(_ay0, _ay) >= _b.box.ymin AND least(_ay0, _ay) <= _b.box.ymax
            AND greatest(_ax0, _ax1) >= _b.box.xmin"""
        )
        .selectExpr("*", "posexplode(_b.y) AS (_j, _by)")
        .transform(extend, **dict(zip(_EDGE_B, exploded_edge("_b", "_j"))))
        .where("""_j > 0 AND greatest(_by0, _by) >= least(_ay0, _ay1)
            AND least(_by0, _by) <= greatest(_ay0, _ay1)
            AND least(_bx0, _bx1) <= greatest(_ax0, _ax1)""")
    )


def _edge_terms(edge_pairs: DataFrame) -> DataFrame:
    """Compute each edge pair's contribution to the intersection area, and its contact type.

    ``_meeting`` is 3 if the edges cross, 2 if they share a segment, 1 if they touch, otherwise 0.
    ``_noise`` bounds the rounding error in ``_planar``, the area in square degrees.
    """

    def east_offset(lat: Sql) -> Sql:
        return (
            f"(_ax0 - _bx0) + (({lat} - _ay0) * _a_slope - ({lat} - _by0) * _b_slope)"
        )

    edge_metrics = extend(
        edge_pairs,
        _south="greatest(least(_ay0, _ay1), least(_by0, _by1))",
        _north="least(greatest(_ay0, _ay1), greatest(_by0, _by1))",
        _across=overlap_length("_ax0", "_ax1", "_bx0", "_bx1"),
        _b_start=side_of_edge(_EDGE_A, "_bx0", "_by0"),
        _b_end=side_of_edge(_EDGE_A, "_bx1", "_by1"),
        _a_start=side_of_edge(_EDGE_B, "_ax0", "_ay0"),
        _a_end=side_of_edge(_EDGE_B, "_ax1", "_ay1"),
        _a_slope="IF(_ay0 = _ay1, 0D, (_ax1 - _ax0) / (_ay1 - _ay0))",
        _b_slope="IF(_by0 = _by1, 0D, (_bx1 - _bx0) / (_by1 - _by0))",
        _sign="IF((_a.side = _b.side) = ((_ay1 > _ay0) = (_by1 > _by0)), -1D, 1D)",
    )
    # Integrate only over the latitudes where A is east of B: from _from to _from + _rise.
    return extend(
        edge_metrics,
        _meeting="""CASE
            WHEN _across < 0 OR _b_start * _b_end > 0 OR _a_start * _a_end > 0 THEN 0
            WHEN _b_start * _b_end < 0 AND _a_start * _a_end < 0 THEN 3
            WHEN (_b_start = _b_end OR _a_start = _a_end) AND (_across > 0 OR _north > _south)
                THEN 2
            ELSE 1 END""",
        _lead0=east_offset("_south"),
        _lead1=east_offset("_north"),
        _width0="greatest(_lead0, 0D)",
        _width1="greatest(_lead1, 0D)",
        _rise="""(_north - _south)
            * IF(_lead0 * _lead1 < 0, greatest(_lead0, _lead1) / abs(_lead1 - _lead0), 1D)""",
        _from="IF(_lead0 < 0, _north - _rise, _south)",
        _planar="_sign * _rise * (_width0 + _width1) / 2",
        _sqm=f"_sign * {band_area('_from', '_rise', '_width0', '_width1')}",
        _noise=f"{number(EDGE_TOLERANCE_DEGREES)} * (_rise + abs(_width1 - _width0) + abs(_planar))",
    )
