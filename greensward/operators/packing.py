"""Geometry packing for shuffles. Shapes that cannot be packed are shuffled unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.packing import (
    pack_chains,
    pack_parts,
    unpack_chains,
    unpack_parts,
)
from greensward.functions.sql import extend

# SQL expression that restores the parts of a geometry encoded by ``packed``.
UNPACKED_PARTS = (
    f"coalesce(geometry.parts, {unpack_parts('geometry.packed', 'geometry.bbox')})"
)


def is_packed(layer: DataFrame) -> bool:
    return "packed" in _geometry_fields(layer)


def packed(layer: DataFrame) -> DataFrame:
    """Pack the ``geometry`` column, if present. All its fields except ``parts`` remain usable."""
    fields = _geometry_fields(layer)
    if "parts" not in fields or "packed" in fields:
        return layer
    fallback_parts = F.expr("IF(_packed IS NULL, geometry.parts, NULL)")
    geometry = (
        F.col("geometry")
        .withField("parts", fallback_parts)
        .withField("packed", F.col("_packed"))
    )
    encoded = extend(layer, _packed=pack_parts("geometry.parts", "geometry.bbox"))
    return encoded.withColumn("geometry", geometry).drop("_packed")


def unpacked(layer: DataFrame) -> DataFrame:
    """Unpack the ``geometry`` column, reversing ``packed``."""
    if not is_packed(layer):
        return layer
    geometry = (
        F.col("geometry")
        .withField("parts", F.expr(UNPACKED_PARTS))
        .dropFields("packed")
    )
    return layer.withColumn("geometry", geometry)


def match_packing(layer: DataFrame, other_layer: DataFrame) -> DataFrame:
    """Pack or unpack the geometry of ``layer`` to match ``other_layer``."""
    return packed(layer) if is_packed(other_layer) else unpacked(layer)


def shuffle_outlines(
    df: DataFrame, keys: Sequence[str], bbox_columns: Mapping[str, str]
) -> DataFrame:
    """Prepare one side of a join on ``keys`` so that its outlines are packed during the shuffle.

    ``bbox_columns`` maps each outline column that ``df`` may have to its bounding box column.
    """
    outline_columns = [
        name for name, bbox in bbox_columns.items() if {name, bbox} <= set(df.columns)
    ]
    if not outline_columns:
        return df
    pack_exprs = {}
    fallback_exprs = {}
    unpack_exprs = {}
    for name in outline_columns:
        packed_column = f"{name}_packed"
        bbox_column = bbox_columns[name]
        pack_exprs[packed_column] = pack_chains(name, bbox_column)
        fallback_exprs[name] = F.expr(f"IF({packed_column} IS NULL, {name}, NULL)")
        # spark_partition_id() is nondeterministic, so Spark won't inline this into a filter. Unlike
        # the generator in compute_once, it is still pruned if nothing reads the outline.
        decoded = f"coalesce({name}, {unpack_chains(packed_column, bbox_column)})"
        unpack_exprs[name] = F.expr(f"IF(spark_partition_id() >= 0, {decoded}, NULL)")
    shuffled = extend(df, **pack_exprs).withColumns(fallback_exprs).repartition(*keys)
    return shuffled.withColumns(unpack_exprs).drop(*pack_exprs)


def _geometry_fields(layer: DataFrame) -> list[str]:
    if "geometry" not in layer.columns:
        return []
    return getattr(layer.schema["geometry"].dataType, "names", [])
