"""Spatial blocking: generate candidate pairs for spatial joins without a cross join.

A layer is sorted along a Hilbert curve and split into blocks of ``BLOCK_SIZE`` neighbouring shapes.
Blocks are grouped recursively up to a single root, forming a packed Hilbert R-tree (Kamel and
Faloutsos, 1993). The search side of a join traverses the levels using equi-joins on the block
number and prunes blocks by their bounding boxes.

Blocks are sized by row count rather than area, so there is no cell size to tune. A city with a
third of all shapes just has more blocks, and no join key has more than a few blocks' rows on the
indexed side. Each shape belongs to exactly one block, so there is no replication and there are no
duplicate pairs. Hot blocks are salted to handle skew, unless their level can be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.functions.curve import hilbert_key
from greensward.functions.geometry import boxes_intersect, extent, latitudes_overlap
from greensward.functions.outline import outline, estimate_outline_bytes
from greensward.functions.sql import Sql, extend, summarize
from greensward.operators.columns import existing_columns
from greensward.operators.keys import JoinSide
from greensward.operators.ordering import number_rows
from greensward.operators.packing import packed, shuffle_outlines, unpacked
from greensward.runtime import save_and_reload

BLOCK_BITS = 5
BLOCK_SIZE = 1 << BLOCK_BITS

# Shuffle joins use bundles of eight blocks to reduce the fan-out of each search row.
_BUNDLE_BITS = 3

# Maps the outline column on each side of a join to its bounding box column.
_OUTLINE_BBOX_COLUMNS = {"_outline": "_box", "_chains": "_window"}

# Upper bound on row size, excluding the outline and string columns.
_ROW_BYTES = 128
_BOX_BYTES = 48


@dataclass(frozen=True)
class BlockedLayer:
    """A persisted, spatially indexed layer that can be reused across joins.

    ``shapes`` has the layer's ``scope``, ``key`` and ``carried`` columns, plus each shape's
    ``_box``, ``_outline`` and ``_slot`` (its position in Hilbert order). ``slots`` is the shape
    count, ``scopes`` the scope count and ``size`` the estimated size in bytes.
    """

    shapes: DataFrame
    key: tuple[str, ...]
    carried: tuple[str, ...]
    scope: tuple[str, ...]
    slots: int
    scopes: int
    size: int

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and carried columns included in every joined pair."""
        return self.key + self.carried

    def keys_only(self) -> BlockedLayer:
        """Return a copy of the layer without the carried columns."""
        return replace(self, shapes=self.shapes.drop(*self.carried), carried=())

    def suffixed(self, suffix: str) -> BlockedLayer:
        """Return a copy with ``suffix`` appended to the key and carried columns, for self-joins."""
        return replace(
            self,
            shapes=self.shapes.withColumnsRenamed(
                {name: name + suffix for name in self.columns}
            ),
            key=tuple(name + suffix for name in self.key),
            carried=tuple(name + suffix for name in self.carried),
        )

    def as_searches(self) -> DataFrame:
        """Return the shapes in the schema expected for the search side of a join."""
        geometry_columns = "_box AS _window", "_outline AS _chains"
        return self.shapes.selectExpr(*self.scope, *self.columns, *geometry_columns)

    def whole(self) -> JoinSide:
        """Return all shapes as a ``JoinSide``."""
        return JoinSide(self.shapes, self.size)

    def narrowed_to(self, required_slots: DataFrame) -> JoinSide:
        """Pre-filter for a ``_slot`` join with ``required_slots`` to avoid shuffling unused shapes.

        The slots are broadcast as a bitmap. If it is too large to broadcast, all shapes are kept.
        """
        word_index = "_slot div 64"
        bit_mask = "shiftleft(1L, int(_slot % 64))"
        bitmap = summarize(
            extend(required_slots, _word=word_index),
            ["_word"],
            _bits=f"bit_or({bit_mask})",
        )
        if not (bitmap_side := JoinSide.counted(bitmap)).is_small:
            return self.whole()
        joined = extend(self.shapes, _word=word_index).join(bitmap_side.hinted, "_word")
        return JoinSide(
            joined.where(f"(_bits & {bit_mask}) != 0").drop("_word", "_bits"), self.size
        )

    def levels(
        self, entries: DataFrame, *aggregates: Column, bits: int = BLOCK_BITS
    ) -> list[JoinSide]:
        """Build the index levels, from the coarsest blocks down to the leaf ``entries``.

        ``entries`` has the ``_slot``, ``_box`` and a few numeric columns for a subset of shapes.
        Blocks have the same columns, with the numeric ones rolled up by ``aggregates``. The parent
        of a large level is persisted so that the level is not rescanned for every level above it.
        The lowest blocks have ``2 ** bits`` slots.
        """
        bounds = F.expr(f"{extent('_box')} AS _box")
        levels, entry_count = [], self.slots
        while True:
            levels.insert(
                0, JoinSide(entries, (entry_count + self.scopes) * _ROW_BYTES)
            )
            if entry_count <= 1 << bits:
                return levels
            parent_slot = F.expr(f"shiftright(_slot, {bits}) AS _slot")
            blocks = entries.groupBy(*self.scope, parent_slot).agg(bounds, *aggregates)
            entries = blocks if levels[0].is_small else save_and_reload(blocks)
            entry_count = -(-entry_count >> bits)
            bits = BLOCK_BITS

    def start(self, searches: DataFrame) -> DataFrame:
        """Assign each search to the root ``_block`` of the index."""
        return extend(searches, _block="explode(array(0L))")

    def members(
        self,
        searches: DataFrame,
        level: JoinSide,
        id_columns: Sequence[str] = (),
        bits: int = BLOCK_BITS,
    ) -> DataFrame:
        """Join each search to the rows of ``level`` in its ``_block``."""
        children = extend(level.rows, _block=f"shiftright(_slot, {bits})")
        join_keys = [*self.scope, "_block"]
        return join_outlines(
            level._replace(rows=children), searches, join_keys, id_columns
        )

    def candidates(
        self, searches: DataFrame, condition: Sql = "true", is_stored: bool = False
    ) -> DataFrame:
        """Join each row of ``searches`` to the shapes whose box intersects its ``_window``.

        Searches may include their own outline as ``_chains``. Chains are filtered to each block's
        latitude range, so a large shape is not replicated in full to every block it covers. Pass
        expensive predicates as ``condition``, as Spark may run a later filter before the box test.

        A search with a ``_known`` value excludes shapes whose ``_group`` equals it, and prunes
        blocks that contain only such shapes.

        Set ``is_stored`` if ``searches`` is cheap to read twice. Hot blocks are then detected with
        a second scan instead of persisting a copy of each search for every block it matches.
        """
        bbox_filter = boxes_intersect("_window", "_box")
        aggregates = []
        if "_known" in searches.columns:
            bbox_filter += " AND NOT _group <=> _known"
            is_single_group = "min(_group) = max(_group) AND count(_group) = count(*)"
            aggregates = [F.expr(f"IF({is_single_group}, min(_group), NULL) AS _group")]
        if self.whole().is_small:
            bits, block_filter = BLOCK_BITS, bbox_filter
            *levels, _ = self.levels(self.shapes, *aggregates)
        else:
            bits = BLOCK_BITS + _BUNDLE_BITS
            levels = self._bundled_levels(aggregates)
            block_filter = f"IF({bbox_filter}, exists(_boxes, box -> {boxes_intersect('_window', 'box')}), false)"
        leaf_searches = (
            self._descend(searches, levels, block_filter)
            if levels
            else self.start(searches)
        )
        id_columns = (
            [name for name in searches.columns if name != "_chains"]
            if is_stored
            else ()
        )
        pairs = self.members(leaf_searches, self.whole(), id_columns, bits)
        return pairs.where(f"IF({bbox_filter}, {condition}, false)")

    def _bundled_levels(self, aggregates: Sequence[Column]) -> list[JoinSide]:
        """Build the index levels down to bundles, which list their blocks' bounds in ``_boxes``."""
        offsets = range(1 << _BUNDLE_BITS)
        block_offset = f"shiftright(_slot, {BLOCK_BITS}) % {len(offsets)}"
        boxes = ", ".join(
            extent(f"IF({block_offset} = {offset}, _box, NULL)") for offset in offsets
        )
        boxes_array = F.expr(f"array({boxes}) AS _boxes")
        *levels, _ = self.levels(
            self.shapes, boxes_array, *aggregates, bits=BLOCK_BITS + _BUNDLE_BITS
        )
        row_bytes = _ROW_BYTES + len(offsets) * _BOX_BYTES
        return [
            level._replace(size=level.size // _ROW_BYTES * row_bytes)
            for level in levels
        ]

    def _descend(
        self, searches: DataFrame, levels: list[JoinSide], block_filter: Sql
    ) -> DataFrame:
        """Traverse the index, pairing each search with every matching leaf ``_block``.

        If a level needs a shuffle, the traversal uses only IDs and search windows, and the payload
        columns are joined back once at the end.
        """
        overlapping_chains = (
            f"filter(_chains, chain -> {latitudes_overlap('chain.box', '_box')})"
        )
        pruned_chains = (
            f"IF(size(_chains) > 2, {overlapping_chains}, _chains) AS _chains"
        )
        output_columns = [
            pruned_chains if name == "_chains" else name for name in searches.columns
        ]
        payload = None
        if not levels[-1].is_small:
            persisted = save_and_reload(
                extend(searches, _search="monotonically_increasing_id()")
            )
            probe_columns = [
                name
                for name in persisted.columns
                if name in (*self.scope, "_window", "_known")
            ]
            searches, payload = persisted.select(
                "_search", *probe_columns
            ), persisted.drop(*probe_columns)
        frontier = self.start(searches)
        for level in levels:
            matches = self.members(frontier, level).where(block_filter)
            frontier = matches.selectExpr(*searches.columns, "_slot AS _block")
        matches = matches if payload is None else matches.join(payload, "_search")
        return matches.selectExpr(*output_columns, "_slot AS _block")


def join_outlines(
    side: JoinSide,
    searches: DataFrame,
    join_keys: Sequence[str],
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Join like ``side.matched_with(searches)``, packing both sides' outlines for any shuffle."""
    if side.is_small:
        return side.matched_with(searches, join_keys)
    salted_keys = [*join_keys, "_salt"]
    salted_sides = side.salted_with(searches.drop("_pair_salt"), join_keys, id_columns)
    search_df, lookup_df = (
        shuffle_outlines(df, salted_keys, _OUTLINE_BBOX_COLUMNS) for df in salted_sides
    )
    return search_df.join(lookup_df, salted_keys).withColumnRenamed(
        "_salt", "_pair_salt"
    )


def pair_grouping_keys(pairs: DataFrame, id_columns: Sequence[str]) -> list[str]:
    """Return grouping keys that give one row per pair identified by ``id_columns``.

    Including the shuffle keys lets Spark reuse the existing partitioning and avoid another shuffle.
    """
    if "_pair_salt" not in pairs.columns:
        return list(id_columns)
    return [*id_columns, *existing_columns(pairs, ["_block", "_slot", "_pair_salt"])]


def block_layer(
    layer: DataFrame,
    key: Sequence[str],
    carried: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> BlockedLayer:
    """Sort and persist a lon/lat layer for spatial joins, dropping empty geometries.

    ``key`` identifies a shape, and the lowest key breaks ties. The key and ``carried`` columns are
    included in every joined pair. Searches only match shapes with the same ``scope`` values.
    """
    columns = [*scope, *key, *carried]
    sorted_shapes = (
        extend(
            layer.where("geometry.bbox IS NOT NULL"),
            _curve=hilbert_key("geometry.bbox"),
        )
        .transform(packed)
        .orderBy(*scope, "_curve", *key)
        .transform(unpacked)
        .selectExpr(*columns, "geometry.bbox AS _box", f"{outline()} AS _outline")
    )
    string_columns = [name for name, dtype in sorted_shapes.dtypes if dtype == "string"]
    string_bytes = (
        f"octet_length(concat_ws('', array({', '.join(string_columns)})))"
        if string_columns
        else "0"
    )
    row_bytes = f"{_ROW_BYTES} + {string_bytes} + {estimate_outline_bytes('_outline')}"
    shapes, slot_count, size_bytes = number_rows(
        sorted_shapes, "_slot", first=0, weight=row_bytes
    )
    scope_count = shapes.select(*scope).distinct().count() if scope else 1
    return BlockedLayer(
        shapes,
        tuple(key),
        tuple(carried),
        tuple(scope),
        slot_count,
        scope_count,
        size_bytes,
    )
