"""Build the park layer from the tagged polygons that intersect the study areas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.geometry import (
    LON_LAT,
    WEB_MERCATOR,
    boxes_intersect,
    latitudes_overlap,
)
from greensward.functions.outline import (
    encloses,
    intersects,
    outline,
    estimate_outline_bytes,
)
from greensward.functions.projection import resolve_srid
from greensward.functions.sql import Sql, extend, let
from greensward.operators.columns import rename_columns
from greensward.operators.crs import crs_outcome, ensure_crs
from greensward.operators.keys import salt_hot_keys
from greensward.operators.ordering import assign_ids, first_per_key
from greensward.operators.packing import (
    UNPACKED_PARTS,
    packed,
    match_packing,
    shuffle_outlines,
    unpacked,
)
from greensward.operators.shapes import keep_polygons, with_geometry, with_validity
from greensward.operators.tags import filter_by_tags, flatten_tags
from greensward.plans.settings import PARK_TAGS
from greensward.runtime import fits_broadcast, materialize

FEATURE_KEY = ("element", "id")
PARK_KEY = ("osm_element", "osm_id")
PARK_TAG_COLUMNS = ("name", "leisure", "access", "operator", "landuse")
PARK_COLUMNS = ("park_id", *PARK_KEY, *PARK_TAG_COLUMNS)
PARK_SCHEMA = (
    "park_id bigint, osm_element string, osm_id bigint, name string, leisure string, "
    "access string, operator string, landuse string, source_srid int, geometry_status string"
)


def read_features(features: DataFrame) -> DataFrame:
    """Parse the geometry of raw map features, leaving each in its source CRS."""
    return with_geometry(features, srid="srid")


def latest_versions(features: DataFrame) -> DataFrame:
    """Deduplicate features, keeping the highest version and breaking ties by lowest place ID."""
    return first_per_key(features, FEATURE_KEY, [F.desc("version"), "place_id"])


def current_features(features: DataFrame) -> DataFrame:
    """Return each raw feature's latest usable version in lon/lat, validated in its source CRS."""
    return latest_versions(ensure_crs(with_validity(read_features(features))))


def current_points(features: DataFrame) -> DataFrame:
    """Return the ``current_features`` that are points, skipping the costly polygon validation."""
    return latest_versions(ensure_crs(read_features(features))).where(
        "geometry.kind = 'Point'"
    )


def within_own_place(
    features: DataFrame, boundaries: DataFrame, raw_features: DataFrame
) -> DataFrame:
    """Return the features that intersect the boundary of their ``place_id``, without clipping.

    Features can be heavily skewed towards one place, so the boundaries are broadcast if they are
    small enough. Otherwise the join is salted, with hot keys detected from ``raw_features``.
    """
    outlines = materialize(
        boundaries.where("geometry.bbox IS NOT NULL").selectExpr(
            "place_id", "geometry.bbox AS _bounds", f"{outline()} AS _border"
        )
    )
    df, join_keys = packed(features), ["place_id"]
    if fits_broadcast(
        outlines.selectExpr(f"sum({estimate_outline_bytes('_border')})").first()[0] or 0
    ):
        outlines = F.broadcast(outlines)
    else:
        df, outlines = salt_hot_keys(
            df, outlines, raw_features.select("place_id"), FEATURE_KEY
        )
        join_keys.append("_salt")
        outlines = shuffle_outlines(outlines, join_keys, {"_border": "_bounds"})
    conditions = [
        *(df[key] == outlines[key] for key in join_keys),
        F.expr(_intersects_boundary()),
    ]
    return match_packing(
        df.join(outlines, conditions, "left_semi").drop("_salt"), features
    )


def select_parks(
    features: DataFrame,
    boundaries: DataFrame,
    tags: Mapping[str, Sequence[str]] = PARK_TAGS,
    accept_nad83: bool = False,
    in_ranges: bool = False,
    pack: bool = False,
) -> Split:
    """Select parks from raw features without assigning IDs; reject those in an unsupported CRS.

    Invalid geometries are kept and flagged in ``geometry_status``. ``source_srid`` is the raw SRID.
    ``in_ranges`` range-partitions the parks by key, so sorting by it needs no further shuffle.
    ``pack`` leaves geometries packed, for callers that store or shuffle them next.
    """
    srid_cols = {
        "source_srid": F.col("srid"),
        "srid": F.expr(resolve_srid("srid", accept_nad83)),
    }
    tagged = flatten_tags(filter_by_tags(features, tags), PARK_TAG_COLUMNS).withColumns(
        srid_cols
    )
    polygons = keep_polygons(read_features(tagged))
    reprojected = ensure_crs(with_validity(polygons))
    versions = within_own_place(packed(reprojected), boundaries, tagged)
    parks = latest_versions(
        versions.repartitionByRange(*FEATURE_KEY) if in_ranges else versions
    )
    renamed = rename_columns(
        parks if pack else unpacked(parks), dict(zip(FEATURE_KEY, PARK_KEY))
    )
    unsupported_crs = tagged.where(
        f"srid IS NULL OR srid NOT IN ({LON_LAT}, {WEB_MERCATOR})"
    )
    rejected = extend(
        keep_polygons(read_features(unsupported_crs)), reason=crs_outcome()
    )
    return Split(
        renamed.select(
            *PARK_KEY, *PARK_TAG_COLUMNS, "source_srid", "geometry_status", "geometry"
        ),
        rejected.select(*FEATURE_KEY, "place_id", "srid", "reason"),
    )


def prepare_amenities(
    features: DataFrame,
    boundaries: DataFrame,
    tags: Mapping[str, Sequence[str]] = PARK_TAGS,
    strict: bool = False,
    accept_nad83: bool = False,
    pack: bool = False,
) -> Split:
    """Build the park layer, assigning ``park_id`` sequentially from 1 in OSM key order.

    If ``pack`` is set, geometries are materialized and returned packed.
    """
    selected = select_parks(
        features, boundaries, tags, accept_nad83, in_ranges=True, pack=pack
    )
    parks, rejected = selected.enforced(strict)
    return Split(assign_ids(parks, PARK_KEY, "park_id"), rejected)


def _intersects_boundary() -> Sql:
    """Test for intersection by first vertex, which usually suffices, then by nearby chains."""
    first_vertex = (f"get(get(flatten(shape.parts), 0).{axis}, 0)" for axis in "xy")
    nearby_chains = (
        f"filter(_border, chain -> {latitudes_overlap('chain.box', 'geometry.bbox')})"
    )
    full_check = let(
        "own",
        outline("shape"),
        let("border", nearby_chains, intersects("own", "border")),
    )
    unpacked_geom = f"named_struct('kind', geometry.kind, 'parts', {UNPACKED_PARTS})"
    predicate = let(
        "shape", unpacked_geom, f"{encloses('_border', *first_vertex)} OR {full_check}"
    )
    return f"IF({boxes_intersect('geometry.bbox', '_bounds')}, {predicate}, false)"
