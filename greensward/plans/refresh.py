"""Incrementally update access metrics from park edits without rerunning the whole study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greensward.functions.geometry import make_line, make_point
from greensward.functions.sql import extend, summarize, union_all
from greensward.operators.blocks import block_layer
from greensward.operators.columns import select_existing
from greensward.operators.keys import with_bloom_filter_flag
from greensward.operators.packing import packed, match_packing, unpacked
from greensward.operators.proximity import nearest_join
from greensward.operators.shapes import keep_valid
from greensward.plans.access import locate_zones, rate_zones
from greensward.plans.amenities import (
    FEATURE_KEY,
    PARK_KEY,
    latest_versions,
    select_parks,
)
from greensward.plans.settings import StudySettings
from greensward.plans.updates import latest_feature_states
from greensward.runtime import run_concurrently, materialize
from greensward.sources.tables import KeyedTable

_KEY = list(FEATURE_KEY)
_STATE_COLUMNS = (*FEATURE_KEY, "version", "edit_id")
_UNRATED_COLUMNS = (
    "geoid",
    "total_pop",
    "previous_tier",
    "geometry",
    "geometry_status",
    "lon",
    "lat",
)

_LANDMARKS_PER_DEGREE = 32


class AccessTable:
    """Persisted access metrics, plus each feature's version and, for valid parks, its geometry.

    Parks are keyed by OSM ID here, because sequential IDs would shift with every edit.
    Geometries are stored packed, unless the table was initialized with unpacked geometries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        places: DataFrame,
        settings: StudySettings = StudySettings(),
    ):
        self._zones = KeyedTable(spark, f"{path}/zones", ["geoid"])
        self._features = KeyedTable(spark, f"{path}/features", FEATURE_KEY)
        self._places = places
        self._settings = settings

    def start(self, zones: DataFrame, features: DataFrame) -> None:
        """Compute initial metrics for the enriched ``zones`` from raw ``features``; store both."""
        states = extend(latest_versions(features), edit_id="bigint(NULL)")
        with_centroids, _ = run_concurrently(
            zones.sparkSession,
            lambda: locate_zones(zones),
            lambda: self._features.replace(self._with_park_shapes(states, features)),
        )
        metrics = self._rate(packed(with_centroids), self._features.read())
        self._zones.replace(extend(metrics, previous_tier="access_tier"))

    def refresh(self, edits: DataFrame) -> int:
        """Apply edits, recompute the potentially affected zones and return their count.

        Features are upserted last, so a retry after a failure still treats the same edits as new.
        """
        stored = self._features.read()
        latest_edits = latest_feature_states(edits)
        candidates, unchanged = _split_by_bloom_filter(stored, edits.select(*_KEY))
        existing = candidates.join(edits, _KEY, "left_semi").select(*_STATE_COLUMNS)
        newer = latest_feature_states(
            existing.union(latest_edits.select(*_STATE_COLUMNS))
        ).exceptAll(existing)
        new_edits = materialize(
            latest_edits.join(newer, list(_STATE_COLUMNS), "left_semi")
        )
        if new_edits.isEmpty():
            return 0
        edited = self._with_park_shapes(
            new_edits, new_edits.where("edit_type != 'delete'")
        )
        after = materialize(match_packing(edited, stored))
        before = candidates.join(after, _KEY, "left_semi")
        affected_zones = materialize(self._affected(before.unionByName(after)))
        features = union_all(
            [unchanged, candidates.join(after, _KEY, "left_anti"), after]
        )
        self._zones.upsert(
            self._rate(affected_zones, _find_candidate_parks(features, affected_zones))
        )
        self._features.upsert(after)
        return affected_zones.count()

    def read(self) -> DataFrame:
        """Read the current metrics. ``previous_tier`` is the tier as of the initial load."""
        return unpacked(self._zones.read())

    def _with_park_shapes(self, states: DataFrame, features: DataFrame) -> DataFrame:
        park_options = self._settings.park_tags, self._settings.accept_nad83
        parks = keep_valid(select_parks(features, self._places, *park_options).kept)
        geometries = parks.select(*PARK_KEY, "geometry").toDF(*FEATURE_KEY, "geometry")
        return states.select(*_STATE_COLUMNS).join(packed(geometries), _KEY, "left")

    def _rate(self, zones: DataFrame, features: DataFrame) -> DataFrame:
        parks = block_layer(
            features.withColumnsRenamed(dict(zip(_KEY, PARK_KEY))), PARK_KEY
        )
        return rate_zones(
            select_existing(zones, _UNRATED_COLUMNS), parks, self._settings.thresholds
        )

    def _affected(self, changed: DataFrame) -> DataFrame:
        """Find zones where a changed geometry may overlap or be as close as the nearest park."""
        zones = keep_valid(self._zones.read())
        change_index = block_layer(changed, _STATE_COLUMNS)
        bboxes = zones.selectExpr("geoid", "geometry.bbox AS _window")
        overlapping = change_index.candidates(bboxes, is_stored=True)
        centroids = zones.selectExpr(
            "geoid", "lon", "lat", "coalesce(nearest_degrees, double('inf')) AS present"
        )
        nearby = nearest_join(centroids, change_index, limit="present")
        affected_ids = materialize(
            overlapping.select("geoid").union(nearby.select("geoid")).distinct()
        )
        candidates, _ = _split_by_bloom_filter(zones, affected_ids)
        return candidates.join(affected_ids, "geoid", "left_semi")


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys`` and definite non-matches, which need no join."""
    flagged = with_bloom_filter_flag(df, keys, "_marked")
    return flagged.where("_marked").drop("_marked"), flagged.where("NOT _marked").drop(
        "_marked"
    )


def _find_candidate_parks(features: DataFrame, zones: DataFrame) -> DataFrame:
    """Find parks that may overlap or be nearest to one of ``zones``, using only bounding boxes.

    The smallest park in each grid cell is a landmark. The far side of a zone's nearest landmark
    bounds its search radius, so parks only need to be streamed against those search windows.
    """
    bboxes = features.where("geometry.bbox IS NOT NULL").select(*_KEY, "geometry.bbox")
    gridded = extend(
        bboxes.select("bbox.*"),
        span="hypot(xmax - xmin, ymax - ymin)",
        **{axis: f"floor({axis}min * {_LANDMARKS_PER_DEGREE})" for axis in "xy"},
    )
    smallest = summarize(gridded, ["x", "y"], park="min((span, xmin, ymin))")
    landmarks = extend(
        smallest, span="park.span", geometry=make_point("park.xmin", "park.ymin")
    )
    nearest = nearest_join(
        zones.select("geoid", "lon", "lat", "geometry.bbox.*"),
        block_layer(landmarks, ["x", "y"], ["span"]),
    )
    bounds = (
        f"array(least({axis}min, {centre} - reach), greatest({axis}max, {centre} + reach))"
        for axis, centre in (("x", "lon"), ("y", "lat"))
    )
    windows = extend(
        nearest, reach="planar_degrees + span + 1e-9", geometry=make_line(*bounds)
    )
    window_index = block_layer(materialize(windows), ["geoid"])
    matches = window_index.candidates(bboxes.toDF(*_KEY, "_window"), is_stored=True)
    candidates, _ = _split_by_bloom_filter(features, matches.select(*_KEY))
    return materialize(candidates)
