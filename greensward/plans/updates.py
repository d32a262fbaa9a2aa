"""Incremental upserts for the zone and map feature tables.

Each merge keeps the latest row per key under a total ordering, and stored rows retain their source
metadata. Merges are therefore idempotent and independent of batching and arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.sql import extend, union_all
from greensward.operators.crs import with_crs_outcome
from greensward.operators.ordering import first_per_key
from greensward.plans.amenities import FEATURE_KEY, latest_versions, read_features
from greensward.plans.zones import read_zone_updates, unique_zones
from greensward.sources.tables import KeyedTable

_FEATURE_COLUMNS = (*FEATURE_KEY, "version", "place_id", "tags", "srid", "geometry")


def zone_changes(responses: DataFrame) -> Split:
    """Return the last feature of the latest boundary response for each geoid, in EPSG:4326.

    Features with a null geoid or a missing or unsupported CRS are rejected.
    """
    features, rejected_responses = read_zone_updates(responses)
    reject_reason = """CASE WHEN geoid IS NULL THEN 'no_geoid'
        WHEN crs_outcome IN ('missing_crs', 'unsupported_crs') THEN crs_outcome END"""
    valid_features, rejected_features = Split.by_reason(
        extend(with_crs_outcome(features), reason=reject_reason).drop("crs_outcome"),
        ["response_id", "fetched_at", "feature_no"],
    )
    return Split(
        first_per_key(valid_features, ["geoid"], _latest_zone_order()),
        union_all([rejected_responses, rejected_features]),
    )


def latest_feature_states(states: DataFrame) -> DataFrame:
    """Return the highest version of each feature, preferring downloads over edits on ties."""
    return first_per_key(states, FEATURE_KEY, _latest_state_order())


def _latest_zone_order() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id"), F.desc("feature_no")]


def _latest_state_order() -> list[Column]:
    return [F.desc("version"), F.desc_nulls_first("edit_id")]


class ZoneTable:
    """The persisted zone table, updated from boundary responses.

    Each zone's original row is kept alongside its latest update to distinguish updates from inserts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, ["geoid", "is_update"], _latest_zone_order()
        )

    def start(self, zones: DataFrame) -> None:
        """Deduplicate the prepared ``zones`` and overwrite the table with them."""
        self._table.replace(
            extend(
                unique_zones(zones).kept,
                response_id="bigint(NULL)",
                feature_no="int(NULL)",
                fetched_at="timestamp(NULL)",
                is_update="false",
            )
        )

    def apply(self, responses: DataFrame) -> DataFrame:
        """Upsert the latest row per tract, replacing all columns, and return the rejected rows."""
        changes, rejected = zone_changes(responses)
        self._table.upsert(extend(changes, is_update="true"))
        return rejected

    def read(self) -> DataFrame:
        """Return the current zones, with ``merge_action`` relative to the initial load."""
        stored_zones = self._table.read()
        originals = stored_zones.where("NOT is_update")
        updates = stored_zones.where("is_update")
        unchanged = extend(
            originals.join(updates, "geoid", "left_anti"), merge_action="'kept'"
        )
        original_keys = originals.selectExpr("geoid", "'replaced' AS merge_action")
        changed = updates.join(original_keys, "geoid", "left").fillna(
            "inserted", "merge_action"
        )
        return unchanged.unionByName(changed).drop("is_update")


class FeatureTable:
    """The persisted map feature table, updated from the edit feed.

    Deletes are stored as tombstones so that an older, late-arriving edit cannot restore a deleted
    feature.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, FEATURE_KEY, _latest_state_order())

    def start(self, features: DataFrame) -> None:
        """Overwrite the table with the latest version of each downloaded feature."""
        latest = read_features(latest_versions(features.select(*_FEATURE_COLUMNS)))
        self._table.replace(extend(latest, edit_id="bigint(NULL)", is_deleted="false"))

    def apply(self, edits: DataFrame) -> None:
        """Merge inserts, updates and deletes into the table."""
        states = edits.selectExpr(
            *_FEATURE_COLUMNS, "edit_id", "edit_type = 'delete' AS is_deleted"
        )
        self._table.upsert(read_features(latest_feature_states(states)))

    def read(self) -> DataFrame:
        """Return non-deleted features, each with the ``edit_id`` that last changed it, if any."""
        return self._table.read().where("NOT is_deleted").drop("is_deleted")
