"""Batch and streaming jobs that apply boundary updates, survey responses and map edits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from greensward.analysis import boundaries
from greensward.functions.geometry import shape_columns
from greensward.operators.tags import flatten_tags
from greensward.plans.access import AVAILABILITY, PROXIMITY
from greensward.plans.amenities import FEATURE_KEY
from greensward.plans.attributes import NUMERIC_COLUMNS
from greensward.plans.refresh import AccessTable
from greensward.plans.runner import open_study
from greensward.plans.updates import FeatureTable, ZoneTable, zone_changes
from greensward.plans.zones import ZONE_COLUMNS
from greensward.runtime import materialize
from greensward.streaming.attributes import SurveyUpsert
from greensward.streaming.edits import EditActivity, ParkHistory, StaleZones

log = logging.getLogger(__name__)


def upsert_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly downloaded boundaries into the zone table and return the result."""
    study = open_study(spark, data_dir)
    table = ZoneTable(spark, study.folder.table_path("zones"))
    table.start(study.zones)
    study.folder.save_set_aside(
        "boundary_replies", table.apply(study.table("boundary_responses"))
    )
    return table.read().selectExpr(
        *ZONE_COLUMNS, *shape_columns(), "merge_action", "response_id"
    )


def boundary_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a crosswalk from old to redrawn tracts, with area-weighted population allocation."""
    study = open_study(spark, data_dir)
    updated_zones = zone_changes(study.table("boundary_responses")).kept
    return boundaries.build_boundary_crosswalk(
        study.valid_zones, updated_zones, study.attributes
    )


def merge_feature_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit feed's inserts, updates and deletes and return the current map features."""
    study = open_study(spark, data_dir)
    table = FeatureTable(spark, study.folder.table_path("features"))
    table.start(study.table("tagged_features"))
    table.apply(study.table("feature_edits"))
    return flatten_tags(table.read(), ["name", "leisure"]).selectExpr(
        *FEATURE_KEY,
        "version",
        "place_id",
        "edit_id",
        "name",
        "leisure",
        "srid",
        *shape_columns(),
    )


def refresh_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh access metrics, recomputing only the tracts affected by park edits."""
    study = open_study(spark, data_dir)
    path = study.folder.table_path("current_access")
    table = AccessTable(spark, path, materialize(study.places), study.settings)
    table.start(study.enriched_zones, study.table("tagged_features"))
    log.info("Rated %d zones again", table.refresh(study.table("feature_edits")))
    return table.read().select(
        "geoid",
        "intersecting_park_count",
        AVAILABILITY,
        "nearest_osm_element",
        "nearest_osm_id",
        PROXIMITY,
        "previous_tier",
        "access_tier",
    )


def stream_survey_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the survey response stream and return the attributes for every survey year."""
    study = open_study(spark, data_dir)
    job = SurveyUpsert(spark, study.folder.table_path("attributes"))
    return job.backfill(study.raw_path("survey_responses")).select(
        "survey_year", "geoid", *NUMERIC_COLUMNS, "response_id", "fetched_at"
    )


def stream_park_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the edit stream and return the version history of each park."""
    study = open_study(spark, data_dir)
    job = ParkHistory(spark, study.folder.table_path("park_history"))
    return job.backfill(study.raw_path("feature_edits"))


def stream_edit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the edit stream and return daily counts of edits and late arrivals per place."""
    study = open_study(spark, data_dir)
    job = EditActivity(spark, study.folder.table_path("edit_activity"))
    return job.backfill(study.raw_path("feature_edits"))


def stream_stale_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the edit stream and return the tracts affected by park edits."""
    study = open_study(spark, data_dir)
    job = StaleZones(spark, study.folder.table_path("stale_zones"), study.valid_zones)
    return job.backfill(study.raw_path("feature_edits"))
