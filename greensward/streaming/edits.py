"""Streaming jobs that consume the map edit feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.functions.sql import extend, summarize
from greensward.operators.blocks import block_layer
from greensward.operators.crs import ensure_crs
from greensward.operators.ordering import first_per_key, with_next_value
from greensward.operators.overlay import relate_join
from greensward.operators.shapes import keep_valid
from greensward.operators.tags import has_any_tag, tag
from greensward.plans.amenities import FEATURE_KEY, read_features
from greensward.plans.settings import PARK_TAGS
from greensward.runtime import materialize
from greensward.streaming.feed import EDIT_SCHEMA, FeedJob

_DAY_MICROSECONDS = 24 * 60 * 60 * 1_000_000


def is_park_after_edit() -> Column:
    """Return a predicate that is true if the feature is a park after the edit."""
    return (F.col("edit_type") != "delete") & has_any_tag(PARK_TAGS)


class ParkHistory(FeedJob):
    """Track the version history (SCD Type 2) of every feature that was ever a park.

    Versions of other features are stored too, because any of them may become a park later.
    ``valid_to`` is derived at read time, so a late-arriving version corrects its predecessor.
    """

    feed_schema = EDIT_SCHEMA
    table_schema = (
        "element string, id bigint, version int, edit_id bigint, edit_type string, "
        "is_park boolean, name string, valid_from timestamp"
    )
    key = (*FEATURE_KEY, "version")
    newest_by = ("edit_id",)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *FEATURE_KEY,
            "version",
            "edit_id",
            "edit_type",
            is_park_after_edit().alias("is_park"),
            tag("name").alias("name"),
            F.col("edited_at").alias("valid_from"),
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.table.upsert(first_per_key(batch_df, self.key, [F.desc("edit_id")]))

    def result(self) -> DataFrame:
        versions = self.table.read()
        park_keys = versions.where("is_park").select(*FEATURE_KEY).distinct()
        park_versions = materialize(
            versions.join(park_keys, list(FEATURE_KEY), "left_semi").drop("edit_id")
        )
        history = with_next_value(
            park_versions, FEATURE_KEY, "version", "valid_from", "valid_to"
        )
        return extend(history, is_current="valid_to IS NULL")


class EditActivity(FeedJob):
    """Count edits per place and UTC edit date.

    Deduplication state keeps every ``edit_id``, since a duplicate may arrive arbitrarily late.
    """

    feed_schema = EDIT_SCHEMA
    table_schema = (
        "place_id bigint, edit_date date, edit_count bigint, creates bigint, modifies bigint, "
        "deletes bigint, park_edits bigint, late_edits bigint"
    )
    key = ("place_id", "edit_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        edited_us = "unix_micros(edited_at)"
        received_us = "unix_micros(received_at)"
        epoch_day = f"int(({edited_us} - pmod({edited_us}, {_DAY_MICROSECONDS})) div {_DAY_MICROSECONDS})"
        edits = stream_df.withColumn("is_park", has_any_tag(PARK_TAGS)).selectExpr(
            "edit_id",
            "place_id",
            "edit_type",
            "is_park",
            f"date_from_unix_date({epoch_day}) AS edit_date",
            f"{received_us} - {edited_us} > {_DAY_MICROSECONDS} AS is_late",
        )
        return summarize(
            edits.dropDuplicates(["edit_id"]),
            ["place_id", "edit_date"],
            edit_count="count(*)",
            creates="count_if(edit_type = 'create')",
            modifies="count_if(edit_type = 'modify')",
            deletes="count_if(edit_type = 'delete')",
            park_edits="count_if(is_park)",
            late_edits="count_if(is_late)",
        )

    def absorb(self, batch_df: DataFrame) -> None:
        self.table.upsert(batch_df)


class StaleZones(FeedJob):
    """Track zones affected by park edits, whose published metrics may be stale.

    Zones are grouped into blocks once at initialization, and every micro-batch is joined to them.
    """

    feed_schema = EDIT_SCHEMA
    table_schema = (
        "geoid string, edit_id bigint, element string, id bigint, edited_at timestamp"
    )
    key = ("geoid", "edit_id")

    def __init__(self, spark: SparkSession, path: str, zones: DataFrame):
        super().__init__(spark, path)
        self._zones = block_layer(materialize(keep_valid(zones)), ["geoid"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_park_after_edit())

    def absorb(self, batch_df: DataFrame) -> None:
        parks = ensure_crs(
            keep_valid(read_features(batch_df.dropDuplicates(["edit_id"])))
        )
        edit_columns = ["edit_id", *FEATURE_KEY, "edited_at"]
        matches = relate_join(parks.select(*edit_columns, "geometry"), self._zones)
        self.table.upsert(matches.select("geoid", *edit_columns))

    def result(self) -> DataFrame:
        return summarize(
            self.table.read(),
            ["geoid"],
            edit_count="count(*)",
            park_count="count(DISTINCT element, id)",
            first_edited_at="min(edited_at)",
            last_edited_at="max(edited_at)",
        )
