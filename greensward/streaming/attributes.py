"""Streaming upserts of survey responses into the attribute table for all survey years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greensward.plans.attributes import ATTRIBUTE_SCHEMA, REPLY_ORDER, yearly_attributes
from greensward.runtime import run_concurrently
from greensward.sources.tables import KeyedTable
from greensward.streaming.feed import SURVEY_REPLY_SCHEMA, FeedJob

_REJECTED_SCHEMA = "response_id bigint, survey_year int, row_no int, reason string"


class SurveyUpsert(FeedJob):
    """Maintain one row per year and tract from the latest response, regardless of arrival order."""

    feed_schema = SURVEY_REPLY_SCHEMA
    table_schema = f"survey_year int, {ATTRIBUTE_SCHEMA}, response_id bigint, row_no int, fetched_at timestamp"
    key = ("survey_year", "geoid")
    newest_by = REPLY_ORDER

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.set_aside = KeyedTable(
            spark, f"{path}/set_aside", ["response_id", "row_no"]
        )
        self.set_aside.create(_REJECTED_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        """Upsert valid rows, keeping the latest per key, and record rejected rows."""
        valid_df, rejected_df = yearly_attributes(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.table.upsert(valid_df),
            lambda: self.set_aside.upsert(rejected_df),
        )
