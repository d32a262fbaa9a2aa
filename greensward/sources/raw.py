"""Raw input tables for a study, each a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from greensward.errors import DataError, require_columns
from greensward.sources.files import Location

_FEATURE_COLUMNS = ("element", "id", "version", "place_id", "tags", "srid", "geometry")
_REPLY_COLUMNS = ("response_id", "state", "county", "fetched_at", "http_status", "body")

REQUIRED_COLUMNS = {
    "tract_features": ("geoid", "state", "county", "geometry"),
    "boundary_responses": _REPLY_COLUMNS,
    "survey_responses": (*_REPLY_COLUMNS, "survey_year"),
    "place_responses": ("place_id", "state", "county", "body"),
    "tagged_features": _FEATURE_COLUMNS,
    "feature_edits": (
        *_FEATURE_COLUMNS,
        "edit_id",
        "edit_type",
        "edited_at",
        "received_at",
    ),
    "street_nodes": ("node_id", "lon", "lat"),
    "street_segments": ("from_node", "to_node", "highway", "foot"),
}


def raw_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, failing fast if the table or a required column is missing."""
    path = raw_table_path(data_dir, name)
    if not Location(spark, path).exists():
        raise DataError(f"The input table {path} does not exist")
    return require_columns(
        spark.read.parquet(path), REQUIRED_COLUMNS[name], f"Table {name}"
    )
