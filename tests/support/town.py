"""Test data builders for a small synthetic town: a row of census tracts with a few parks."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from greensward.streaming.feed import EDIT_SCHEMA, SURVEY_REPLY_SCHEMA
from tests.support.shapes import on_earth, make_polygon, make_bbox_ring

SCHEMAS = {
    "tract_features": "geoid string, state string, county string, tract string, basename string, "
    "name string, arealand long, areawater long, geometry string",
    "boundary_responses": "response_id long, state string, county string, fetched_at timestamp, "
    "http_status int, body string",
    "survey_responses": SURVEY_REPLY_SCHEMA,
    "place_responses": "place_id long, state string, county string, body string",
    "tagged_features": "element string, id long, version int, place_id long, "
    "tags map<string,string>, srid int, geometry string",
    "feature_edits": EDIT_SCHEMA,
}
ACS_HEADER = [
    "B01003_001E",
    "B19013_001E",
    "B25003_001E",
    "B25003_003E",
    "state",
    "county",
    "tract",
]
COUNTY = {"state": "01", "county": "025"}


def make_timestamp(number: float) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=number)


def make_rectangle(west: float, south: float, east: float, north: float) -> dict:
    return on_earth(make_polygon(make_bbox_ring(west, south, east, north)))


def geoid(number: int) -> str:
    return f"01025{number:06d}"


def tract(number: int, **changed) -> dict:
    """Build a tract record. Tracts are ten grid units wide and numbered from west to east."""
    geojson = json.dumps(make_rectangle(10 * number, 0, 10 * number + 10, 10))
    return {
        "geoid": geoid(number),
        **COUNTY,
        "tract": f"{number:06d}",
        "geometry": geojson,
    } | changed


def cells(number: int, people="1000", income="50000") -> list:
    return [people, income, "400", "100", *COUNTY.values(), f"{number:06d}"]


def make_response(response_id: int, body, fetched_day: float = 0, **changed) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "survey_year": 2024,
        "fetched_at": make_timestamp(fetched_day),
        "http_status": 200,
        "body": text,
    }
    return {"response_id": response_id, **COUNTY, **defaults, **changed}


def make_place(place_id: int, boundary: dict) -> dict:
    return {"place_id": place_id, **COUNTY, "body": json.dumps([{"geojson": boundary}])}


def make_park(feature_id: int, shape: dict | None, **changed) -> dict:
    key_fields = {"element": "way", "id": feature_id, "version": 1, "place_id": 1}
    geometry_fields = {"srid": 4326, "geometry": shape and json.dumps(shape)}
    return {**key_fields, "tags": {"leisure": "park"}, **geometry_fields, **changed}


def make_edit(
    edit_id: int, feature_id: int, version: int, shape: dict | None, **changed
) -> dict:
    """Build an edit record timestamped at day offset ``version``. If ``shape`` is None, it is a delete."""
    timestamps = {
        "edited_at": make_timestamp(version),
        "received_at": make_timestamp(version),
    }
    edit_fields = {
        "edit_id": edit_id,
        "edit_type": "modify" if shape else "delete",
        **timestamps,
    }
    return make_park(feature_id, shape, version=version) | edit_fields | changed


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows))


def save(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_town_dataset(output_dir: Path, **table_overrides: list[dict]) -> str:
    """Write an eight-tract dataset as Parquet and return its directory.

    By default, one park covers the first tract, a small one is in the second, and another is in the last.
    """
    tables = {
        "tract_features": [tract(number) for number in range(8)],
        "survey_responses": [make_response(1, [ACS_HEADER, *map(cells, range(8))])],
        "place_responses": [make_place(1, make_rectangle(-10, -10, 90, 20))],
        "tagged_features": [
            make_park(1, make_rectangle(0, 0, 10, 10)),
            make_park(2, make_rectangle(15, 5, 16, 6)),
            make_park(3, make_rectangle(72, 2, 78, 8)),
        ],
    }
    for name, rows in (tables | table_overrides).items():
        save(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
