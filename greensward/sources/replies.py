"""Parse saved responses from the boundary, household survey and geocoding APIs.

Each response is a row containing the raw ``body``. Rows with the same ``response_id`` are
duplicates. Responses are accepted or rejected in full, so a truncated download yields no data rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.geojson import extract_geometry_type
from greensward.functions.numbers import parse_double, parse_bigint
from greensward.functions.sql import compute_once, extend, parse_json, summarize
from greensward.operators.shapes import with_geometry
from greensward.sources.geojson import explode_collections

# Maps survey variable codes and geography fields to output column names.
SURVEY_FIELDS = {
    "state": "state",
    "county": "county",
    "tract": "tract",
    "B01003_001E": "total_pop",
    "B19013_001E": "med_income",
    "B25003_001E": "housing_total",
    "B25003_003E": "renter_units",
}
SURVEY_VERDICTS = ("bad_status", "unreadable", "no_rows", "missing_columns", "usable")
BOUNDARY_COLUMNS = (
    "has_boundary",
    "candidate_no",
    "osm_type",
    "osm_id",
    "name",
    "display_name",
    "lat",
    "lon",
    "south",
    "north",
    "west",
    "east",
)

_SUCCEEDED = "http_status <=> 200"

# Captures the JSON up to the next unquoted number with a fraction or exponent, then that number.
# The parser would reformat such numbers, so they are quoted first to preserve the original text.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)

_CANDIDATE_FIELDS = (
    "osm_type osm_id name display_name lat lon boundingbox geojson".split()
)


def read_saved_replies(
    spark: SparkSession, path: str, **request_params: str | int
) -> DataFrame:
    """Read a directory with one response per file, adding ``request_params`` as literal columns."""
    responses = spark.read.text(str(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        "string(NULL) AS state",
        "string(NULL) AS county",
        "_metadata.file_modification_time AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )
    return responses.withColumns(
        {name: F.lit(value) for name, value in request_params.items()}
    )


def read_boundary_replies(responses: DataFrame, properties: str) -> Split:
    """Explode distinct, valid responses into feature rows, with ``properties`` as columns."""
    deduplicated = responses.dropDuplicates(["response_id"])
    features, malformed = explode_collections(
        deduplicated.where(_SUCCEEDED).select("response_id", "fetched_at", "body"),
        properties,
    )
    failed = deduplicated.where(f"NOT {_SUCCEEDED}")
    http_errors = failed.selectExpr(
        "response_id", "fetched_at", "'bad_status' AS reason"
    )
    return Split(features, http_errors.unionByName(malformed))


def validate_survey_replies(
    responses: DataFrame, fields: Mapping[str, str] = SURVEY_FIELDS
) -> DataFrame:
    """Replace ``body`` with a parsed ``matrix`` and a ``verdict`` from ``SURVEY_VERDICTS``."""
    quoted = f"""regexp_replace(body, r'{_NEXT_DECIMAL_PATTERN}', '$1"$2"')"""
    matrix = f"IF({_SUCCEEDED}, {parse_json(quoted, 'array<array<string>>')}, NULL)"
    required = ", ".join(f"'{name}'" for name in fields)
    return extend(
        compute_once(responses, "matrix", matrix).drop("body"),
        verdict=f"""CASE
            WHEN NOT {_SUCCEEDED} THEN 'bad_status'
            WHEN matrix IS NULL OR exists(matrix, cells -> cells IS NULL) THEN 'unreadable'
            WHEN size(matrix) < 2 THEN 'no_rows'
            WHEN size(array_except(array({required}), get(matrix, 0))) > 0 THEN 'missing_columns'
            ELSE 'usable' END""",
    )


def explode_survey_replies(
    responses: DataFrame, fields: Mapping[str, str] = SURVEY_FIELDS
) -> DataFrame:
    """Explode responses into rows of raw strings. Invalid ones yield one row with a ``reason``.

    The positions of ``fields`` are resolved from each response's own header row.
    """
    indices = ", ".join(
        f"int(array_position(get(matrix, 0), '{name}')) - 1" for name in fields
    )
    validated = extend(
        validate_survey_replies(responses, fields),
        reason="nullif(verdict, 'usable')",
        places=f"array({indices})",
    )
    data_rows = "IF(reason IS NULL, slice(matrix, 2, size(matrix)), NULL)"
    field_exprs = (
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(fields.values())
    )
    return validated.selectExpr(
        "*", f"posexplode_outer({data_rows}) AS (place, cells)"
    ).selectExpr(
        "response_id",
        "place + 1 AS row_no",
        "survey_year",
        "fetched_at",
        *field_exprs,
        "reason",
    )


def read_header_matrix(
    responses: DataFrame,
    fields: Mapping[str, str] = SURVEY_FIELDS,
    strict: bool = False,
) -> Split:
    """Deduplicate survey responses and split them into raw string rows and rejected responses."""
    rows = explode_survey_replies(responses.dropDuplicates(["response_id"]), fields)
    return Split.by_reason(rows, ["response_id", "survey_year"]).enforced(strict)


def audit_survey_downloads(responses: DataFrame) -> DataFrame:
    """Summarize validation results by year and county, and flag requests that need a retry."""
    keys = ["survey_year", "state", "county"]
    validated = validate_survey_replies(responses).select(
        *keys, "response_id", "fetched_at", "verdict"
    )
    return summarize(
        validated.distinct(),
        keys,
        reply_count="count(*)",
        **{verdict: f"count_if(verdict = '{verdict}')" for verdict in SURVEY_VERDICTS},
        last_usable_at="max(IF(verdict = 'usable', fetched_at, NULL))",
        needs_retry="max_by(verdict != 'usable', struct(fetched_at, response_id))",
    )


def read_place_boundaries(responses: DataFrame) -> DataFrame:
    """Replace each geocoder ``body`` with its first Polygon or MultiPolygon candidate, if any."""
    schema = ", ".join(f"{name} string" for name in _CANDIDATE_FIELDS)
    # Parse candidates individually so that a malformed one does not invalidate the others.
    candidates = f"""transform({parse_json("body", "array<string>")}, (text, i) ->
        named_struct('number', i + 1, 'fields', from_json(text, '{schema}')))"""
    first_polygon = f"""get(filter({candidates}, candidate ->
        {extract_geometry_type("candidate.fields.geojson")} IN ('Polygon', 'MultiPolygon')), 0)"""
    bbox = "from_json(_best.fields.boundingbox, 'array<string>')"
    parsed = extend(
        compute_once(responses, "_best", first_polygon).drop("body"),
        has_boundary="_best IS NOT NULL",
        candidate_no="_best.number",
        osm_type="_best.fields.osm_type",
        osm_id=parse_bigint("_best.fields.osm_id"),
        name="_best.fields.name",
        display_name="_best.fields.display_name",
        lat=parse_double("_best.fields.lat"),
        lon=parse_double("_best.fields.lon"),
        **{
            side: parse_double(f"get({bbox}, {i})")
            for i, side in enumerate(("south", "north", "west", "east"))
        },
    )
    return with_geometry(parsed, "_best.fields.geojson").drop("_best")
