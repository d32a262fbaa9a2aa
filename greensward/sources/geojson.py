"""Read and write GeoJSON files and documents.

Layers are written as one FeatureCollection per task, with one feature per line. GIS tools can open
each file as standard GeoJSON, and large files remain splittable in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from greensward.errors import Split
from greensward.functions.geojson import format_feature
from greensward.functions.geometry import LON_LAT, NAD83
from greensward.functions.projection import resolve_srid
from greensward.functions.sql import Sql, compute_once, extend, parse_json
from greensward.operators.crs import reproject
from greensward.operators.shapes import with_geometry
from greensward.sources.files import Location, replace_folder

_COLLECTION_HEADER = '{"type":"FeatureCollection","features":['
_COLLECTION_FOOTER = "]}"

# Matches the non-feature wrapper lines in longitude/latitude files written by GDAL.
_GDAL_WRAPPER_PATTERN = (
    r'^([{}\]]?|"(type|name)": "[^"]*",|"crs": .*CRS84.*|"features": \[)$'
)
_NAD83_CRS_PATTERN = rf'^"crs": .*EPSG:+{NAD83}\b'


def write_geojson(layer: DataFrame, path: str, collections: bool = True) -> str:
    """Overwrite ``path`` with the layer as ``*.geojson`` files in EPSG:4326 and return the path.

    If ``collections`` is false, write newline-delimited features as ``*.geojsonl`` instead.
    """
    properties = [name for name in layer.columns if name != "geometry"]
    lines = reproject(layer, LON_LAT).selectExpr(
        f"{format_feature(properties)} AS value"
    )
    if collections:
        lines = lines.mapInArrow(_wrap_feature_collection, "value string")

    def write(output_path: str) -> None:
        lines.write.text(output_path)
        output_dir = Location(layer.sparkSession, output_path)
        suffix = "geojson" if collections else "geojsonl"
        for name in output_dir.names():
            if name.endswith(".txt"):
                (output_dir / name).move_to(
                    output_dir / f"{name.removesuffix('.txt')}.{suffix}"
                )

    return replace_folder(layer.sparkSession, path, write)


def read_geojson(
    spark: SparkSession, path: str, properties: str, accept_nad83: bool = False
) -> DataFrame:
    """Read a layer from files with one feature per line. ``properties`` is a DDL schema.

    This is the layout that ``write_geojson`` and GDAL produce. Unrecognized lines fail the job; use
    ``read_geojson_documents`` for other layouts. Files that declare NAD83 require ``accept_nad83``.
    """
    return with_geometry(scan_geojson(spark, path, properties, accept_nad83))


def scan_geojson(
    spark: SparkSession, path: str, properties: str, accept_nad83: bool = False
) -> DataFrame:
    """Read like ``read_geojson`` but leave geometry unparsed, for queries that do not need it."""
    lines = spark.read.text(str(path)).toDF("_line")
    pattern = (
        f"{_GDAL_WRAPPER_PATTERN}|{_NAD83_CRS_PATTERN}"
        if accept_nad83
        else _GDAL_WRAPPER_PATTERN
    )
    is_wrapper = lines["_line"].isin(_COLLECTION_HEADER, _COLLECTION_FOOTER) | lines[
        "_line"
    ].rlike(pattern)
    text = "trim(BOTH ',' FROM _line)"
    return _parse_features(lines.where(~is_wrapper), text, properties, "FAILFAST").drop(
        "_line"
    )


def read_geojson_documents(
    spark: SparkSession, path: str, properties: str, accept_nad83: bool = False
) -> Split:
    """Read a directory of FeatureCollections in any layout, with each feature's source ``file``."""
    files = spark.read.text(str(path), wholetext=True)
    documents = files.selectExpr("_metadata.file_path AS file", "value AS body")
    return explode_collections(documents, properties, accept_nad83)


def explode_collections(
    documents: DataFrame, properties: str, accept_nad83: bool = False
) -> Split:
    """Explode each ``body`` into one row per feature, with a 1-based ``feature_no``.

    Coordinates are in EPSG:4326 unless the collection declares another CRS in a ``crs`` member,
    as files that predate RFC 7946 may.
    """
    schema = "struct<type:string,crs:string,features:array<string>>"
    crs_name = "get_json_object(_document.crs, '$.properties.name')"
    validated = extend(
        compute_once(documents, "_document", parse_json("body", schema)),
        _srid=f"""IF(_document.crs IS NULL OR endswith({crs_name}, 'CRS84'),
            {LON_LAT}, try_cast(regexp_extract({crs_name}, 'EPSG.*:([0-9]+)$') AS int))""",
        reason="""CASE
            WHEN _document IS NULL THEN 'unreadable'
            WHEN NOT _document.type <=> 'FeatureCollection' OR _document.features IS NULL
                THEN 'not_a_collection' END""",
    )
    passthrough_cols = [name for name in documents.columns if name != "body"]
    features = (
        validated.where("reason IS NULL")
        .selectExpr(
            *passthrough_cols,
            "_srid",
            "posexplode(_document.features) AS (_place, _text)",
        )
        .transform(extend, feature_no="_place + 1")
        .transform(_parse_features, "_text", properties, "PERMISSIVE")
        .transform(with_geometry, srid=resolve_srid("_srid", accept_nad83))
    )
    return Split(
        features.drop("_srid", "_place", "_text"),
        validated.where("reason IS NOT NULL").select(*passthrough_cols, "reason"),
    )


def _parse_features(
    rows: DataFrame, text: Sql, properties: str, mode: str
) -> DataFrame:
    # Only collections have ``features``. Declaring it as int makes a whole collection fail parsing.
    schema = f"properties struct<{properties}>, geometry string, features int"
    parsed = compute_once(
        rows, "_feature", f"from_json({text}, '{schema}', map('mode', '{mode}'))"
    )
    return parsed.select(*rows.columns, "_feature.properties.*", "_feature.geometry")


def _wrap_feature_collection(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_batch(values: pa.Array | list[str]) -> pa.RecordBatch:
        return pa.record_batch([values], names=["value"])

    yield to_batch([_COLLECTION_HEADER])
    comma_start = 1
    for batch in batches:
        features = batch.column(0)
        yield to_batch(features[:comma_start])
        yield to_batch(pc.binary_join_element_wise(",", features[comma_start:], ""))
        comma_start = 0
    yield to_batch([_COLLECTION_FOOTER])
