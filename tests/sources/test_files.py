"""Round-trip and interoperability tests for the file and database readers and writers."""

import json
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from greensward.errors import DataError
from greensward.sources import geoparquet
from greensward.sources.csv import read_attributes_csv, write_csv
from greensward.sources.database import Database
from greensward.sources.geojson import (
    read_geojson,
    read_geojson_documents,
    write_geojson,
)
from tests.support.compare import assert_rows_match, column, collect_rows
from tests.support.shapes import GEOMETRY_TYPE_SAMPLES, collect_geometries, make_layer

# Synthetic values that are easily corrupted during serialization.
EDGE_CASE_NAMES = [
    "007",
    "",
    None,
    " padded ",
    'a "quoted", name',
    "two\nlines",
    "back\\slash",
    "É 🌳",
]
PROPERTIES_SCHEMA = "id long, name string"


@pytest.fixture(scope="module")
def named(spark):
    name = F.lit(EDGE_CASE_NAMES)[(F.col("id") % len(EDGE_CASE_NAMES)).cast("int")]
    layer_df = make_layer(spark, GEOMETRY_TYPE_SAMPLES)
    return layer_df.select(
        (F.col("id") + 2**62).alias("id"), name.alias("name"), "geometry"
    )


def write_external_file(path: Path, wkb_values: list[bytes], **column_metadata) -> str:
    geo_metadata = {
        "primary_column": "shape",
        "columns": {"shape": {"encoding": "WKB", **column_metadata}},
    }
    table = pa.table({"id": range(len(wkb_values)), "shape": wkb_values})
    pq.write_table(
        table.replace_schema_metadata({"geo": json.dumps(geo_metadata)}), path
    )
    return str(path)


def test_csv_preserves_text_but_reads_empty_fields_as_null(spark, named, tmp_path):
    write_csv(named.limit(1).drop("geometry"), tmp_path)
    write_csv(named.drop("geometry"), tmp_path)
    expected = [{**row, "name": row["name"] or None} for row in collect_rows(named)]
    assert_rows_match(read_attributes_csv(spark, tmp_path, PROPERTIES_SCHEMA), expected)


@pytest.mark.parametrize("collections", [True, False])
def test_geojson_round_trip(spark, named, tmp_path, collections):
    write_geojson(named, tmp_path, collections)
    assert_rows_match(
        read_geojson(spark, tmp_path, PROPERTIES_SCHEMA), collect_rows(named)
    )


def test_each_geojson_file_is_a_feature_collection(spark, named, tmp_path):
    output_dir = Path(write_geojson(named.repartition(3), tmp_path))
    collections = [json.loads(file.read_text()) for file in output_dir.glob("part-*")]
    features = [
        feature for collection in collections for feature in collection["features"]
    ]
    features.sort(key=lambda feature: feature["properties"]["id"])
    assert [feature["geometry"] for feature in features] == GEOMETRY_TYPE_SAMPLES
    assert features[2]["properties"] == {"id": 2**62 + 2, "name": None}
    valid_df = read_geojson_documents(spark, tmp_path, PROPERTIES_SCHEMA).kept
    assert_rows_match(valid_df.drop("file", "feature_no"), collect_rows(named))


def test_line_reader_supports_gdal_layout(spark, tmp_path):
    features = [
        {"properties": {"id": n}, "geometry": geometry}
        for n, geometry in enumerate(GEOMETRY_TYPE_SAMPLES)
    ]
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}}
    header = [
        "{",
        '"type": "FeatureCollection",',
        '"name": "x",',
        f'"crs": {json.dumps(crs)},',
    ]
    lines = [*header, '"features": [', ",\n".join(map(json.dumps, features)), "]", "}"]
    (tmp_path / "layer.geojson").write_text("\n".join(lines))
    assert (
        list(
            collect_geometries(
                read_geojson(spark, tmp_path, PROPERTIES_SCHEMA)
            ).values()
        )
        == GEOMETRY_TYPE_SAMPLES
    )


def test_line_reader_rejects_single_line_feature_collection(spark, tmp_path):
    document = {
        "type": "FeatureCollection",
        "features": [{"geometry": GEOMETRY_TYPE_SAMPLES[0]}],
    }
    (tmp_path / "layer.geojson").write_text(json.dumps(document))
    with pytest.raises(Exception, match="MALFORMED"):
        read_geojson(spark, tmp_path, PROPERTIES_SCHEMA).collect()


def test_document_reader_parses_crs_and_quarantines_malformed_files(spark, tmp_path):
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::3857"}}
    point = {"geometry": GEOMETRY_TYPE_SAMPLES[0]}
    document = {"type": "FeatureCollection", "crs": crs, "features": [point]}
    (tmp_path / "whole.geojson").write_text(json.dumps(document, indent=2))
    (tmp_path / "cut.geojson").write_text(json.dumps(document)[:-9])
    valid_df, quarantined_df = read_geojson_documents(
        spark, tmp_path, PROPERTIES_SCHEMA
    )
    assert column(valid_df, "geometry.srid") == [3857]
    assert column(quarantined_df, "reason") == ["unreadable"]
    with pytest.raises(Exception, match="MALFORMED"):
        read_geojson(spark, tmp_path, PROPERTIES_SCHEMA).collect()


def test_geoparquet_round_trip(spark, named, tmp_path):
    path = tmp_path / "with space"
    geoparquet.write_geoparquet(named.limit(1), path)
    files = list(
        Path(geoparquet.write_geoparquet(named.repartition(3), path)).iterdir()
    )
    assert_rows_match(geoparquet.read_geoparquet(spark, path), collect_rows(named))
    assert len(files) == 3
    for footer in map(pq.read_metadata, files):
        column_metadata = json.loads(footer.metadata[b"geo"])["columns"]["geometry"]
        assert (column_metadata["encoding"], column_metadata["crs"]["id"]["code"]) == (
            "WKB",
            4326,
        )
        assert footer.row_group(0).column(0).compression == "ZSTD"


def test_empty_geoparquet_layer_is_readable(spark, named, tmp_path):
    geoparquet.write_geoparquet(named.where("false"), tmp_path)
    restored_df = geoparquet.read_geoparquet(spark, tmp_path)
    assert restored_df.isEmpty() and restored_df.columns == named.columns


@pytest.mark.parametrize(("srid", "declare"), [(3857, True), (4326, False)])
def test_geoparquet_is_read_as_wgs84(spark, named, tmp_path, srid, declare):
    geoparquet.write_geoparquet(named, tmp_path, srid, declare)
    assert geoparquet.read_geo_metadata(spark, tmp_path).srid == (
        srid if declare else None
    )
    columns = "id", "geometry.srid", "geometry.bbox.*"
    assert_rows_match(
        geoparquet.read_geoparquet(spark, tmp_path)[columns],
        collect_rows(named[columns]),
    )


def test_reads_wkb_variants_from_external_writers(spark, tmp_path):
    big_endian_wkb = struct.pack(">BI2d", 0, 1, 1, 2)
    point_z_wkb = struct.pack("<BI3d", 1, 1001, 1, 2, 9)
    ewkb = struct.pack("<BII3d", 1, 0xA0000001, 4326, 1, 2, 9)
    path = write_external_file(
        tmp_path / "points.parquet", [big_endian_wkb, point_z_wkb, ewkb]
    )
    points = collect_geometries(geoparquet.read_geoparquet(spark, path)).values()
    assert list(points) == [{"type": "Point", "coordinates": [1, 2]}] * 3


def test_rejects_unsupported_or_mixed_crs(spark, tmp_path):
    write_external_file(
        tmp_path / "a.parquet", [b""], crs={"id": {"authority": "EPSG", "code": 4269}}
    )
    with pytest.raises(DataError, match="EPSG:4269"):
        geoparquet.read_geoparquet(spark, tmp_path)
    write_external_file(tmp_path / "b.parquet", [b""])
    with pytest.raises(DataError, match="do not agree"):
        geoparquet.read_geoparquet(spark, tmp_path)


def test_reading_nad83_requires_opt_in(spark, tmp_path):
    point = {"type": "Point", "coordinates": [1, 2]}
    crs_id = {"authority": "EPSG", "code": 4269}
    wkb = struct.pack("<BI2d", 1, 1, 1, 2)
    parquet_path = write_external_file(
        tmp_path / "a.parquet", [wkb], crs={"id": crs_id}
    )
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::4269"}}
    header = [
        "{",
        '"type": "FeatureCollection",',
        f'"crs": {json.dumps(crs)},',
        '"features": [',
    ]
    geojson_path = tmp_path / "a.geojson"
    geojson_path.write_text(
        "\n".join([*header, json.dumps({"geometry": point}), "]", "}"])
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_geojson(spark, geojson_path, PROPERTIES_SCHEMA).collect()
    for df in (
        geoparquet.read_geoparquet(spark, parquet_path, accept_nad83=True),
        read_geojson(spark, geojson_path, PROPERTIES_SCHEMA, accept_nad83=True),
        read_geojson_documents(
            spark, geojson_path, PROPERTIES_SCHEMA, accept_nad83=True
        ).kept,
    ):
        assert df["geometry.srid", "geometry.bbox.*"].collect() == [(4326, 1, 2, 1, 2)]


def test_external_readers_see_each_row_once_after_repeated_and_failed_writes(
    spark, named, tmp_path
):
    failing_df = named.withColumn("id", F.raise_error("lost").cast("long"))
    for name, write in (
        ("parquet", geoparquet.write_geoparquet),
        ("json", write_geojson),
    ):
        write(named, tmp_path / name)
        write(named, tmp_path / name)
        with pytest.raises(Exception, match="lost"):
            write(failing_df, tmp_path / name)
    collections = [
        json.loads(file.read_text()) for file in tmp_path.glob("json/*.geojson")
    ]
    assert sum(len(collection["features"]) for collection in collections) == len(
        GEOMETRY_TYPE_SAMPLES
    )
    assert pq.read_table(tmp_path / "parquet").num_rows == len(GEOMETRY_TYPE_SAMPLES)


@pytest.mark.parametrize("key", ["id", "concat('0\\'', id)"])
def test_database_load_overwrites_existing_table(spark, named, key):
    database = Database.of_session(spark)
    keyed_df = named.withColumn("id", F.expr(key))
    for df, expected_partitions in (
        (keyed_df, 8),
        (keyed_df, 8),
        (keyed_df.limit(0), 1),
    ):
        assert database.replace_table(df, "shapes", "id") == df.count()
        stored_df = database.read_layer_table(spark, "shapes", "id")
        assert stored_df.rdd.getNumPartitions() == expected_partitions
        assert_rows_match(stored_df, collect_rows(df))


def test_failed_database_load_preserves_existing_table(spark, named):
    database = Database.of_session(spark)
    database.replace_table(named, "kept", "id")
    short_varchar_db = Database(
        database.url, {"createTableColumnTypes": "name VARCHAR(4)"}
    )
    with pytest.raises(Exception, match="truncation"):
        short_varchar_db.replace_table(named.dropna(subset="name"), "kept", "id")
    assert_rows_match(
        database.read_layer_table(spark, "kept", "id"), collect_rows(named)
    )
