"""GeoParquet 1.1 I/O: Parquet with WKB geometry and ``geo`` metadata in each file footer.

Spark cannot write or expose custom footer metadata, so tasks use PyArrow to write the files and
read the footers. Row data is read with Spark's native Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from greensward.errors import DataError
from greensward.functions.geometry import LON_LAT, NAD83, WEB_MERCATOR
from greensward.kernels import wkb
from greensward.kernels.batches import coalesce_batches, chunked_kernel
from greensward.operators.crs import reproject
from greensward.operators.shapes import from_wkb, to_wkb
from greensward.sources.files import Location, replace_folder
from greensward.sources.projjson import PROJJSON

ROW_GROUP_BYTES = 64 << 20
_PART_FILE_TEMPLATE = "part-{:05d}.zstd.parquet"


class GeoMetadata(NamedTuple):
    """A dataset's primary geometry column and its EPSG code, if known."""

    column: str
    srid: int | None


def write_geoparquet(
    layer: DataFrame, path: str, srid: int = LON_LAT, declare_crs: bool = True
) -> str:
    """Overwrite ``path`` with the layer reprojected to ``srid`` and return the path."""
    spark = layer.sparkSession
    reprojected = reproject(layer, srid)
    crs = PROJJSON[srid] if declare_crs else None
    geo = {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": {"geometry": {"encoding": "WKB", "geometry_types": [], "crs": crs}},
    }
    schema = to_arrow_schema(to_wkb(reprojected).schema).with_metadata(
        {"geo": json.dumps(geo)}
    )

    def write(folder: str) -> None:
        target = Location(spark, folder)
        target.make_folder()
        written = reprojected.mapInArrow(
            partial(_write_part, target.uri, schema), "part long"
        )
        if not written.count():
            filesystem, root = _file_system(target.uri)
            pq.write_table(
                schema.empty_table(),
                f"{root}/{_PART_FILE_TEMPLATE.format(0)}",
                filesystem=filesystem,
            )

    return replace_folder(spark, path, write)


def scan_results(spark: SparkSession, path: str) -> DataFrame:
    """Read a published dataset as plain Parquet, for queries that do not need geometry."""
    return spark.read.parquet(str(path))


def read_geo_metadata(
    spark: SparkSession, path: str, accept_nad83: bool = False
) -> GeoMetadata:
    """Read geo metadata from all file footers on the executors and check that it is consistent."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(str(path)).select("path")
    footers = files.mapInArrow(
        _read_footers, "column string, encoding string, crs string"
    )
    distinct_metadata = footers.distinct().take(2)
    if len(distinct_metadata) != 1:
        raise DataError(
            f"The files of {path} do not agree on their geometry: {distinct_metadata}"
        )
    column, encoding, crs = distinct_metadata[0]
    if encoding != "WKB":
        raise DataError(f"{path} is not GeoParquet with WKB geometry")
    srids = {
        None: None,
        "OGC:CRS84": LON_LAT,
        "EPSG:4326": LON_LAT,
        "EPSG:3857": WEB_MERCATOR,
    }
    if accept_nad83:
        srids[f"EPSG:{NAD83}"] = LON_LAT
    if crs not in srids:
        raise DataError(f"Unsupported coordinate system in {path}: {crs}")
    return GeoMetadata(column, srids[crs])


def read_geoparquet(
    spark: SparkSession,
    path: str,
    metadata: GeoMetadata | None = None,
    accept_nad83: bool = False,
) -> DataFrame:
    """Read a layer in EPSG:4326. Files with an unknown CRS are assumed to be longitude/latitude.

    NAD83 files are treated the same way, but only if ``accept_nad83`` is set.
    """
    column, srid = metadata or read_geo_metadata(spark, path, accept_nad83)
    layer = from_wkb(scan_results(spark, path), column, srid or LON_LAT)
    return reproject(layer, LON_LAT) if srid == WEB_MERCATOR else layer


def _write_part(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition. Task retries are idempotent because they share a final file name."""
    task = TaskContext.get()
    first = next(batches, None)
    if first is None:
        return
    filesystem, root = _file_system(folder)
    temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
    with pq.ParquetWriter(
        temp_path, schema, filesystem=filesystem, compression="zstd"
    ) as writer:
        for row_group in coalesce_batches(
            map(_encode_wkb_batch, chain([first], batches)), ROW_GROUP_BYTES
        ):
            writer.write_table(row_group.cast(schema))
    filesystem.move(
        temp_path, f"{root}/{_PART_FILE_TEMPLATE.format(task.partitionId())}"
    )
    yield pa.record_batch({"part": [task.partitionId()]})


def _encode_wkb_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode geometry like ``to_wkb``, but in-process to avoid a second Python worker per task."""
    fields = (
        pc.struct_field(batch["geometry"], name)
        for name in ("kind", "parts", "part_kinds")
    )
    geometry_index = batch.schema.get_field_index("geometry")
    encoded = batch.set_column(
        geometry_index, "geometry", chunked_kernel(wkb.encode)(*fields)
    )
    # Input columns share one buffer. Copy them so that the original coordinates can be freed.
    return encoded.take(pa.array(range(len(batch)), pa.int32()))


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_fields = zip(
            *map(_read_footer_metadata, batch.column("path").to_pylist())
        )
        columns = [pa.array(values, pa.string()) for values in metadata_fields]
        yield pa.record_batch(columns, names=["column", "encoding", "crs"])


def _read_footer_metadata(uri: str) -> tuple[str | None, str | None, str | None]:
    filesystem, path = _file_system(uri)
    footer = pq.read_metadata(path, filesystem=filesystem).metadata or {}
    geo: dict[str, Any] = json.loads(footer.get(b"geo", "{}"))
    name = geo.get("primary_column")
    column = geo.get("columns", {}).get(name, {})
    # A missing CRS defaults to longitude/latitude; an explicit null means the CRS is unknown.
    crs = column.get("crs", "OGC:CRS84")
    if isinstance(crs, dict):
        crs = (
            "{authority}:{code}".format(**crs["id"])
            if "id" in crs
            else crs.get("name", "?")
        )
    return name, column.get("encoding"), crs


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
