"""Parquet tables with atomic overwrite, clustering for lookups, and upserts by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greensward.errors import DataError
from greensward.functions.curve import hilbert_key
from greensward.functions.sql import extend, union_all
from greensward.operators.ordering import first_per_key
from greensward.operators.packing import packed, unpacked
from greensward.sources.files import Location
from greensward.sources.snapshots import CommitLog, publish

MAX_RUNS = 8


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Atomically overwrite the table with ``df``."""
    writer = df.write.partitionBy(*partition_by).options(**(options or {}))
    publish(df.sparkSession, path, writer.parquet, schema=df.schema.jsonValue())


def write_clustered(
    layer: DataFrame, path: str, key: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the table like ``replace_table``, clustering the rows for data skipping.

    Rows are sorted along a Hilbert curve, so Parquet statistics on ``geometry.bbox`` prune most
    row groups for a spatial filter. A Bloom filter does the same for point lookups on ``key``, and
    each value of ``partition_by`` gets its own partition directory.
    """
    clustered_df = (
        extend(packed(layer), _curve=hilbert_key("geometry.bbox"))
        .repartitionByRange(*partition_by, "_curve", key)
        .sortWithinPartitions(*partition_by, "_curve")
        .transform(unpacked)
        .drop("_curve")
    )
    options = {
        "compression": "zstd",
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    replace_table(clustered_df, path, partition_by, options)


def read_layer_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of a table, preserving its original column order and types."""
    commit = _require_existing_log(CommitLog(spark, path), path).latest
    schema = StructType.fromJson(commit["schema"])
    return (
        spark.read.schema(schema)
        .parquet(f"{path}/{commit['snapshot']}")
        .select(*schema.names)
    )


def register_table(spark: SparkSession, path: str, name: str) -> None:
    """Point catalog table ``name`` at the latest snapshot of the unpartitioned table at ``path``.

    If it already exists with the same schema, a single location update switches all readers.
    Only external tables are replaced, since dropping a managed table would delete its files.
    """
    commit = _require_existing_log(CommitLog(spark, path), path).latest
    schema = StructType.fromJson(commit["schema"]).toNullable()
    snapshot_uri = (Location(spark, path) / commit["snapshot"]).uri
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise DataError(f"{name} already names something other than an external table")
    if exists and spark.table(name).schema == schema:
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, snapshot_uri])
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [name])
        spark.catalog.createTable(name, snapshot_uri, "parquet", schema)


class KeyedTable:
    """A merge-on-read table with one row per ``key``, where upsert cost scales with batch size.

    The first row by ``order_by`` is kept, and the latest write breaks ties. Each batch is appended
    atomically as a *run*, and readers deduplicate across runs. Above ``MAX_RUNS``, the latest runs
    of similar size are compacted, which keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[Column] = (),
    ):
        self.spark = spark
        self.path = str(path)
        self._key = list(key)
        self._order_by = [*order_by, F.desc("_run")]

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        log = CommitLog(self.spark, self.path)
        if not log.version:
            log.commit({"schema": StructType.fromDDL(schema).jsonValue(), "runs": []})

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._append(CommitLog(self.spark, self.path), df.schema.jsonValue(), [], df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. Only compaction reads existing rows."""
        log = _require_existing_log(CommitLog(self.spark, self.path), self.path)
        schema = log.latest["schema"]
        self._append(log, schema, log.latest["runs"], df)
        runs = log.latest["runs"]
        if len(runs) > MAX_RUNS:
            start = len(runs) - 2
            while start and runs[start - 1]["bytes"] <= 2 * sum(
                r["bytes"] for r in runs[start:]
            ):
                start -= 1
            self._append(
                log, schema, runs[:start], self._best_rows(schema, runs[start:])
            )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._best_rows(
            **_require_existing_log(CommitLog(self.spark, self.path), self.path).latest
        )

    def _best_rows(self, schema: dict, runs: list[dict]) -> DataFrame:
        """Deduplicate ``runs`` by key. Keys found only in the oldest run skip the ranking."""
        reader = self.spark.read.schema(StructType.fromJson(schema))
        paths = [f"{self.path}/{run['folder']}" for run in runs]
        if len(paths) <= 1:
            return reader.parquet(*paths)
        base_df, *delta_dfs = (
            extend(reader.parquet(p), _run=str(i)) for i, p in enumerate(paths)
        )
        updates_df = union_all(delta_dfs)
        join_condition = [
            base_df[name].eqNullSafe(updates_df[name]) for name in self._key
        ]
        candidates_df = base_df.join(updates_df, join_condition, "left_semi").union(
            updates_df
        )
        deduped_df = first_per_key(candidates_df, self._key, self._order_by)
        return (
            base_df.join(updates_df, join_condition, "left_anti")
            .union(deduped_df)
            .drop("_run")
        )

    def _append(
        self, log: CommitLog, schema: dict, runs: list[dict], df: DataFrame
    ) -> None:
        run_dir = log.new_snapshot()
        df.to(StructType.fromJson(schema).toNullable()).write.parquet(
            f"{self.path}/{run_dir}"
        )
        run = {
            "folder": run_dir,
            "bytes": Location(self.spark, f"{self.path}/{run_dir}").size(),
        }
        log.commit({"schema": schema, "runs": [*runs, run]})


def _require_existing_log(log: CommitLog, path: str) -> CommitLog:
    if not log.version:
        raise DataError(f"There is no stored table at {path}")
    return log
