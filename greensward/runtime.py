"""Spark session setup, shared scratch storage and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Geometry is CPU-heavy per byte, so split skewed partitions early, even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single analysis generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

BROADCAST_BYTES = 32 << 20

_BYTES_WORTH_A_TASK = 150_000
_ROW_GROUP_BYTES = 32 << 20


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("greensward")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not is_single_machine(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder shared by the cluster"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="greensward-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def save_and_reload(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for column-pruned reads and iterative state.

    A checkpoint does not support column pruning. It also inherits its plan's size estimate, which
    every join multiplies until planning stalls after about a dozen iterations. Parquet files
    report their actual size.
    """
    path = work_folder(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a join side is small enough to broadcast instead of shuffle."""
    return size_bytes <= BROADCAST_BYTES


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that may have fewer row groups than cores. Larger scans are unchanged."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _BYTES_WORTH_A_TASK
    )
    return (
        df.repartition(partitions)
        if partitions > max(1, size // _ROW_GROUP_BYTES)
        else df
    )


def repartition_for_compute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` before CPU-intensive work on a small input.

    Without an explicit partition count, AQE would coalesce them and leave most cores idle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * cores)
    return df.repartition(partitions, *columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
