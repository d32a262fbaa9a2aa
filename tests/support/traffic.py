"""Measure a job's disk usage in shuffle files and shared storage."""

from contextlib import contextmanager, suppress
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

from greensward.runtime import shared_folder


@contextmanager
def traffic(spark):
    """Yield an object that, on exit, holds the bytes ``shuffled`` and ``stored`` within the block."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    dirs_by_metric = {
        "shuffled": [local_dir.getPath() for local_dir in local_dirs],
        "stored": [urlparse(shared_folder(spark)).path],
    }
    sizes_before = {
        metric: _get_sizes(roots) for metric, roots in dirs_by_metric.items()
    }
    usage = SimpleNamespace()
    yield usage
    for metric, roots in dirs_by_metric.items():
        sizes_after = _get_sizes(roots)
        setattr(
            usage,
            metric,
            sum(
                sizes_after[path]
                for path in sizes_after.keys() - sizes_before[metric].keys()
            ),
        )


def _get_sizes(roots):
    sizes = {}
    for root in roots:
        for path in Path(root).rglob("*"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size * path.is_file()
    return sizes
