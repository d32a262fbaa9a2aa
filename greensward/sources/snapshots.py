"""Atomic table overwrites using snapshots and a commit log.

Spark's overwrite mode clears the directory before writing, so a failed job loses the old data and
readers can see partial output. Each write therefore goes to a new snapshot directory, and a small
versioned commit file then marks that snapshot as current::

    parks_osm/
        _commits/00000002.json      points to the current snapshot
        snapshot-00000001-3f2a9c1d/
        snapshot-00000002-9b41d07e/

Partially written snapshots are never committed, so readers never see them. Older snapshots are
retained for in-flight readers. Each table must have only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from greensward.sources.files import Location


class CommitLog:
    """The versioned commit records under ``path``, as of when this instance was created."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, f"{path}/_commits")
        # Versions are contiguous, so binary search finds the latest without a directory listing.
        upper_bound = next(2**power for power in count() if self._is_unused(2**power))
        self.version = bisect_left(range(1, upper_bound), True, key=self._is_unused)
        self.latest: dict[str, Any] = (
            json.loads(self._record(self.version).read_text()) if self.version else {}
        )

    def _record(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"

    def _is_unused(self, version: int) -> bool:
        return not self._record(version).exists()

    def new_snapshot(self) -> str:
        """Return a snapshot directory name for the next version, unique to this write attempt."""
        return f"snapshot-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version, failing if another writer committed first."""
        self._record(self.version + 1).create_text(json.dumps(record))
        self.version, self.latest = self.version + 1, record


def publish(
    spark: SparkSession, path: str, write: Callable[[str], None], **metadata: Any
) -> None:
    """Atomically replace the table at ``path`` with a new snapshot produced by ``write``."""
    log = CommitLog(spark, path)
    snapshot = log.new_snapshot()
    write(f"{path}/{snapshot}")
    log.commit({"snapshot": snapshot, **metadata})
