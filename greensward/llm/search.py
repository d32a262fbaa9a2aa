"""Exact top-k search by inner product over a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance from it (iDistance: Jagadish et al.,
TODS 2005), so a range of the sorted index is an annulus around a pivot. An extra dimension lifts
all vectors onto a sphere, where the largest inner product is the smallest distance (Bachrach et
al., RecSys 2014). By the triangle inequality, a query's distance to an annulus is a lower bound on
its distance to any vector in it. Each query therefore scans annuli nearest first, and stops once
the lower bound exceeds the distance to its k-th best match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.llm import arrays
from greensward.llm.tables import sample_by_hash, deduplicate_by_key
from greensward.operators.ordering import number_rows, top_per_key
from greensward.runtime import save_and_reload, work_folder

_ANNULUS_ROWS = 256
_SAMPLE_ROWS_PER_PIVOT = 32
_PIVOT_REFINEMENTS = 8
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

# Widen bounds by this fraction of the sphere's radius, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class _Sphere:
    """The augmented vector space in which distances are computed."""

    dimensions: int
    radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return one row per vector, truncated or zero-padded to the index dimensionality."""
        sizes = arrays.list_lengths(vectors)
        rows = np.zeros((len(sizes), sizes.max(initial=self.dimensions)))
        rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
        return rows[:, : self.dimensions]

    def lift(self, rows: np.ndarray) -> np.ndarray:
        residual = np.maximum(self.radius**2 - np.square(rows).sum(axis=1), 0)
        return np.column_stack([rows, np.sqrt(residual)])


class _QueryBlock:
    """A block of queries scaled to the sphere's radius, which preserves each query's ranking."""

    def __init__(self, block: pa.Table, sphere: _Sphere):
        self.ids = block["vec_id"].to_numpy()
        self.rows = sphere.matrix(block["embedding"].combine_chunks())
        self.sphere = sphere
        norms = np.linalg.norm(self.rows, axis=1)
        self._stretch = sphere.radius / np.where(norms > 0, norms, 1)
        self._squares = np.square(norms * self._stretch) + sphere.radius**2
        points = np.pad(self.rows * self._stretch[:, None], [(0, 0), (0, 1)])
        self.to_pivots = _pairwise_distances(points, sphere.pivots)
        self.home = self.to_pivots.argmin(axis=1)

    def reach(self, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius, covering all vectors that meet its minimum score."""
        squared_radii = np.maximum(self._squares - 2 * self._stretch * min_scores, 0)
        return np.sqrt(squared_radii) + _ROUNDING_MARGIN * self.sphere.radius


class PivotIndex:
    """An index of ``vec_id`` and ``embedding``, sorted by pivot and distance.

    The ``pivots`` are fitted by k-means on a sample of 32 vectors per pivot. They affect pruning
    efficiency but never the results, and every vector is indexed. A skewed pivot is split across
    tasks, even if its vectors are duplicates.

    Vectors that are null or have a null or non-finite component are ignored, both as candidates and
    as queries. Missing trailing components count as zero. Ids follow the package conventions.
    """

    def __init__(self, vectors: DataFrame, pivots: int = 64):
        valid_vectors = _clean_vectors(vectors)
        dimensions, max_squared_norm = valid_vectors.selectExpr(
            "max(size(embedding))",
            "max(aggregate(embedding, 0D, (total, x) -> total + x * x))",
        ).first()
        sphere = _Sphere(dimensions or 0, float(np.sqrt(max_squared_norm or 1)))
        sample = sample_by_hash(
            valid_vectors, "vec_id", pivots * _SAMPLE_ROWS_PER_PIVOT
        ).toArrow()
        points = sphere.lift(
            sphere.matrix(sample.sort_by("vec_id")["embedding"].combine_chunks())
        )
        self._sphere = replace(sphere, pivots=_fit_pivots(points, pivots))
        self.entries = save_and_reload(self._in_key_order(valid_vectors))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        block_queries: int = 16_384,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` matches.

        Ties go to the smaller ``vec_id``. With ``skip_own``, a query never matches the vector with
        the same id. Scores of integer vectors are exact up to 2^53.

        Nearby queries are processed in blocks of ``block_queries``. The first pass searches around
        each query's nearest pivot, and the resulting k-th scores prune the remaining search.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        spark = queries.sparkSession
        numbered = number_rows(
            self._in_key_order(_clean_vectors(queries)), "place", first=0
        )
        staged_queries = save_and_reload(numbered.rows)
        matches_dir = work_folder(spark, "matches")
        for offset in range(0, max(numbered.count, 1), block_queries):
            block_df = staged_queries.where(
                F.col("place").between(offset, offset + block_queries - 1)
            )
            block = _QueryBlock(block_df.toArrow().sort_by("vec_id"), self._sphere)
            self._search_block(block, k, skip_own).write.parquet(
                f"{matches_dir}/{offset}"
            )
        return spark.read.parquet(matches_dir, recursiveFileLookup=True)

    def _search_block(self, block: _QueryBlock, k: int, skip_own: bool) -> DataFrame:
        def scan_pivots(
            pivots: np.ndarray, floors: np.ndarray, at_home: bool
        ) -> DataFrame:
            entries = self.entries.where(F.col("pivot").isin(pivots.tolist()))
            return entries.mapInArrow(
                partial(_scan_index, block, floors, at_home, k, skip_own),
                _MATCHES_SCHEMA,
            )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return top_per_key(
                candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )

        initial_floors = np.full(len(block.ids), -np.inf)
        first_pass = save_and_reload(
            select_top_k(
                scan_pivots(np.unique(block.home), initial_floors, at_home=True)
            )
        )
        kth_matches = first_pass.where(F.col("rank") == k).toArrow()
        floors = initial_floors.copy()
        floors[np.searchsorted(block.ids, kth_matches["query_id"].to_numpy())] = (
            kth_matches["score"].to_numpy()
        )
        # A match is no closer to the query's pivot than to its own, so distant pivots can be pruned.
        excess_distance = block.to_pivots - block.to_pivots.min(axis=1, keepdims=True)
        candidate_pivots = np.flatnonzero(
            (excess_distance <= 2 * block.reach(floors)[:, None]).any(axis=0)
        )
        candidates = first_pass.drop("rank").union(
            scan_pivots(candidate_pivots, floors, at_home=False)
        )
        return select_top_k(candidates).select("query_id", "rank", "vec_id", "score")

    def _in_key_order(self, vectors: DataFrame) -> DataFrame:
        schema = "vec_id long, embedding array<double>, pivot long, distance double"
        keyed = vectors.mapInArrow(partial(_with_index_keys, self._sphere), schema)
        return keyed.orderBy("pivot", "distance", "vec_id")


class _TopKMatches:
    """A task's running top ``k`` matches per query, with ``floors`` as the minimum scores."""

    _NOBODY = np.iinfo(np.int64).max

    def __init__(self, floors: np.ndarray, k: int):
        self.floors = floors.copy()
        self.scores = np.full((len(floors), k), -np.inf)
        self.ids = np.full((len(floors), k), self._NOBODY)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        has_candidate = scores.max(axis=1) >= self.floors[queries]
        queries = queries[has_candidate]
        scores = scores[has_candidate]
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[queries] = np.take_along_axis(ids, top_indices, axis=1)
        self.scores[queries] = np.take_along_axis(scores, top_indices, axis=1)
        self.floors[queries] = np.maximum(
            self.floors[queries], self.scores[queries, -1]
        )


def _scan_index(
    block: _QueryBlock,
    floors: np.ndarray,
    at_home: bool,
    k: int,
    skip_own: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan an index partition: each query's nearest pivot if ``at_home``, else its other pivots."""
    top_k = _TopKMatches(floors, k)
    all_queries = np.arange(len(floors))
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = block.sphere.matrix(batch["embedding"])
        offsets, lower_bounds = _find_annuli(batch, block, at_home)
        for annuli in np.argsort(lower_bounds, axis=1).T:
            active = np.flatnonzero(
                lower_bounds[all_queries, annuli] < block.reach(top_k.floors)
            )
            if not len(active):
                break
            for annulus in np.unique(annuli[active]):
                queries = active[annuli[active] == annulus]
                annulus_rows = slice(offsets[annulus], offsets[annulus + 1])
                scores = block.rows[queries] @ vectors[annulus_rows].T
                if skip_own:
                    scores[block.ids[queries, None] == ids[annulus_rows]] = -np.inf
                top_k.offer(queries, scores, ids[annulus_rows])
    is_match = np.isfinite(top_k.scores) & (top_k.scores >= floors[:, None])
    yield pa.record_batch(
        {
            "query_id": block.ids[is_match.nonzero()[0]],
            "vec_id": top_k.ids[is_match],
            "score": top_k.scores[is_match],
        }
    )


def _find_annuli(
    batch: pa.RecordBatch, block: _QueryBlock, at_home: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted batch's annulus offsets and a distance lower bound per query and annulus."""
    pivots = batch["pivot"].to_numpy()
    distances = batch["distance"].to_numpy()
    starts = np.union1d(
        np.flatnonzero(np.diff(pivots)) + 1, range(0, len(batch), _ANNULUS_ROWS)
    )
    inner = np.minimum.reduceat(distances, starts)
    outer = np.maximum.reduceat(distances, starts)
    query_to_pivot = block.to_pivots[:, pivots[starts]]
    lower_bounds = np.maximum(inner - query_to_pivot, query_to_pivot - outer)
    lower_bounds[(block.home[:, None] == pivots[starts]) != at_home] = np.inf
    return np.append(starts, len(batch)), lower_bounds


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    finite = typed.where("forall(embedding, x -> abs(x) < double('inf'))")
    return deduplicate_by_key(finite, "vec_id", "embedding")


def _with_index_keys(
    sphere: _Sphere, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distances = _pairwise_distances(
            sphere.lift(sphere.matrix(batch["embedding"])), sphere.pivots
        )
        keyed = batch.append_column("pivot", pa.array(distances.argmin(axis=1)))
        yield keyed.append_column("distance", pa.array(distances.min(axis=1)))


def _fit_pivots(points: np.ndarray, n_pivots: int) -> np.ndarray:
    if not len(points):
        return np.zeros((1, points.shape[1]))
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    pivots = points[:n_pivots]
    for _ in range(_PIVOT_REFINEMENTS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1)
    return np.sqrt(np.maximum(squared_norm_sums - 2 * a @ b.T, 0))
