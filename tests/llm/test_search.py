import numpy as np
import pyarrow as pa
import pytest

from greensward.llm import search
from greensward.llm.search import PivotIndex
from tests.llm.support import make_df


def make_vectors(spark, rows):
    ids, embeddings = ([row[i] for row in rows] for i in (0, 1))
    return make_df(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(embeddings, pa.list_(pa.float64())),
    )


def brute_force(candidates, queries, k, skip_own=True):
    matches = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        ranked = sorted(
            (-s, vec_id) for s, vec_id in scores if not skip_own or vec_id != query_id
        )
        matches += [
            (query_id, n + 1, vec_id, -s) for n, (s, vec_id) in enumerate(ranked[:k])
        ]
    return sorted(matches)


def test_search_matches_brute_force_with_ties_duplicates_and_varying_norms(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (1500, 5)) * rng.choice([0, 1, 1, 2, 40], (1500, 1))
    vectors[::3] = vectors[1]
    rows = list(enumerate(vectors.astype(float).tolist(), start=-700))
    index = PivotIndex(make_vectors(spark, rows), pivots=12)
    matches_df = index.search(make_vectors(spark, rows[::20]), k=5, block_queries=40)
    assert index.entries.count() == len(rows)
    assert sorted(matches_df.collect()) == brute_force(rows, rows[::20], 5)


def test_search_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [-1.0, 5.0, 2.0])]
    invalid = [
        (4, None),
        (5, [1.0, None]),
        (6, [np.nan, 1.0]),
        (7, [-np.inf]),
        (None, [9.0]),
    ]
    df = make_vectors(spark, [*valid, *invalid, valid[0], (1, [2.0])])
    index = PivotIndex(df)
    high_dim_queries = [(0, [1.0, 1.0, 1.0, 7.0])]
    assert sorted(index.search(df, k=9).collect()) == brute_force(valid, valid, 9)
    matches_df = index.search(
        make_vectors(spark, high_dim_queries), k=2, skip_own=False
    )
    assert sorted(matches_df.collect()) == brute_force(
        valid, high_dim_queries, 2, skip_own=False
    )
    assert index.search(df.limit(0), k=1).isEmpty()
    with pytest.raises(ValueError):
        index.search(df, k=0)


def test_empty_index_returns_no_matches(spark):
    matches_df = PivotIndex(make_vectors(spark, [])).search(
        make_vectors(spark, [(0, [1.0])]), k=3
    )
    assert (
        matches_df.columns == ["query_id", "rank", "vec_id", "score"]
        and matches_df.isEmpty()
    )


def test_bounds_prune_most_of_clustered_index(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = np.repeat(centres, 200, axis=0) + rng.normal(0, 0.02, (4000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = PivotIndex(make_vectors(spark, list(enumerate(vectors.tolist()))))
    entries = index.entries.orderBy("pivot", "distance").toArrow().combine_chunks()
    block = search._QueryBlock(entries[::100], index._sphere)
    score_counts = []
    original_offer = search._TopKMatches.offer
    monkeypatch.setattr(
        search._TopKMatches,
        "offer",
        lambda *args: (score_counts.append(args[2].size), original_offer(*args)),
    )
    fifth_best_scores = np.sort(block.rows @ vectors.T)[:, -5]
    for scan_own_pivot in (True, False):
        list(
            search._scan_index(
                block, fifth_best_scores, scan_own_pivot, 5, False, entries.to_batches()
            )
        )
    assert 0 < sum(score_counts) < 0.1 * len(block.ids) * len(vectors)
