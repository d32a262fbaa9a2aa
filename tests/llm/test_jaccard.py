import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greensward.llm.jaccard import jaccard_join
from greensward.llm.prefix_tree import TokenSets, find_similar_sets
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support.model import label_connected_components

SETS = st.lists(st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)))


def brute_force(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            edges.append((a, b))
    component_ids = label_connected_components(range(len(texts)), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    return [
        (i, len(shingles), component_ids[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    """Build a corpus with edit chains, near and exact duplicates, and shared boilerplate."""
    rng = random.Random(14)
    boilerplate = random_text(rng, 30)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two words", "é", "É"]

    def mutate(text):
        words = text.split()
        words[rng.randrange(len(words))] = random_text(rng, rng.randint(0, 2))
        return " ".join(words)

    for length in (5, 40, 100, 150):
        corpus.append(f"{random_text(rng, length)} {boilerplate}")
        for _ in range(20):
            corpus.append(mutate(corpus[-1]))
    base_text = random_text(rng, 120)
    long_text = random_text(rng, 60_000)
    boundary_text = random_text(rng, 12)
    corpus += (
        [mutate(base_text) for _ in range(90)]
        + [base_text] * 100
        + [long_text, mutate(long_text)]
    )
    corpus += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 9))}" for _ in range(40)
    ]
    return [*corpus, boundary_text, boundary_text.rpartition(" ")[0]]


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(3, 0.9, 400_000), (5, 0.8, 3000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, texts, width, threshold, block
):
    result_df = jaccard_join(make_documents(spark, texts), width, threshold, block)
    assert sorted(result_df.collect()) == brute_force(texts, width, threshold)


def test_low_threshold_matches_brute_force_without_broadcasts(spark, no_broadcasts):
    rng = random.Random(15)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
        for _ in range(150)
    ]
    result_df = jaccard_join(make_documents(spark, texts), 1, 0.5, 2000)
    assert sorted(result_df.collect()) == brute_force(texts, 1, 0.5)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        jaccard_join(spark.range(0), threshold=0)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_prefix_tree_pruning_preserves_all_matches(indexed, probes, threshold):
    def to_token_sets(sets):
        sizes = np.array([len(shared) + num_unique for shared, num_unique in sets])
        return TokenSets([np.array(sorted(shared)) for shared, _ in sets], sizes)

    actual = find_similar_sets(to_token_sets(indexed), to_token_sets(probes), threshold)
    assert sorted((a, b) for a, matches in actual for b in matches) == [
        (a, b)
        for a, (left, left_unique) in enumerate(indexed)
        for b, (right, right_unique) in enumerate(probes)
        if len(left & right)
        >= threshold * (len(left | right) + left_unique + right_unique)
    ]
