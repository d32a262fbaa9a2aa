"""Set similarity search over a trie of sorted token sets, traversed by a batch of probe sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from greensward.llm import arrays


class TokenSets(NamedTuple):
    """Sets of token ids in ascending order. ``sizes`` also counts tokens unique to one set."""

    tokens: list[np.ndarray]
    sizes: np.ndarray


class TrieNode(NamedTuple):
    """A trie node: the edge tokens shared by its subtree, the sets ending here, and its children."""

    edge: np.ndarray
    ended: np.ndarray
    children: list[TrieNode]
    smallest_size: int
    longest_rest: int


def build_tree(sets: TokenSets) -> TrieNode:
    """Build a path-compressed trie (radix tree) from one or more sets."""
    sort_keys = [tokens.astype(">u4").tobytes() for tokens in sets.tokens]
    order = np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))
    paths = [sets.tokens[set_id] for set_id in order]
    lengths = np.array([len(path) for path in paths])
    sizes = sets.sizes[order]
    prefix_lengths = np.array(
        [_common_prefix_length(*pair) for pair in pairwise(paths)], int
    )
    roots: list[TrieNode] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, start = stack.pop()
        end = prefix_lengths[low : high - 1].min(initial=lengths[low])
        child_low = low + np.count_nonzero(lengths[low:high] == end)
        bounds = sizes[low:high].min(), lengths[low:high].max() - end
        node = TrieNode(paths[low][start:end], order[low:child_low], [], *bounds)
        siblings.append(node)
        if child_low < high:
            splits = (
                child_low
                + 1
                + np.flatnonzero(prefix_lengths[child_low : high - 1] == end)
            )
            stack += [
                (node.children, *span, end)
                for span in pairwise([child_low, *splits, high])
            ]
    return roots[0]


def find_similar_sets(
    indexed: TokenSets, probes: TokenSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed sets, each with the probes whose Jaccard similarity is at least ``threshold``.

    The overlap with an edge is computed once for its whole subtree. A probe is pruned from a
    subtree when it cannot reach the threshold even with the largest possible remaining overlap,
    which is bounded by its own remaining tokens and by the longest suffix in the subtree.
    """
    if not indexed.tokens or not probes.tokens:
        return
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    postings = _Postings(probes.tokens)
    n_probes = len(probes.sizes)
    stack = [(build_tree(indexed), np.arange(n_probes), np.zeros(n_probes, np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        overlap = overlap + postings.overlaps(node.edge)[active]
        sizes = probes.sizes[active]
        for set_id in node.ended:
            yield set_id, active[
                denominator * overlap >= numerator * (sizes + indexed.sizes[set_id])
            ]
        if node.children:
            remaining = np.minimum(
                postings.beyond(active, node.edge.max(initial=-1)), node.longest_rest
            )
            can_match = denominator * (overlap + remaining) >= numerator * (
                sizes + node.smallest_size
            )
            if can_match.any():
                candidates = active[can_match], overlap[can_match]
                stack += [(child, *candidates) for child in node.children]


class _Postings:
    """An inverted index from tokens to probes, and a forward index from probes to tokens.

    For a token that occurs in most probes, the posting list stores the probes without it, so the
    cost of many near-duplicates is proportional to their differences.
    """

    def __init__(self, probes: list[np.ndarray]):
        lengths = np.array([len(tokens) for tokens in probes])
        tokens, probe_ids = np.concatenate(probes), arrays.parent_indices(lengths)
        self._keys = (probe_ids << 32) + tokens
        self._ends = np.cumsum(lengths)
        self._is_usual = np.append(2 * np.bincount(tokens) > len(probes), False)
        common = np.flatnonzero(self._is_usual)
        is_common = self._is_usual[tokens]
        is_missing = np.ones((len(common), len(probes)), bool)
        is_missing[np.searchsorted(common, tokens[is_common]), probe_ids[is_common]] = (
            False
        )
        missing_indices, missing_probe_ids = is_missing.nonzero()
        tokens, probe_ids = np.append(
            tokens[~is_common], common[missing_indices]
        ), np.append(probe_ids[~is_common], missing_probe_ids)
        by_token = np.argsort(tokens)
        self._tokens = tokens[by_token]
        self._listed = probe_ids[by_token]

    def overlaps(self, edge: np.ndarray) -> np.ndarray:
        """Count the tokens of ``edge`` that each probe contains."""
        starts = np.searchsorted(self._tokens, edge)
        counts = np.searchsorted(self._tokens, edge, "right") - starts
        indices = np.repeat(
            starts - arrays.sizes_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        is_common = self._is_usual.take(edge, mode="clip")
        signs = np.repeat(np.where(is_common, -1.0, 1.0), counts)
        deltas = np.bincount(self._listed[indices], signs, len(self._ends))
        return is_common.sum() + deltas.astype(np.int64)

    def beyond(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        """Count the tokens greater than ``token`` in each of the given probes."""
        return self._ends[probe_ids] - np.searchsorted(
            self._keys, (probe_ids << 32) + token, "right"
        )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
