"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Prune documents with too many shingles unique to them to reach the similarity threshold.
2. Deduplicate identical shingle sets, so each group of duplicates is processed as one set.
3. Sort shingles in a global order, rarest first, and partition the sets into blocks.
4. Apply prefix filtering: similar sets share an early token (Chaudhuri et al., ICDE 2006), so a set
   probes only the blocks with which it shares a prefix token, using each block's prefix tree.
5. Emit match counts and spanning edges from each task instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, extend, summarize
from greensward.llm import arrays
from greensward.llm.prefix_tree import TokenSets, find_similar_sets
from greensward.llm.shingles import build_shingle_sets
from greensward.llm.tables import broadcast_if_small, salted_join, prepare_texts
from greensward.operators.components import connected_components
from greensward.operators.ordering import with_running_totals
from greensward.runtime import save_and_reload, repartition_for_compute

BLOCK_TOKENS = 400_000

# Fixed overhead added to each set's token count, which limits the number of sets per block.
_SET_WEIGHT = 256

# A token packs a shingle's frequency bucket into the high bits, above this many bits of its hash.
_HASH_BITS = 57


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` is the
    number of direct matches, including exact duplicates. ``block_tokens`` bounds memory per task
    and does not affect the result.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by hash. A
    text shorter than ``shingle_words`` produces one shingle. A null or blank text has no shingles
    and no matches. IDs follow the package conventions.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    documents = save_and_reload(
        _build_candidate_sets(prepare_texts(docs), shingle_words, ratio)
    )
    candidates = documents.where("digest IS NOT NULL")
    distinct_sets = save_and_reload(
        summarize(
            candidates,
            ["digest"],
            set_id="min(doc_id)",
            n_rows="count(*)",
            size="max(n_shingles)",
        )
    )
    blocks = save_and_reload(
        _assign_blocks(
            _build_ordered_sets(candidates, distinct_sets, ratio), block_tokens
        )
    )
    matches = save_and_reload(_join_blocks(blocks, ratio, block_tokens))

    matched_sets = summarize(matches, ["set_id"], others="sum(n_links)")
    matched_sets = connected_components(
        matched_sets, "set_id", matches.select("set_id", "leader"), "lowest"
    )
    set_results = distinct_sets.join(matched_sets, "set_id", "left").selectExpr(
        "digest",
        "n_rows",
        "coalesce(lowest, set_id) AS component_id",
        "coalesce(others, 0) + n_rows - 1 AS n_links",
    )
    doc_results = salted_join(
        candidates.drop("shingles"), save_and_reload(set_results), "digest", "doc_id"
    )
    return doc_results.select("doc_id", "n_shingles", "component_id", "n_links").union(
        documents.where("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
    )


def _build_candidate_sets(texts: DataFrame, width: int, ratio: Fraction) -> DataFrame:
    """Return each document's shingle count, plus its shingle set and digest unless it is pruned.

    A shingle unique to one document cannot be in any intersection, so a document with more of them
    than the threshold allows is pruned. A lower bound is enough, so only a hash range covering 2.5
    times the allowed fraction is sampled. Documents that are not ruled out proceed to the join.
    """
    sample_fraction = min(Fraction(5, 2) * (1 - ratio), 1)
    max_hash = int(sample_fraction * (2**64 - 1)) - 2**63
    sampled_shingles = texts.mapInArrow(
        partial(_emit_sampled_shingles, width, max_hash), "doc_id long, shingle long"
    )
    doc_freqs = summarize(
        sampled_shingles, ["shingle"], doc_id="min(doc_id)", n="count(*)"
    )
    singleton_counts = summarize(
        doc_freqs.where("n = 1"), ["doc_id"], n_private="count(*)"
    )
    return texts.join(
        broadcast_if_small(singleton_counts), "doc_id", "left"
    ).mapInArrow(
        partial(_emit_candidate_sets, width, ratio),
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def _build_ordered_sets(
    candidates: DataFrame, distinct_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the distinct sets that may match another, with shared shingles as sorted ``tokens``."""
    set_ids = broadcast_if_small(distinct_sets.select("set_id"))
    set_shingles = candidates.join(set_ids, F.expr("doc_id = set_id")).selectExpr(
        "set_id", "explode(shingles) AS shingle"
    )
    shared_shingles = save_and_reload(
        summarize(set_shingles, ["shingle"], n_rows="count(*)").where("n_rows > 1")
    )
    token_expr = f"""shiftleft(bigint(log2(n_rows)), {_HASH_BITS})
        | shiftrightunsigned(shingle, {64 - _HASH_BITS})"""
    tokens = summarize(
        salted_join(set_shingles, shared_shingles, "shingle", "set_id"),
        ["set_id"],
        tokens=f"sort_array(collect_set({token_expr}))",
        min_hash="min(shingle)",
    )
    sets = tokens.join(distinct_sets.drop("digest"), "set_id")
    return sets.where(f"size(tokens) >= {_min_overlap('size', ratio)}")


def _assign_blocks(sets: DataFrame, block_tokens: int) -> DataFrame:
    """Partition sets into equal-weight blocks by minimum hash, which similar sets usually share."""
    weighted_sets = save_and_reload(
        extend(sets, weight=f"size(tokens) + {_SET_WEIGHT}")
    )
    running_totals = with_running_totals(
        weighted_sets, [], ["min_hash", "size", "set_id"], {"load": "weight"}
    )
    return running_totals.selectExpr(
        "set_id",
        "size",
        "n_rows",
        "tokens",
        "weight",
        f"load_before DIV {block_tokens} AS home",
    )


def _find_probe_blocks(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the blocks each set must probe: its own and any later ones that may contain a match."""
    prefix_expr = (
        f"slice(tokens, 1, int(size(tokens) - {_min_overlap('size', ratio)} + 1))"
    )
    prefixes = sets.selectExpr(
        "set_id", "size", "weight", "home", f"explode({prefix_expr}) AS token"
    )
    inverted_index = save_and_reload(
        summarize(
            prefixes.withColumnRenamed("home", "block"),
            ["token", "block"],
            smallest="min(size)",
            largest="max(size)",
            n_sets="count(*)",
        )
    )
    token_stats = summarize(
        inverted_index, ["token"], n_rows="sum(n_sets)", n_blocks="count(*)"
    )
    key_counts = save_and_reload(token_stats.where("n_blocks > 1"))
    prefix_matches = salted_join(
        prefixes, inverted_index, "token", "set_id", key_counts
    ).where(
        f"""block > home AND largest >= {_min_overlap("size", ratio)}
        AND size >= {_min_overlap("smallest", ratio)}"""
    )
    cross_block_probes = prefix_matches.select("set_id", "weight", "block").distinct()
    return cross_block_probes.union(sets.select("set_id", "weight", "home"))


def _join_blocks(sets: DataFrame, ratio: Fraction, block_tokens: int) -> DataFrame:
    """Join each block with its probe sets, salting probes and replicating blocks to handle skew."""
    probes = save_and_reload(_find_probe_blocks(sets, ratio))
    block_stats = save_and_reload(
        summarize(
            probes,
            ["block"],
            n_rows="count(*)",
            turns=f"ceil(sum(weight) / {block_tokens})",
        )
    )
    probe_side = salted_join(probes, block_stats, "block", "set_id").selectExpr(
        "set_id",
        "block",
        "pmod(xxhash64(set_id, block), turns) AS turn",
        "false AS is_stored",
    )
    build_side = sets.join(block_stats, F.expr("home = block")).selectExpr(
        "set_id",
        "block",
        "explode(sequence(0L, turns - 1)) AS turn",
        "true AS is_stored",
    )
    partitioned = repartition_for_compute(
        probe_side.union(build_side).join(sets, "set_id"), ["block", "turn"]
    )
    return partitioned.groupBy("block", "turn").applyInArrow(
        lambda group: _join_block(ratio, group),
        "set_id long, leader long, n_links long",
    )


def _join_block(ratio: Fraction, group: pa.Table) -> pa.Table:
    """Return each matched set's local component root and number of matching documents."""
    ids, sizes, doc_counts = (
        group[name].to_numpy() for name in ("set_id", "size", "n_rows")
    )
    is_cross_block = group["home"].to_numpy() != group["block"].to_numpy()
    is_build = group["is_stored"].to_numpy()
    token_lists = group["tokens"].combine_chunks()
    token_ids = np.unique(token_lists.flatten().to_numpy(), return_inverse=True)[1]
    tokens = np.split(token_ids, np.cumsum(arrays.list_lengths(token_lists))[:-1])
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(~is_build)
    sides = (
        TokenSets([tokens[row] for row in rows], sizes[rows])
        for rows in (build_rows, probe_rows)
    )

    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for build_index, probe_matches in find_similar_sets(*sides, ratio):
        row, neighbors = build_rows[build_index], probe_rows[probe_matches]
        neighbors = neighbors[is_cross_block[neighbors] | (ids[neighbors] < ids[row])]
        n_links[row] += doc_counts[neighbors].sum()
        n_links[neighbors] += doc_counts[row]
        if (roots[neighbors] != roots[row]).any():
            merged_roots = np.union1d(roots[neighbors], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"set_id": ids, "leader": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _emit_sampled_shingles(
    width: int, highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        hashes, sizes = build_shingle_sets(batch["text"], width)
        is_sampled = hashes <= highest
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        yield pa.record_batch(
            {"doc_id": doc_ids[is_sampled], "shingle": hashes[is_sampled]}
        )


def _emit_candidate_sets(
    width: int, ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        hashes, sizes = build_shingle_sets(batch["text"], width)
        max_overlap = sizes - batch["n_private"].fill_null(0).to_numpy()
        is_candidate = (sizes > 0) & (
            max_overlap * ratio.denominator >= sizes * ratio.numerator
        )
        sets = hashes[np.repeat(is_candidate, sizes)], sizes * is_candidate
        serialized = arrays.as_binary(*sets).to_pylist()
        digests = pa.array(
            list(map(xxhash.xxh3_128_digest, serialized)),
            pa.binary(),
            mask=~is_candidate,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "shingles": arrays.as_lists(*sets),
            }
        )


def _min_overlap(size: Sql, ratio: Fraction) -> Sql:
    """Return SQL for the minimum number of shingles a set of this size must share with a match."""
    return f"(({size} * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator})"
