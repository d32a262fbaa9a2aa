"""Benchmark contamination detection in pure Spark SQL.

Each document window with the same word count as a benchmark item gets a SimHash fingerprint
(Charikar, STOC 2002). Multi-index hashing (Norouzi et al., CVPR 2012) finds every item of that
length within a Hamming radius, and an exact comparison of weighted shingles verifies the match.

Every window is considered, but few need a fingerprint: windows with too few benchmark shingles
cannot pass verification against any item, so they are pruned.

A benchmark that is too large to broadcast uses shuffle joins. Shingles are prefiltered with its
Bloom filter, and salting handles the skew from passages that very many documents quote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, compute_once, extend, let, number, summarize
from greensward.llm.tables import (
    broadcast_if_small,
    materialize_join_side,
    apply_bloom_filter,
    salted_join,
    prepare_texts,
)
from greensward.operators.ordering import first_per_key
from greensward.runtime import save_and_reload

_WORDS_EXPR = r"array_remove(split(lower(text), r'[^\p{L}\p{M}\p{N}]+'), '')"

_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_BLOCK_MASK = (1 << _BLOCK_BITS) - 1

# Round similarities so that floating-point summation order cannot affect tie-breaking.
_DECIMAL_PLACES = 9


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    The fingerprints must differ in at most ``radius`` of 64 bits, and the window must contain at
    least ``threshold`` of the item's total shingle weight. Shingles have the IDF weight ``ln(1 +
    items / items containing it)``, so common phrasing counts for little. Items shorter than a
    shingle must match in full. Items under ``min_words`` words are too generic and are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    min_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.min_words) < 1:
            raise ValueError(
                "threshold must be in (0, 1] and the word counts at least 1"
            )


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best window for each document and each item (``item_id``, ``text``) found in it.

    The output columns are ``doc_id``, ``item_id``, ``start`` and ``length`` in words, the Hamming
    ``distance`` and ``similarity``. Case and punctuation are ignored, and an item quoted verbatim
    is always found. Null and empty texts on either side never match. Null and duplicate ids in
    both tables are handled as described in ``greensward.llm``.
    """
    return _find_best_matches(prepare_texts(docs), benchmark, rule)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Aggregate the matches of ``find_benchmark_items`` into one row for every document.

    The output columns are ``doc_id``, ``contaminated``, ``n_items``, and the ``similarity`` and
    ``item_id`` of the best match, which are 0 and null for a clean document.
    """
    texts = prepare_texts(docs)
    match_stats = summarize(
        _find_best_matches(texts, benchmark, rule),
        ["doc_id"],
        n_items="count(*)",
        best="max(similarity)",
        item_id="min_by(item_id, (-similarity, item_id))",
    )
    return (
        texts.select("doc_id")
        .join(match_stats, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "coalesce(best, 0) AS similarity",
            "item_id",
        )
    )


def simhash(words: Sql) -> Sql:
    """Build SQL for the 64-bit SimHash of ``words``: a per-bit majority vote of their hashes."""
    votes = "size(filter(hashes, hash -> getbit(hash, place) = 1))"
    bit = f"IF(2 * {votes} > size(hashes), shiftleft(1L, place), 0L)"
    fingerprint = f"aggregate(sequence(0, 63), 0L, (bits, place) -> bits | {bit})"
    return let("hashes", f"transform({words}, word -> xxhash64(word))", fingerprint)


def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, rule: MatchRule
) -> DataFrame:
    items = save_and_reload(_build_item_features(benchmark, rule))
    candidates = _join_within_hamming_radius(
        _build_candidate_windows(texts, items, rule), items, rule.radius
    )
    item_shingles = materialize_join_side(
        items.select("item_id", "classes", "total", "bytes"), "bytes"
    )
    shingles = _shingles("window", rule.shingle_words)
    add_matched_weight = "(held, class) -> held + class.weight * size(array_intersect(class.shingles, own))"
    similarity = let(
        "own",
        shingles,
        f"round(aggregate(classes, 0D, {add_matched_weight}) / total, {_DECIMAL_PLACES})",
    )
    scored = compute_once(
        item_shingles.matched_with(candidates, ["item_id"]), "similarity", similarity
    )
    matches = scored.where(F.col("similarity") >= rule.threshold).select(
        "doc_id", "item_id", "start", "length", "distance", "similarity"
    )
    order_by = [F.desc("similarity"), "distance", "start"]
    return first_per_key(matches, ["doc_id", "item_id"], order_by)


def _build_item_features(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Compute each item's fingerprint, its shingles grouped by weight (``classes``), and a lower
    bound on the number of shingles needed to reach the threshold (``fewest``)."""
    tokenized = compute_once(prepare_texts(benchmark, "item_id"), "words", _WORDS_EXPR)
    items = save_and_reload(
        tokenized.where(F.size("words") >= rule.min_words).selectExpr(
            "item_id",
            "size(words) AS length",
            f"{simhash('words')} AS item_print",
            f"array_distinct({_shingles('words', rule.shingle_words)}) AS shingles",
            f"{rule.shingle_words}L * octet_length(text) + 16 * size(words) + 128 AS bytes",
        )
    )
    item_shingles = items.selectExpr("item_id", "explode(shingles) AS shingle")
    shingle_counts = save_and_reload(
        summarize(item_shingles, ["shingle"], n_rows="count(*)")
    )
    weight_classes = summarize(
        salted_join(item_shingles, shingle_counts, "shingle", "item_id"),
        ["item_id", "n_rows"],
        shingles="collect_list(shingle)",
        weight=f"ln(1 + {items.count()} / n_rows)",
    )
    item_weights = summarize(
        weight_classes,
        ["item_id"],
        classes="collect_list(struct(weight, shingles))",
        total="sum(weight * size(shingles))",
        fewest=f"int(ceil({number(rule.threshold - 10.0**-_DECIMAL_PLACES)} * total / max(weight)))",
    )
    return items.join(item_weights, "item_id")


def _build_candidate_windows(
    texts: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the words and fingerprint of every window that could match an item of its length."""
    spans = summarize(
        _find_window_starts(texts, items, rule),
        ["doc_id"],
        places="collect_list(struct(start, length))",
    )
    candidate_docs = texts.join(
        broadcast_if_small(spans, "32L + 32 * size(places)"), "doc_id"
    )
    tokenized = compute_once(candidate_docs, "words", _WORDS_EXPR).selectExpr(
        "doc_id", "words", "inline(places)"
    )
    windows = compute_once(tokenized, "window", "slice(words, start + 1, length)").drop(
        "words"
    )
    return compute_once(windows, "print", simhash("window"))


def _find_window_starts(
    texts: DataFrame, items: DataFrame, rule: MatchRule
) -> DataFrame:
    """Find windows (``doc_id``, ``length``, ``start``) with enough shingles of same-length items."""
    shingle_size = rule.shingle_words
    item_shingles = items.selectExpr("length", "fewest", "explode(shingles) AS shingle")
    hashed = extend(item_shingles, hash="xxhash64(shingle)")
    shingle_index = materialize_join_side(
        summarize(hashed, ["hash", "length"], fewest="min(fewest)")
    )
    short_lengths = (
        items.where(F.col("length") < shingle_size)
        .select("length")
        .distinct()
        .collect()
    )
    hash_exprs = ", ".join(
        f"transform({_shingles('words', size)}, shingle -> xxhash64(shingle))"
        for size in [shingle_size, *(row.length for row in short_lengths)]
    )
    doc_shingles = (
        compute_once(texts, "words", _WORDS_EXPR)
        .selectExpr("doc_id", f"explode(array({hash_exprs})) AS hashes")
        .selectExpr("doc_id", "posexplode(hashes) AS (place, hash)")
    )
    if not shingle_index.is_small:
        doc_shingles = apply_bloom_filter(doc_shingles, shingle_index.rows, "hash")
    hits = summarize(
        shingle_index.matched_with(doc_shingles, ["hash"]),
        ["doc_id", "length"],
        hits="sort_array(collect_set(place))",
        fewest="min(fewest)",
    )
    # A window whose first hit is hits[i] must start after the previous hit, and late enough to
    # include the last required hit.
    min_start = f"""greatest(
        coalesce(get(hits, i - 1) + 1, 0), hits[i + fewest - 1] - greatest(length - {shingle_size}, 0))"""
    starts = f"""flatten(transform(
        slice(hits, 1, greatest(size(hits) - fewest + 1, 0)),
        (hit, i) -> IF({min_start} <= hit, sequence({min_start}, hit), array())))"""
    return hits.selectExpr("doc_id", "length", f"explode({starts}) AS start")


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every item of the same length within Hamming distance ``radius``.

    Matching fingerprints differ by at most a quarter of the radius in one of their four blocks.
    Each item block is indexed under all values within that distance, so an equi-join finds them.
    """
    block_radius = radius // _NUM_BLOCKS
    blocks = f"sequence(0, {_NUM_BLOCKS - 1})"
    flip_masks = [
        mask for mask in range(_BLOCK_MASK + 1) if mask.bit_count() <= block_radius
    ]
    index = (
        items.selectExpr(
            "item_id", "length", "item_print", f"explode({blocks}) AS block"
        )
        .selectExpr("*", f"explode(from_json('{flip_masks}', 'array<int>')) AS flip")
        .selectExpr(
            "* EXCEPT (flip)",
            f"int({_fingerprint_block('item_print', 'block')} ^ flip) AS bits",
        )
    )
    probes = extend(
        extend(windows, block=f"explode({blocks})"),
        bits=_fingerprint_block("print", "block"),
    )
    pairs = materialize_join_side(index, "64").matched_with(
        probes, ["length", "block", "bits"]
    )
    block_matches = f"bit_count({_fingerprint_block('print ^ item_print', 'other')}) <= {block_radius}"
    is_first_block = f"NOT exists({blocks}, other -> other < block AND {block_matches})"
    with_distance = extend(pairs, distance="bit_count(print ^ item_print)")
    return with_distance.where(f"distance <= {radius} AND {is_first_block}")


def _fingerprint_block(fingerprint: Sql, block: Sql) -> Sql:
    return f"int(shiftright({fingerprint}, {block} * {_BLOCK_BITS}) & {_BLOCK_MASK})"


def _shingles(words: Sql, shingle_size: int) -> Sql:
    """Build SQL for the shingle at every position. Input under ``shingle_size`` words yields one."""
    word_exprs = ", ".join(
        f"get({words}, first + {offset})" for offset in range(shingle_size)
    )
    starts = f"sequence(0, greatest(size({words}) - {shingle_size}, 0))"
    return f"transform({starts}, first -> concat_ws(' ', {word_exprs}))"
