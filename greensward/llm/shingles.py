"""Compute word shingle sets, as 64-bit hashes, for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle of all its words, and a text with no words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    word_hashes = word_hashes[encoded.indices.to_numpy()[is_word]]
    rows = (
        tokens.value_parent_indices()
        .to_numpy()[is_word]
        .astype(np.min_scalar_type(len(texts)))
    )

    word_counts = np.bincount(rows, minlength=len(texts))
    words_left = np.cumsum(word_counts)[rows] - np.arange(len(rows))
    hashes = np.zeros(len(rows), np.uint64)
    for offset in range(shingle_words):
        shifted_hashes = np.roll(word_hashes, -offset) * (offset < words_left)
        hashes = ((hashes ^ hashes >> 29) + shifted_hashes) * _HASH_MULTIPLIER
    is_start = words_left >= np.minimum(word_counts, shingle_words)[rows]
    hashes = hashes[is_start].view(np.int64)
    rows = rows[is_start]

    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes = hashes[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))
