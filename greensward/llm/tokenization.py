"""Cached tokenization that matches the ``tokenizers`` library exactly but runs much faster.

Most words repeat, so texts are split at boundaries where the tokenizer would split anyway. The
library only encodes pre-tokens that are new to the task, and the rest are looked up in a cache.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from greensward.llm import arrays

# DataFrames store token IDs in a binary column of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 16 << 10

# Tokenizer steps that never cross a word boundary, identified by their relevant settings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to tokenizer file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordEncoder:
    """Per-task caching encoder for a ``tokenizers`` definition. Does not add special tokens.

    Texts are encoded unsplit if any tokenizer step is not known to respect word boundaries.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The library's word cache outlives its tokenizer, which leaks memory in reused workers.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._word_ends = _word_boundary_mask(json.loads(definition))
        self._space_ends = _whitespace_end_mask()
        self._forget()

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into pre-tokens whose concatenated IDs equal those of the full text."""
        return arrays.split_texts(texts, self._starts_part)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        return arrays.list_lengths(self._encode_each(pre_tokens))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs, with ``end_id`` after each text, and the count per text."""
        id_lists = arrays.flat_map_distinct(self.pre_tokens(texts), self._recall)
        lengths = arrays.list_lengths(id_lists)
        pa.default_memory_pool().release_unused()
        return (
            np.insert(id_lists.flatten().to_numpy(), np.cumsum(lengths), end_id),
            lengths + 1,
        )

    def _starts_part(self, byte_pairs: np.ndarray) -> np.ndarray:
        is_start = self._word_ends.take(byte_pairs)
        is_start[1:] &= ~self._space_ends.take(byte_pairs[:-1])
        return is_start

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(words.take(misses))])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for chunk in arrays.slice_by_text_bytes(words, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                words[chunk].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            encoded_chunks.append(
                arrays.as_lists(flat_ids, np.fromiter(map(len, ids), np.int64))
            )
        return pa.concat_arrays(encoded_chunks)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _word_boundary_mask(definition: dict) -> np.ndarray:
    """Return a mask of byte pairs that start whitespace, or punctuation after a letter or digit."""
    mask = np.zeros((256, 256), bool)
    if _respects_word_boundaries(definition):
        alnum_bytes = list((string.ascii_letters + string.digits).encode())
        mask[:, list(b" \n")] = True
        mask[np.ix_(alnum_bytes, list(string.punctuation.encode()))] = True
        for token in definition["added_tokens"]:
            token_bytes = list(token["content"].encode())
            mask[token_bytes[:-1], token_bytes[1:]] = False
    return mask.ravel()


def _whitespace_end_mask() -> np.ndarray:
    """Return a mask of byte pairs that may end a UTF-8 whitespace character."""
    mask = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = space.encode()
        mask[prefix[-1] if prefix else slice(None), last_byte] = True
    return mask.ravel()


def _respects_word_boundaries(definition: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    context_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(matches_any(step, _LOCAL_STEPS) for step in steps)
        and not any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in context_flags
        )
    )


def _flatten_steps(step: dict | None) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step.get("normalizers", step.get("pretokenizers")):
            yield from _flatten_steps(child)
    elif step:
        yield step
