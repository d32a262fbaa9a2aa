"""Count tokens without materializing token ids, encoding each distinct pre-token once per corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from greensward.functions.sql import summarize
from greensward.llm import arrays
from greensward.llm.tables import salted_join, prepare_texts
from greensward.llm.tokenization import WordEncoder
from greensward.runtime import save_and_reload

# Together with the cap on common pre-tokens, this bounds the size of the broadcast table.
_MAX_COMMON_PRE_TOKEN_BYTES = 32

# Appending this protobuf field to a SentencePiece model disables its normalizer: no character
# map, no leading space and no whitespace collapsing.
_NO_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common_pre_tokens: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, excluding special tokens.

    ``tokenizer_path`` points to a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file.
    Piece counts are computed once per distinct pre-token, joined to the per-document pre-token
    frequencies and summed. Up to ``max_common_pre_tokens`` pre-tokens with the highest document
    frequency use a broadcast join, so only rare ones are shuffled. This does not affect the result.

    A null or empty text has zero bytes and tokens. Document ids follow the package conventions.
    """
    counter_cls = PieceCounter if tokenizer_path.endswith(".model") else WordEncoder
    load = partial(counter_cls, Path(tokenizer_path).read_bytes())
    texts = prepare_texts(docs)
    frequencies = texts.mapInArrow(
        partial(_count_pre_tokens, load),
        "doc_id long, pre_token string, frequency long",
    )
    vocabulary = save_and_reload(
        summarize(frequencies, ["pre_token"], n_rows="count(*)").mapInArrow(
            partial(_with_piece_counts, load),
            "pre_token string, n_rows long, pieces long",
        )
    )
    is_common = _build_common_pre_token_filter(vocabulary, max_common_pre_tokens)
    common_df = F.broadcast(vocabulary.where(is_common).select("pre_token", "pieces"))
    subtotals = save_and_reload(
        frequencies.join(common_df, "pre_token", "left")
        .groupBy("doc_id", F.expr("IF(pieces IS NULL, pre_token, NULL) AS rare"))
        .agg(F.expr("sum(frequency * coalesce(pieces, 1)) AS amount"))
        .withColumnRenamed("rare", "pre_token")
    )
    rare_df = salted_join(
        subtotals.dropna(),
        vocabulary.where(f"NOT ({is_common})"),
        "pre_token",
        "doc_id",
    )
    partial_counts = (
        texts.selectExpr(
            "doc_id", "bigint(octet_length(text)) AS n_bytes", "0L AS n_tokens"
        )
        .union(
            subtotals.where("pre_token IS NULL").selectExpr("doc_id", "0L", "amount")
        )
        .union(rare_df.selectExpr("doc_id", "0L", "amount * pieces"))
    )
    return summarize(
        partial_counts, ["doc_id"], n_bytes="sum(n_bytes)", n_tokens="sum(n_tokens)"
    )


class PieceCounter:
    """Pre-tokenizer and piece counter for a SentencePiece model with byte fallback.

    SentencePiece has no pre-tokenizer of its own. However, no piece can span two characters that
    are never adjacent in a vocabulary entry, so splitting between them preserves the tokenization.
    """

    def __init__(self, model: bytes):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._encoder = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        ids = list(range(self._encoder.get_piece_size()))
        is_byte = self._encoder.is_byte(ids)
        if not any(is_byte):
            raise ValueError(
                "Without byte fallback, counts of pre-tokens do not add up"
            )
        pieces = (
            piece
            for piece, byte in zip(self._encoder.id_to_piece(ids), is_byte)
            if not byte
        )
        piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        is_split_point = np.arange(1 << 16) & 0xC0 != 0x80
        is_split_point[arrays.byte_pairs(piece_bytes)] = False
        self._unspanned = is_split_point

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        normalized = pa.array(
            self._normalizer.normalize(texts.to_pylist()), pa.string()
        )
        return arrays.split_texts(normalized, self._unspanned.take)

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        pieces = self._encoder.encode(pre_tokens.to_pylist(), num_threads=1)
        return np.fromiter(map(len, pieces), np.int64)


_CounterLoader = Callable[[], PieceCounter | WordEncoder]


def _build_common_pre_token_filter(vocabulary: DataFrame, limit: int) -> str:
    """Build a SQL predicate that selects up to ``limit`` short pre-tokens by document frequency."""
    is_short = f"octet_length(pre_token) <= {_MAX_COMMON_PRE_TOKEN_BYTES}"
    bin_expr = "int(4 * log2(n_rows))"
    histogram = vocabulary.where(is_short).groupBy(F.expr(bin_expr)).count().collect()
    running_total = 0
    for bin_index, bin_count in sorted(histogram, reverse=True):
        running_total += bin_count
        if running_total > limit:
            return f"{is_short} AND {bin_expr} > {bin_index}"
    return is_short


def _count_pre_tokens(
    load: _CounterLoader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = load()
    for batch in arrays.split_batches(batches):
        rows, pre_tokens, counts = arrays.frequencies(counter.pre_tokens(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "pre_token": pre_tokens,
                "frequency": counts,
            }
        )


def _with_piece_counts(
    load: _CounterLoader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = load()
    for batch in batches:
        yield batch.append_column("pieces", pa.array(counter.count(batch["pre_token"])))
