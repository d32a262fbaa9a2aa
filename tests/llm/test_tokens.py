"""Check token counts, stored token IDs and packed sequences against the tokenizer libraries."""

import json
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from greensward.errors import DataError
from greensward.llm import tokenization
from greensward.llm.packing import pack_sequences, write_buckets
from greensward.llm.token_counts import PieceCounter, count_tokens
from greensward.llm.token_store import TokenStore, write_token_store
from greensward.llm.tokenization import WordEncoder, tokenizer_path
from tests.llm.support import make_documents, unpack_token_ids

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [*"aB1 \n\r\t'.,!<|>é▁  ́\x1c\x85Σ日🌳", "'s", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8
)

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)


@cache
def library(name):
    if name == PIECES:
        return cache(SentencePieceProcessor(model_file=tokenizer_path(name)).encode)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return cache(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)


@cache
def loaded(name):
    tokenizer_cls = PieceCounter if name == PIECES else WordEncoder
    return tokenizer_cls(Path(tokenizer_path(name)).read_bytes())


def encode_with_eos(name, texts):
    return [[*library(name)(text or ""), 2] for text in texts]


@pytest.mark.parametrize("name", [BYTES, WORDS])
@deterministic_settings
@given(TEXTS)
def test_word_encoder_matches_reference_tokenizer(name, texts):
    ids, lengths = loaded(name).encode(pa.array(texts, pa.string()), 2)
    assert ids.tolist() == sum(encode_with_eos(name, texts), [])
    assert lengths.tolist() == list(map(len, encode_with_eos(name, texts)))


@deterministic_settings
@given(TEXTS)
def test_pre_token_piece_counts_sum_to_reference_count(texts):
    pre_tokens = loaded(PIECES).pre_tokens(pa.array(texts, pa.string()))
    counts = [loaded(PIECES).count(row.values).sum() for row in pre_tokens]
    assert counts == [len(library(PIECES)(text)) for text in texts]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 20)
    for text in ["some words and more", "more words", "and some"]:
        assert (
            loaded(BYTES).encode(pa.array([text]), 2)[0].tolist()
            == encode_with_eos(BYTES, [text])[0]
        )


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTES)).read_text())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    ids, _ = WordEncoder(json.dumps(config).encode()).encode(pa.array(["a b d"]), 2)
    assert ids.tolist() == encode_with_eos(BYTES, ["c d"])[0]


@pytest.mark.parametrize(
    ("name", "common"), [(PIECES, 0), (PIECES, 300), (BYTES, 250_000)]
)
def test_token_counts(spark, mixed_texts, name, common):
    counts_df = count_tokens(
        make_documents(spark, mixed_texts), tokenizer_path(name), common
    )
    texts = [text or "" for text in mixed_texts]
    expected = [
        (n, len(text.encode()), len(library(name)(text)))
        for n, text in enumerate(texts)
    ]
    assert sorted(counts_df.collect()) == expected


def test_empty_input_produces_empty_output(spark, tmp_path):
    empty_df = make_documents(spark, [])
    store = write_token_store(empty_df, tmp_path, tokenizer_path(BYTES), 2)
    assert store.read().isEmpty() and store.manifest.tokens == 0
    assert count_tokens(empty_df, tokenizer_path(PIECES)).isEmpty()
    assert pack_sequences(empty_df, tokenizer_path(WORDS), 2).isEmpty()


class TestTokenStore:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, mixed_texts, tmp_path_factory):
        store_dir = tmp_path_factory.mktemp("store") / "with space"
        write_token_store(
            make_documents(spark, mixed_texts), store_dir, tokenizer_path(BYTES), 2
        )
        return store_dir

    @pytest.mark.parametrize("every", [1, 7])
    def test_read_returns_documents_matching_filter(
        self, spark, folder, mixed_texts, every
    ):
        ids = encode_with_eos(BYTES, mixed_texts)
        expected = list(zip(range(len(ids)), accumulate(map(len, ids), initial=0), ids))
        rows = TokenStore(spark, folder).read(f"doc_id % {every} = 0").collect()
        assert (
            sorted((n, start, unpack_token_ids(data)) for n, start, data in rows)
            == expected[::every]
        )

    def test_plain_zstd_reader_decodes_ids_in_order(self, folder, mixed_texts):
        dictionary = zstandard.ZstdCompressionDict(
            (folder / "dictionary.zdict").read_bytes()
        )
        compressed = b"".join(
            file.read_bytes() for file in sorted(folder.glob("frames/*.zst"))
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        reader = decompressor.stream_reader(compressed, read_across_frames=True)
        assert dictionary.dict_id() != 0
        assert np.frombuffer(reader.read(), "<u2").tolist() == sum(
            encode_with_eos(BYTES, mixed_texts), []
        )

    def test_existing_store_is_not_overwritten(self, spark, folder):
        with pytest.raises(FileExistsError):
            write_token_store(
                make_documents(spark, []), folder, tokenizer_path(BYTES), 2
            )

    def test_supports_ids_above_uint16_and_rejects_mismatched_dictionary(
        self, spark, folder, tmp_path
    ):
        store = write_token_store(
            make_documents(spark, [None]), tmp_path, tokenizer_path(BYTES), 70_000
        )
        assert unpack_token_ids(store.read().first().ids) == [70_000]
        next(tmp_path.glob("frames/*.zst")).write_bytes(
            next(folder.glob("frames/*")).read_bytes()
        )
        with pytest.raises(Exception, match="another dictionary"):
            store.read().collect()
        (tmp_path / "dictionary.zdict").write_bytes(b"other")
        with pytest.raises(DataError, match="dictionary"):
            TokenStore(spark, tmp_path)


def test_packing_splits_into_power_of_two_chunks_indexed_by_bucket(
    spark, mixed_texts, tmp_path
):
    chunks = []
    for doc_id, ids in enumerate(encode_with_eos(WORDS, mixed_texts)):
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            chunks.append(
                (-length, doc_id, start, len(ids), ids[start : start + length])
            )
            start += length
    expected, bucket_offsets = [], {}
    for index, (length, *chunk) in enumerate(sorted(chunks)):
        expected.append(
            (index, -length, index - bucket_offsets.setdefault(length, index), *chunk)
        )

    packed_df = pack_sequences(
        make_documents(spark, mixed_texts), tokenizer_path(WORDS), 2, 256
    )
    assert (
        sorted((*row[:-1], unpack_token_ids(row.ids)) for row in packed_df.collect())
        == expected
    )
    write_buckets(packed_df, str(tmp_path / "buckets"))
    assert len(list(tmp_path.glob("buckets/length=*"))) == 9


def test_max_sequence_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(spark.range(0), tokenizer_path(WORDS), 2, 1000)
