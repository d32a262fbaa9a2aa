"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.runtime import save_and_reload

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "One",
    "two  WORDS",
    "  padded   and\n\nbroken \n lines\r\n",
    "it's 12,345.6 o'clock!! don't'll   ",
    "<s>a</s> <unk> x<|endoftext|>y <|startoftext|> <|endoftext|",
    "É é ﬁ Ａ İ ΟΔΟΣ straße é ▁a ▁ 🌳🌳 日本語のテキスト",
    "no  break  　  wide\x85 \x1c x\x00y",
    "12 34 -- ...",
    "a" + " " * 70 + "b",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start length words size count row line digest n_rows _salt verdict lot a.b".split()
)


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_df(spark: SparkSession, **columns: pa.Array | list) -> DataFrame:
    """Build a materialized DataFrame with ``columns``, plus extras to expose name collisions."""
    conflicting_columns = (F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS)
    return save_and_reload(
        spark.createDataFrame(pa.table(columns)).select("*", *conflicting_columns)
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], key: str = "doc_id"
) -> DataFrame:
    """Build documents with IDs from 0. Non-empty input also gets rows every operator must ignore:
    a duplicate of the last row, a null text with the same ID, and a text with a null ID.
    """
    rows = list(enumerate(texts))
    rows += [rows[-1], (rows[-1][0], None), (None, rows[-1][1])] if rows else []
    ids, contents = ([row[i] for row in rows] for i in (0, 1))
    df = make_df(
        spark, **{key: pa.array(ids, pa.int64())}, text=pa.array(contents, pa.string())
    )
    return save_and_reload(df.repartition(3))


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def assert_native(plans: Iterable[str]) -> None:
    for plan in plans:
        assert not any(
            node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
        )
