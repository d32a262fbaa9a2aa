"""Key-based joins and join key validation. Null keys never match."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.sql import Sql, extend, summarize, union_labelled
from greensward.runtime import fits_broadcast, save_and_reload

ROWS_PER_SALT = 50_000

_MARK_WORDS = 1 << 19


def row_digest(columns: Sequence[str]) -> Sql:
    """Build a row hash over ``columns``. Null flags are included because xxhash64 skips nulls."""
    return f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"


def deduplicate_by_key(df: DataFrame, key: str, digest: Sql) -> Split:
    """Deduplicate by ``key``, rejecting keys whose rows have conflicting ``digest`` values."""
    grouped = df.groupBy(key).agg(
        F.count("*").alias("_rows"),
        F.expr(f"min({digest}) = max({digest}) AS _agreed"),
        *(F.expr(f"first(`{name}`) AS `{name}`") for name in df.columns if name != key),
    )
    conflicts = grouped.where("NOT _agreed")
    return Split(
        grouped.where("_agreed").select(*df.columns),
        conflicts.selectExpr(key, "_rows AS row_count", "'conflicting_rows' AS reason"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``variant_count`` (distinct rows)."""
    variants = df.groupBy(key, F.expr(row_digest(df.columns))).count()
    counts = F.sum("count").alias("row_count"), F.count("*").alias("variant_count")
    return variants.groupBy(key).agg(*counts).where("row_count > 1")


def check_one_to_one(
    left: DataFrame,
    right: DataFrame,
    key: str,
    side_labels: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the duplicate keys of both inputs by ``side``. Empty if the join is one-to-one."""
    duplicates = (find_duplicate_keys(left, key), find_duplicate_keys(right, key))
    return union_labelled("side", dict(zip(side_labels, duplicates)))


def join_attributes(rows: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Left join ``attributes`` on ``key`` and add an ``is_matched`` flag."""
    joined = rows.join(attributes.withColumn("is_matched", F.lit(True)), key, "left")
    return joined.fillna(False, "is_matched")


def join_matched(rows: DataFrame, attributes: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with ``attributes`` on ``key``."""
    return rows.join(attributes, key)


def unmatched_rows(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not occur in ``others``."""
    return rows.join(others, key, "left_anti")


def with_bloom_filter_flag(rows: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a ``name`` flag for rows whose key may be in ``keys_df``, without shuffling ``rows``.

    Uses a single-hash Bloom filter that is always small enough to broadcast. False positives are
    possible, but false negatives are not.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys_df.columns)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {_MARK_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = summarize(
        extend(keys_df, _word=word_index), ["_word"], _bits=f"bit_or({bit_mask})"
    )
    joined = extend(rows, _word=word_index).join(
        F.broadcast(save_and_reload(bloom_filter)), "_word", "left"
    )
    return joined.select(
        *rows.columns, F.expr(f"(coalesce(_bits, 0) & {bit_mask}) != 0").alias(name)
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys_df: DataFrame,
    id_columns: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a skewed join, for use as an extra join key.

    ``keys_df`` holds the join key columns of ``rows``, or of a proxy that is cheaper to count. A
    hot key's rows are salted by a hash of ``id_columns``, and its ``lookup_df`` rows are
    replicated for each salt.
    """
    salt_counts = summarize(
        keys_df, keys_df.columns, _salts=f"ceil(count(*) / {rows_per_salt})"
    )
    hot_keys = JoinSide.counted(salt_counts.where("_salts > 1")).hinted
    row_salt = f"pmod(xxhash64({', '.join(id_columns)}), coalesce(_salts, 1))"
    all_salts = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    return (
        extend(rows.join(hot_keys, keys_df.columns, "left"), _salt=row_salt).drop(
            "_salts"
        ),
        extend(lookup_df.join(hot_keys, keys_df.columns, "left"), _salt=all_salts).drop(
            "_salts"
        ),
    )


class JoinSide(NamedTuple):
    """The lookup side of a join (few rows per key) and its estimated size in bytes."""

    rows: DataFrame
    size: int

    @classmethod
    def counted(cls, rows: DataFrame) -> JoinSide:
        """Materialize ``rows`` and estimate their size. Expects numeric and string columns."""
        materialized = save_and_reload(rows)
        row_bytes = 16 * (len(rows.columns) + 1) + F.octet_length(
            F.concat_ws("", *rows.columns)
        )
        return cls(materialized, materialized.select(F.sum(row_bytes)).first()[0] or 0)

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.size)

    @property
    def hinted(self) -> DataFrame:
        """The rows, with a broadcast hint if they are small enough."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def matched_with(
        self,
        left: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        id_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join ``left`` to this side, broadcasting if small and salting otherwise.

        Salting materializes ``left`` first to count its keys. If reading it twice is cheaper, pass
        ``id_columns``, the columns that distinguish rows within a key.
        """
        if self.is_small:
            return left.join(self.hinted, list(keys), how)
        left, right = self.salted_with(left, keys, id_columns)
        return left.join(right, [*keys, "_salt"], how).drop("_salt")

    def salted_with(
        self, left: DataFrame, keys: Sequence[str], id_columns: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``left`` and this side with the ``_salt`` column used by ``matched_with``."""
        if not id_columns:
            left = save_and_reload(extend(left, _lot="monotonically_increasing_id()"))
            id_columns = ["_lot"]
        salted = salt_hot_keys(
            left, self.rows, left.select(*keys), id_columns, ROWS_PER_SALT
        )
        return salted[0].drop("_lot"), salted[1]
