"""Helpers for reading corpus tables and for joining skewed or large inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.errors import require_columns
from greensward.functions.sql import Sql, extend, summarize
from greensward.operators.keys import JoinSide
from greensward.operators.ordering import first_per_key
from greensward.runtime import save_and_reload

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}

_MIN_ROWS_PER_SALT = 64
_OVERSAMPLE_MARGIN = 64

# Each task re-encodes its distinct words and writes its own files, so prefer large partitions.
_BYTES_PER_RANGE = 256 << 20

# The Bloom filter has at most 2^20 blocks of 64 bits, and each hash sets four bits in one block.
_CELL_INDEX_BITS = 20
_BITS_PER_HASH = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, checked for its required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, REQUIRED_COLUMNS[name], f"Table {name}")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each non-null ``key``.

    Only the keys are shuffled unless duplicates are found.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().where("count > 1").isEmpty():
        return non_null_df
    struct_df = non_null_df.select(F.struct("*").alias("row"))
    order = [F.desc_nulls_last(f"row.{order_col}"), F.to_json("row")]
    return first_per_key(struct_df, [f"row.{key}"], order).select("row.*")


def sanitize_text(text: str | Column) -> Column:
    """Replace null with the empty string and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def prepare_texts(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select ``key``, cast to long and deduplicated, and the sanitized, non-null ``text``."""
    deduplicated_df = deduplicate_by_key(
        df.select(F.col(key).cast("long"), "text"), key
    )
    return deduplicated_df.select(key, sanitize_text("text").alias("text"))


def repartition_by_id_range(texts: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, with one partition per core or more for large inputs."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_RANGE + 1,
    )
    return texts.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )


def materialize_join_side(df: DataFrame, row_bytes: Sql = "32") -> JoinSide:
    """Materialize ``df`` as a join side, estimating its size as the sum of ``row_bytes``."""
    materialized_df = save_and_reload(df)
    return JoinSide(
        materialized_df,
        materialized_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0],
    )


def broadcast_if_small(df: DataFrame, row_bytes: Sql = "32") -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is small enough."""
    return materialize_join_side(df, row_bytes).hinted


def apply_bloom_filter(df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key``, a 64-bit hash, occurs in ``build_df``, plus some false positives.

    Uses a blocked Bloom filter of bounded size (Putze et al., WEA 2007), so ``df`` is not shuffled.
    With ten million hashes in ``build_df``, the false positive rate is about 5%.
    """
    block_index = f"shiftrightunsigned({key}, {64 - _CELL_INDEX_BITS})"
    bit_positions = (
        f"int(shiftright({key}, {6 * i}) & 63)" for i in range(_BITS_PER_HASH)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    blocks = summarize(
        extend(build_df, _cell=block_index), ["_cell"], _bits=f"bit_or({bitmask})"
    )
    might_contain = F.expr(f"_cell = {block_index} AND (_bits | {bitmask}) = _bits")
    return df.join(F.broadcast(blocks), might_contain, "left_semi")


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows by the hash of a unique ``key``.

    Keys that are very unlikely to be selected are filtered out map-side. Otherwise every partition
    would send ``max_rows`` keys to the single task that selects the sample.
    """
    keys = df.select(key)
    candidates = keys.where(
        f"{_uniform_hash(key)} * {keys.count()} <= {2 * max_rows + _OVERSAMPLE_MARGIN}"
    )
    return df.join(
        F.broadcast(candidates.orderBy(F.xxhash64(key)).limit(max_rows)), key
    )


def sample_per_group(docs: DataFrame, group_col: str, rows_per_group: int) -> DataFrame:
    """Return ``doc_id`` and ``group_col`` for a deterministic stratified sample.

    Each group contributes about ``rows_per_group`` rows, and the total is capped at that times the
    number of groups. Rows are sampled by the hash of their id, so groups need not be co-located.
    """
    doc_groups = save_and_reload(docs.select("doc_id", group_col))
    group_counts = broadcast_if_small(
        doc_groups.groupBy(group_col).count(), f"32 + octet_length({group_col})"
    )
    hashed_df = extend(
        doc_groups.join(group_counts, group_col),
        lot=f"{_uniform_hash('doc_id')} * count",
    )
    sampled_df = hashed_df.where(F.col("lot") <= rows_per_group).orderBy(
        "lot", "doc_id"
    )
    return broadcast_if_small(
        sampled_df.limit(rows_per_group * group_counts.count()).select(
            "doc_id", group_col
        )
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id``."""
    ids = broadcast_if_small(excluded_df.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join with salting, so no key sends more than an average partition of rows to one task.

    ``key_counts``, which defaults to ``lookup_df``, is a materialized table of ``n_rows`` per key.
    A hot key's rows are salted by the hash of ``salt_by``, and its lookup rows are replicated for
    each salt. There are fewer hot keys than partitions, which bounds the size of the broadcast.
    """
    key_counts = lookup_df if key_counts is None else key_counts
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = key_counts.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    rows_per_salt = max(total_rows // n_partitions + 1, _MIN_ROWS_PER_SALT)
    hot_keys = key_counts.where(f"n_rows > {rows_per_salt}").selectExpr(
        key, f"ceil(n_rows / {rows_per_salt}) AS _salts"
    )

    def add_salt(side: DataFrame, salt_expr: Sql) -> DataFrame:
        return extend(
            side.join(F.broadcast(hot_keys), key, "left"), _salt=salt_expr
        ).drop("_salts")

    salted_df = add_salt(df, f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def _uniform_hash(key: str) -> Sql:
    """Return a SQL expression that hashes ``key`` to a deterministic, uniform value in [0, 1]."""
    return f"(xxhash64({key}) / pow(2, 64) + 0.5)"
