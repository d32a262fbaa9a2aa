"""Row numbering, ranking and sampling without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, extend
from greensward.runtime import materialize

# monotonically_increasing_id stores the row's offset within its partition in this many low bits.
_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows with their row count and total weight."""

    rows: DataFrame
    count: int
    weight: int


def number_rows(
    sorted_df: DataFrame, output_column: str, first: int = 1, weight: Sql = "1"
) -> NumberedRows:
    """Assign consecutive row numbers to a sorted DataFrame.

    The sorted partitions are materialized to keep their order stable. Each partition is then
    offset by the row count of those before it, so only per-partition totals are collected.
    """
    materialized = materialize(extend(sorted_df, _row="monotonically_increasing_id()"))
    partition_id = f"int(shiftright(_row, {_OFFSET_BITS}))"
    totals = (
        materialized.groupBy(F.expr(partition_id))
        .agg(F.count("*"), F.expr(f"sum({weight})"))
        .collect()
    )
    sizes = {index: size for index, size, _ in totals}
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = f"from_json('{list(accumulate(ordered_sizes, initial=first))}', 'array<bigint>')"
    row_number = (
        f"coalesce({offsets}[{partition_id}], 0) + (_row & {(1 << _OFFSET_BITS) - 1})"
    )
    numbered = materialized.selectExpr(
        "* EXCEPT (_row)", f"{row_number} AS `{output_column}`"
    )
    return NumberedRows(
        numbered, sum(sizes.values()), sum(total for *_, total in totals)
    )


def assign_ids(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Prepend a surrogate key 1..N. The ids are deterministic if ``order_by`` has no ties."""
    return number_rows(df.orderBy(*order_by), output_column).rows.select(
        output_column, *df.columns
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    count: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``count`` rows for each key, numbered from 1 in ``output_column``.

    Spark applies the limit before the shuffle too, so a hot key sends only ``count`` rows from
    each task.
    """
    if not keys:
        return preview(df, count, order_by, output_column)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).where(f"{output_column} <= {count}")


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    amounts: Mapping[str, Sql],
) -> DataFrame:
    """For each amount add ``<name>_before``, its sum over the group's preceding rows, and
    ``<name>_total``, its sum over the whole group. Group keys must not be null.

    Groups may be of any size: rows are range-partitioned and summed in parallel, and only one
    subtotal per partition enters the group-wide window.
    """
    with_amounts = extend(
        df, **{f"_{name}": amount for name, amount in amounts.items()}
    )
    partitioned = materialize(
        with_amounts.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_by)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    subtotals, offsets, output_columns = [], [], []
    for name in amounts:
        total = F.sum(f"_{name}")
        subtotals.append(total.alias(f"_{name}"))
        offsets.append(
            F.zeroifnull(total.over(preceding_ranges)).alias(f"_{name}_offset")
        )
        offsets.append(total.over(group_window).alias(f"{name}_total"))
        running_total = F.col(f"_{name}_offset") + F.zeroifnull(
            total.over(preceding_rows)
        )
        output_columns += [running_total.alias(f"{name}_before"), f"{name}_total"]
    range_offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(*subtotals)
        .select(*group_by, "_range", *offsets)
    )
    return partitioned.join(range_offsets, [*group_by, "_range"]).select(
        *df.columns, *output_columns
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    column: str,
    output_column: str,
    stretch: int = 4096,
) -> DataFrame:
    """Add ``output_column``: the lead of ``column`` per key, by the numeric ``order_column``.

    ``order_column`` must be unique within a key, and ``column`` must not be null. Each key is split
    into buckets of width ``stretch`` that are sorted in parallel. The last row of a bucket takes
    the first value of the next bucket.
    """
    bucketed = extend(df, _stretch=f"floor({order_column} / {stretch})")
    first_values = bucketed.groupBy(*keys, "_stretch").agg(
        F.min_by(column, order_column).alias("_first")
    )
    next_bucket_value = F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    )
    next_row_value = F.lead(column).over(
        Window.partitionBy(*keys, "_stretch").orderBy(order_column)
    )
    joined = bucketed.join(
        first_values.withColumn("_beyond", next_bucket_value), [*keys, "_stretch"]
    )
    return joined.select(
        *df.columns, F.coalesce(next_row_value, "_beyond").alias(output_column)
    )


def preview(
    df: DataFrame,
    count: int,
    order_by: Sequence[str | Column],
    output_column: str = "list_position",
) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered from 1 in ``output_column``."""
    head = df.orderBy(*order_by).limit(count)
    return head.withColumn(
        output_column, F.row_number().over(Window.orderBy(*order_by))
    )


def smallest_values(
    df: DataFrame, key: str, column: str, count: int = 5, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's first ``count`` rows by ascending ``column``, with nulls last."""
    return top_per_key(
        df, group_by, [F.asc_nulls_last(column), key], count, "list_position"
    )


def largest_values(
    df: DataFrame,
    key: str,
    column: str,
    count: int = 5,
    group_by: Sequence[str] = (),
    dropna: bool = False,
) -> DataFrame:
    """Return each group's last ``count`` rows by ascending ``column``, with nulls last.

    Nulls count towards the limit unless ``dropna`` is set.
    """
    candidates = df.dropna(subset=column) if dropna else df
    tail = top_per_key(
        candidates, group_by, [F.desc_nulls_first(column), F.desc(key)], count, "_place"
    )
    return smallest_values(tail.drop("_place"), key, column, count, group_by)


def sample_rows(
    df: DataFrame, id_columns: Sequence[str], count: int = 20, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of ``count`` rows, numbered in ``draw_no``.

    Selects the rows with the lowest MD5 hash of ``seed`` and ``id_columns``, so a smaller sample
    is a prefix of a larger one.
    """
    hashed = df.withColumn(
        "_lot", F.md5(F.concat_ws(":", F.lit(str(seed)), *id_columns))
    )
    return preview(hashed, count, ["_lot", *id_columns], "draw_no").drop("_lot")
