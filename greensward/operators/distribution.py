"""Exact quantiles and derived statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in a single task. These operators
instead count each distinct value, compute cumulative counts across range partitions, and select
each quantile by rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import Sql, extend, number, summarize
from greensward.operators.columns import existing_columns, to_long
from greensward.operators.ordering import with_running_totals

WHISKER_IQR_MULTIPLIER = 1.5


def ranked_values(
    df: DataFrame, group_keys: Sequence[str], value: Sql, weight: Sql = "1"
) -> DataFrame:
    """Return one row per group and distinct non-null ``value``, with its ``weight``, the cumulative
    ``weight_before`` it and the group's ``weight_total``.
    """
    values = df.selectExpr(*group_keys, f"{value} AS value", f"{weight} AS weight")
    value_weights = summarize(
        values.where("value IS NOT NULL"), [*group_keys, "value"], weight="sum(weight)"
    )
    return with_running_totals(
        value_weights, group_keys, ["value"], {"weight": "weight"}
    )


def quantile(probability: float) -> Sql:
    """Build a linearly interpolated quantile aggregate over ``ranked_values``."""
    rank = f"({number(probability)} * (weight_total - 1))"
    low, high = (
        f"max(IF(weight_before <= {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{low} + ({high} - {low}) * max({rank} % 1)"


def weighted_median() -> Sql:
    """Build a lower weighted median aggregate over ``ranked_values``."""
    return "min(IF(weight_before + weight >= weight_total - weight_before - weight, value, NULL))"


def describe_numeric(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample stddev, range and quartiles per group and ``column_name``.

    Columns missing from ``df`` are skipped. The input is scanned once regardless of column count.
    """
    keys = [*group_keys, "column_name"]
    values = to_long(df, group_keys, existing_columns(df, columns), "column_name")
    value_counts = summarize(
        values, [*keys, "value"], weight="count(value)", rows="count(*)"
    )
    sum_exprs = {"weight": "weight", "mass": "weight * value"}
    ranked = with_running_totals(value_counts, keys, ["value"], sum_exprs)
    mean = "try_divide(mass_total, weight_total)"
    return summarize(
        ranked,
        keys,
        value_count="sum(weight)",
        null_count="sum(rows - weight)",
        mean=f"max({mean})",
        std_dev=f"sqrt(try_divide(sum(weight * pow(value - {mean}, 2)), sum(weight) - 1))",
        min_value="min(value)",
        p25=quantile(0.25),
        p50=quantile(0.5),
        p75=quantile(0.75),
        max_value="max(value)",
    )


def boxplot_stats(df: DataFrame, group_key: str, column: str) -> DataFrame:
    """Compute quartiles, whiskers (extremes within the IQR fences) and outlier counts per group."""
    ranked = ranked_values(df, [group_key], column)
    quartiles = summarize(
        ranked, [group_key], q1=quantile(0.25), median=quantile(0.5), q3=quantile(0.75)
    )
    with_fences = extend(
        ranked.join(quartiles, group_key),
        low_fence=f"q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1)",
        high_fence=f"q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1)",
    )
    return summarize(
        with_fences,
        [group_key],
        value_count="sum(weight)",
        q1="max(q1)",
        median="max(median)",
        q3="max(q3)",
        whisker_low="min(IF(value >= low_fence, value, NULL))",
        whisker_high="max(IF(value <= high_fence, value, NULL))",
        outliers_low="sum(IF(value < low_fence, weight, 0))",
        outliers_high="sum(IF(value > high_fence, weight, 0))",
    )


def choropleth_values(df: DataFrame, column: str, no_data_label: str) -> DataFrame:
    """Add ``shade`` (``column`` min-max scaled to [0, 1]) and a ``no_data_label`` for nulls."""
    bounds = df.agg(
        F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    scaled = extend(
        df.withColumn("_ends", bounds),
        shade=f"({column} - _ends.low) / IF(_ends.high = _ends.low, 1, _ends.high - _ends.low)",
    )
    label = F.when(F.col(column).isNull(), no_data_label)
    return scaled.drop("_ends").withColumn("no_data_label", label)
