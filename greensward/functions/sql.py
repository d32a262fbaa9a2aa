"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Sql = str


def number(value: float) -> Sql:
    """Format ``value`` as a full-precision SQL double literal."""
    return f"{float(value)!r}D"


def as_sql(value: float | Sql) -> Sql:
    """Convert a number to a SQL literal, or parenthesize an existing expression."""
    return f"({value})" if isinstance(value, str) else number(value)


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``, including inside lambdas.

    SQL expressions have no local variables, so this aggregates over an empty array and evaluates
    ``body`` in the finish function.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def clamp(value: Sql, low: Sql = "0D", high: Sql = "1D") -> Sql:
    """Clamp ``value`` to ``[low, high]``; null becomes ``low``."""
    return f"least({high}, greatest({low}, {value}))"


def extend(df: DataFrame, **columns: Sql) -> DataFrame:
    """Append new columns in order. Each may reference the ones before it."""
    return df.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in columns.items())
    )


def summarize(
    df: DataFrame, group_cols: Sequence[str], **aggregations: Sql
) -> DataFrame:
    """Compute named aggregations per group, or globally if ``group_cols`` is empty."""
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregations.items())
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Apply ``union_all``, adding each DataFrame's key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def compute_once(df: DataFrame, name: str, value: Sql) -> DataFrame:
    """Add or replace an expensive column, preventing downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark
    never inlines generator output, so the value is wrapped in ``explode``.
    """
    other_cols = [f"`{column}`" for column in df.columns if column != name]
    return df.selectExpr(*other_cols, f"explode(array({value})) AS `{name}`")


def parse_json(text: Sql, schema: str) -> Sql:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one complete JSON value.

    By default ``from_json`` accepts single quotes, ``NaN`` and trailing content. Wrapping the text
    in an object that ends with a sentinel field verifies that the whole input was consumed.
    """
    document = f"""from_json(
        concat('{{"value":', {text}, ',"complete":true}}'),
        'value {schema}, complete boolean',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"""
    return let("document", document, "IF(document.complete, document.value, NULL)")
