"""Helpers for order-independent DataFrame comparison with floating-point tolerance."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout

import pandas as pd
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def index_by_key(rows: Iterable[dict], *keys: str) -> dict:
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }


def assert_rows_match(
    actual: DataFrame | list[dict],
    expected: Iterable[dict],
    rel: float = 1e-9,
    slack: float = 1e-9,
) -> None:
    """Assert that rows match on every column of ``actual``, ignoring row order.

    Expected rows may have extra columns and may use NaN for null. Floats are compared with
    relative tolerance ``rel`` and absolute tolerance ``slack``.
    """
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    columns = list(actual[0])
    expected = [
        {c: None if pd.isna(row[c]) else row[c] for c in columns} for row in expected
    ]
    float_columns = [
        name for name in columns if any(isinstance(row[name], float) for row in actual)
    ]

    def sort_key(row: dict) -> tuple:
        exact_values = [str(row[name]) for name in columns if name not in float_columns]
        return exact_values, [
            -math.inf if row[name] is None else row[name] for name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            a, b = actual_row[name], expected_row[name]
            use_tolerance = name in float_columns and a is not None and b is not None
            is_match = (
                math.isclose(a, b, rel_tol=rel, abs_tol=slack)
                if use_tolerance
                else a == b
            )
            assert is_match, f"{name} is {a!r}, expected {b!r}, in {actual_row}"
