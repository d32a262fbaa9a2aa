"""Helpers for selecting, renaming and cleaning scalar columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.numbers import parse_double, parse_bigint


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the order given."""
    return [name for name in columns if name in df.columns]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, ignoring any that are missing."""
    return df.select(*existing_columns(df, columns))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str], first: str | None = None
) -> DataFrame:
    """Rename the columns that exist, and optionally move one to the front by its new name."""
    renamed = df.toDF(*(mapping.get(name, name) for name in df.columns))
    return renamed.select(*sorted(renamed.columns, key=lambda name: name != first))


def ids_as_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast identifier columns to string without padding or trimming."""
    return df.withColumns(
        {name: F.col(name).cast("string") for name in existing_columns(df, columns)}
    )


def coerce_numeric(
    df: DataFrame, decimals: Iterable[str] = (), counts: Iterable[str] = ()
) -> DataFrame:
    """Parse ``decimals`` as doubles and ``counts`` as bigints; invalid values become null."""
    parse_exprs = {
        name: parse_double(f"`{name}`") for name in existing_columns(df, decimals)
    }
    parse_exprs |= {
        name: parse_bigint(f"`{name}`") for name in existing_columns(df, counts)
    }
    return df.withColumns({name: F.expr(expr) for name, expr in parse_exprs.items()})


def null_sentinels(
    df: DataFrame, columns: Iterable[str], sentinels: Sequence[int]
) -> DataFrame:
    """Replace sentinel values that mean "no estimate" with null."""
    sentinel_list = ", ".join(map(str, sentinels))
    # Reference the column only once so that its upstream expression is not duplicated.
    template = "get(filter(array(`{}`), value -> value NOT IN ({})), 0)"
    return df.withColumns(
        {name: F.expr(template.format(name, sentinel_list)) for name in columns}
    )


def with_percent(
    df: DataFrame, numerator: str, denominator: str, name: str
) -> DataFrame:
    """Add ``numerator`` as a percentage of ``denominator``; null unless the latter is positive."""
    return df.withColumn(
        name,
        F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator) * 100),
    )


def with_per_capita(
    df: DataFrame, amount: str, population: str, name: str
) -> DataFrame:
    """Add ``amount`` per capita, treating null amounts as 0; null unless population is positive."""
    population_col = F.col(population)
    return df.withColumn(
        name, F.when(population_col > 0, F.zeroifnull(amount) / population_col)
    )


def to_long(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str], name: str
) -> DataFrame:
    """Unpivot numeric columns, with column names in ``name`` and values in ``value``."""
    doubles = df.selectExpr(
        *id_columns, *(f"double(`{column}`) AS `{column}`" for column in value_columns)
    )
    return doubles.unpivot(list(id_columns), list(value_columns), name, "value")
