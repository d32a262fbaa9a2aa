"""Input validation errors and handling of rejected rows."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when input data violates an enforced validation rule."""


class Split(NamedTuple):
    """A validation result: the valid rows, and the rejected rows with a ``reason`` column."""

    kept: DataFrame
    set_aside: DataFrame

    @classmethod
    def by_reason(cls, df: DataFrame, id_cols: Iterable[str]) -> Split:
        """Keep rows with a null ``reason``; report distinct ``id_cols`` and reasons for the rest."""
        rejected = df.where("reason IS NOT NULL").select(*id_cols, "reason").distinct()
        return cls(df.where("reason IS NULL").drop("reason"), rejected)

    def enforced(self, strict: bool = True) -> Split:
        """Return this split, or raise ``DataError`` if ``strict`` and any row was rejected."""
        examples = self.set_aside.take(3) if strict else []
        if examples:
            raise DataError(
                f"Unusable input, for example: {[row.asDict() for row in examples]}"
            )
        return self


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``DataError`` if any of ``columns`` is missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise DataError(f"{dataset_name} lacks the required columns {missing}")
    return df
