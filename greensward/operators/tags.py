"""Operators for map features that store sparse attributes in a ``tags`` map column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greensward.functions.sql import summarize

# A theta sketch keeps the 2^14 smallest hashes: exact up to that count, about 0.8% error above it.
_SKETCH_BITS = 14


def tag(key: str) -> Column:
    """Return the value of a tag, or null if it is missing."""
    return F.try_element_at("tags", F.lit(key))


def has_any_tag(tag_filters: Mapping[str, Sequence[str]]) -> Column:
    """Return whether any tag exactly matches one of its listed values. Never null."""
    matches = (tag(key).isin(*values) for key, values in tag_filters.items())
    return reduce(or_, matches, F.lit(False)).eqNullSafe(True)


def filter_by_tags(
    features: DataFrame, tag_filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the features that match any tag value in ``tag_filters``."""
    return features.where(has_any_tag(tag_filters))


def flatten_tags(features: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Replace the ``tags`` map with a top-level column for each of ``keys``."""
    return features.withColumns({key: tag(key) for key in keys}).drop("tags")


def tag_cardinality(features: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the row count and approximate distinct feature and value counts per tag key.

    Fixed-size sketches are merged map-side, so a key present on every feature costs no more to
    shuffle than a rare one. The sketches are unaffected by row order or duplicates.
    """
    entries = features.select(
        F.xxhash64(*id_cols).alias("feature"),
        F.explode("tags").alias("tag_key", "tag_value"),
    )
    approx_distinct = f"theta_sketch_estimate(theta_sketch_agg({{}}, {_SKETCH_BITS}))"
    return summarize(
        entries.where("tag_value IS NOT NULL"),
        ["tag_key"],
        row_count="count(*)",
        approx_features=approx_distinct.format("feature"),
        # Hash the values first, because the sketch ignores empty strings.
        approx_values=approx_distinct.format("xxhash64(tag_value)"),
    )
