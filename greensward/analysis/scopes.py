"""Explode tracts to one row per containing region, so all levels aggregate in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from greensward.functions.sql import extend
from greensward.plans.zones import COUNTY_ID, STATE_ID

REGION = ("region_level", "region_id")


def with_county_id(tracts: DataFrame) -> DataFrame:
    """Add a ``county_id`` column."""
    return extend(tracts, county_id=COUNTY_ID)


def explode_by_scope(tracts: DataFrame) -> DataFrame:
    """Return two rows per tract, with ``scope`` set to 'all' and to its state ID."""
    return extend(tracts, scope=f"explode(array('all', {STATE_ID}))")


def explode_by_region(tracts: DataFrame) -> DataFrame:
    """Return three rows per tract, at county, state and national level."""
    levels = f"stack(3, 'county', {COUNTY_ID}, 'state', {STATE_ID}, 'nation', 'all')"
    return tracts.selectExpr("*", f"{levels} AS ({', '.join(REGION)})")
