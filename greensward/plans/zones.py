"""The zone layer: tract boundaries, normalized and joined to their survey attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.sql import extend
from greensward.operators.columns import (
    coerce_numeric,
    ids_as_string,
    rename_columns,
    select_existing,
)
from greensward.operators.keys import join_attributes, deduplicate_by_key, row_digest
from greensward.operators.packing import packed, unpacked
from greensward.operators.shapes import keep_valid, with_geometry
from greensward.sources.replies import read_boundary_replies

# Maps the boundary service's field names to zone column names.
ZONE_FIELDS = {
    "geoid": "geoid",
    "state": "state_fips",
    "county": "county_fips",
    "tract": "tract_code",
    "basename": "tract_basename",
    "name": "tract_name",
    "arealand": "area_land_m2_raw",
    "areawater": "area_water_m2_raw",
}
ZONE_COLUMNS = tuple(ZONE_FIELDS.values())
ZONE_SCHEMA = (
    "geoid string, state_fips string, county_fips string, tract_code string, "
    "tract_basename string, tract_name string, area_land_m2_raw bigint, area_water_m2_raw bigint"
)
FLAG_SCHEMA = (
    "has_population boolean, has_income_data boolean, tract_data_status string"
)
DATA_STATUSES = ("usable", "zero_population", "missing_income")

# A geoid starts with two digits for the state and three for the county.
STATE_ID = "substring(geoid, 1, 2)"
COUNTY_ID = "substring(geoid, 1, 5)"


def filter_region(
    df: DataFrame, state: str | None = None, county: str | None = None
) -> DataFrame:
    """Filter rows by exact ``state`` and ``county`` code. Pass None to skip either filter."""
    for column, code in (("state", state), ("county", county)):
        if code is not None:
            df = df.where(F.col(column) == code)
    return df


def prepare_zones(
    features: DataFrame, state: str | None = None, county: str | None = None
) -> DataFrame:
    """Rename raw tract columns and parse geometry, without dropping or repairing invalid rows.

    ``source_digest`` is a hash of the raw row. It lets downstream steps distinguish exact duplicates
    from conflicting rows even after their unparseable geometry has been discarded.
    """
    selected = select_existing(features, [*ZONE_FIELDS, "geometry"])
    typed = ids_as_string(selected, ["geoid", "state", "county", "tract"])
    hashed = extend(
        filter_region(typed, state, county), source_digest=row_digest(selected.columns)
    )
    return with_geometry(rename_columns(hashed, ZONE_FIELDS))


def read_zone_updates(responses: DataFrame) -> Split:
    """Parse saved boundary responses into tract rows with the zone layer's columns."""
    property_to_column = {
        field.upper(): column for field, column in ZONE_FIELDS.items()
    }
    schema = ", ".join(f"{name} string" for name in property_to_column)
    features, rejected_responses = read_boundary_replies(responses, schema)
    zones = coerce_numeric(
        rename_columns(features, property_to_column),
        counts=["area_land_m2_raw", "area_water_m2_raw"],
    )
    columns = ["response_id", "feature_no", "fetched_at", *ZONE_COLUMNS, "geometry"]
    return Split(zones.select(*columns), rejected_responses)


def unique_zones(zones: DataFrame) -> Split:
    """Deduplicate by geoid, dropping exact duplicates and rejecting geoids with conflicting rows."""
    if "source_digest" not in zones.columns:
        zones = extend(zones, source_digest=row_digest(zones.columns))
    deduplicated, conflicts = deduplicate_by_key(
        packed(zones), "geoid", "source_digest"
    )
    return Split(unpacked(deduplicated).drop("source_digest"), conflicts)


def valid_zones(zones: DataFrame) -> DataFrame:
    """Return deduplicated zones with valid geometry, including unpopulated zones."""
    return keep_valid(unique_zones(zones).kept)


def add_data_flags(zones: DataFrame) -> DataFrame:
    """Add ``has_population`` and ``has_income_data``, which are never null."""
    return extend(
        zones,
        has_population="coalesce(total_pop > 0, false)",
        has_income_data="med_income IS NOT NULL",
    )


def add_data_status(zones: DataFrame) -> DataFrame:
    """Add ``tract_data_status``. A null population is treated as zero."""
    return extend(
        zones,
        tract_data_status="""CASE
            WHEN NOT has_population THEN 'zero_population'
            WHEN NOT has_income_data THEN 'missing_income'
            ELSE 'usable' END""",
    )


def with_attributes(zones: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join and flag zones as in ``enrich_zones``, assuming both inputs are unique by geoid."""
    return add_data_status(add_data_flags(join_attributes(zones, attributes, "geoid")))


def enrich_zones(
    zones: DataFrame, attributes: DataFrame, strict: bool = False
) -> Split:
    """Join zones one-to-one to their attributes and add data quality flags.

    Geoids with conflicting rows on either side of the join are rejected. Zones without attributes
    are retained with ``is_matched`` set to false.
    """
    left = unique_zones(zones)
    right = deduplicate_by_key(attributes, "geoid", row_digest(attributes.columns))
    conflicts = extend(left.set_aside, side="'zones'").unionByName(
        extend(right.set_aside, side="'attributes'")
    )
    return Split(with_attributes(left.kept, right.kept), conflicts).enforced(strict)
