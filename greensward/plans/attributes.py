"""Build the tract attribute table (population, income, housing) from saved survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.errors import Split
from greensward.functions.sql import extend
from greensward.operators.columns import coerce_numeric, null_sentinels, with_percent
from greensward.operators.ordering import first_per_key
from greensward.plans.settings import StudySettings
from greensward.plans.zones import filter_region
from greensward.sources.replies import explode_survey_replies

# Sentinel values that the survey uses for missing estimates.
SENTINELS = (-666666666, -999999999)

REPLY_ORDER = ("fetched_at", "response_id", "row_no")
VARIABLES = ("total_pop", "med_income", "housing_total", "renter_units")
NUMERIC_COLUMNS = (*VARIABLES, "pct_renter")
ATTRIBUTE_COLUMNS = ("geoid", "state", "county", "tract", *NUMERIC_COLUMNS)
VALUE_SCHEMA = (
    "state string, county string, tract string, total_pop bigint, med_income double, "
    "housing_total bigint, renter_units bigint, pct_renter double"
)
ATTRIBUTE_SCHEMA = f"geoid string, {VALUE_SCHEMA}"


def with_geoid(df: DataFrame) -> DataFrame:
    """Concatenate state, county and tract into ``geoid``, unpadded; null if any part is missing."""
    has_all_parts = "state != '' AND county != '' AND tract != ''"
    return extend(df, geoid=f"IF({has_all_parts}, concat(state, county, tract), NULL)")


def latest_per_tract(df: DataFrame) -> DataFrame:
    """Deduplicate by year and tract, keeping the latest response's last row, including its nulls."""
    return first_per_key(df, ["survey_year", "geoid"], [*map(F.desc, REPLY_ORDER)])


def yearly_attributes(
    responses: DataFrame, state: str | None = None, county: str | None = None
) -> Split:
    """Return one typed row per ``survey_year`` and ``geoid``, with source response metadata."""
    reason = F.expr("coalesce(reason, IF(geoid IS NULL, 'no_geoid', NULL))")
    valid, rejected = Split.by_reason(
        with_geoid(explode_survey_replies(responses)).withColumn("reason", reason),
        ["response_id", "survey_year", "row_no"],
    )
    latest = latest_per_tract(filter_region(valid, state, county))
    count_cols = [name for name in VARIABLES if name != "med_income"]
    typed = null_sentinels(
        coerce_numeric(latest, ["med_income"], count_cols), VARIABLES, SENTINELS
    )
    return Split(
        with_percent(typed, "renter_units", "housing_total", "pct_renter"), rejected
    )


def clean_attributes(
    responses: DataFrame, settings: StudySettings = StudySettings()
) -> Split:
    """Build the attribute table for the study's survey year and region."""
    year_responses = responses.where(F.col("survey_year") == settings.survey_year)
    attributes, rejected = yearly_attributes(
        year_responses, settings.state, settings.county
    )
    return Split(attributes.select(*ATTRIBUTE_COLUMNS), rejected).enforced(
        settings.strict
    )
