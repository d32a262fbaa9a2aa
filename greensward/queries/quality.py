"""Data quality checks and profiling queries for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greensward.analysis import parks
from greensward.functions.geometry import LON_LAT
from greensward.functions.sql import extend, union_labelled
from greensward.operators import distribution, keys, profile
from greensward.operators.ordering import sample_rows
from greensward.operators.shapes import with_geojson_text, with_validity
from greensward.operators.tags import tag_cardinality
from greensward.plans import reports
from greensward.plans.amenities import FEATURE_KEY, PARK_KEY, read_features
from greensward.plans.attributes import (
    NUMERIC_COLUMNS,
    VARIABLES,
    with_geoid,
    yearly_attributes,
)
from greensward.plans.runner import open_study
from greensward.sources.replies import read_header_matrix


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity status of each raw zone and feature geometry, and why it is invalid."""
    study = open_study(spark, data_dir)
    features = read_features(study.table("tagged_features"))
    layers = {
        "zones": study.zones.selectExpr("geoid AS feature_key", "geometry"),
        "features": features.selectExpr(
            "concat(element, '/', id) AS feature_key", "geometry"
        ),
    }
    return with_validity(union_labelled("layer", layers)).selectExpr(
        "layer", "feature_key", "geometry_status AS status", "invalid_reason AS reason"
    )


def layer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw layer's rows, duplicates, invalid geometries and bounds by CRS and type."""
    study = open_study(spark, data_dir)
    zones = extend(study.zones, srid=str(LON_LAT))
    features = read_features(study.table("tagged_features"))
    layers = {
        "zones": profile.layer_quality(zones, ["geoid"]),
        "features": profile.layer_quality(features, FEATURE_KEY),
    }
    return union_labelled("layer", layers)


def total_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding boxes of the zone and park layers, to check they cover the same area."""
    study = open_study(spark, data_dir)
    layers = {"zones": study.zones, "parks": study.parks}
    return union_labelled(
        "layer", {name: profile.total_bounds(df) for name, df in layers.items()}
    )


def distinct_srids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct SRIDs of the raw map features."""
    return profile.distinct_srids(
        open_study(spark, data_dir).raw("tagged_features"), "srid"
    )


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with duplicate keys in the raw zone and feature tables."""
    study = open_study(spark, data_dir)
    counts = {
        "zones": profile.duplicate_key_count(study.table("tract_features"), "geoid"),
        "features": profile.duplicate_key_count(
            study.table("tagged_features"), *FEATURE_KEY
        ),
    }
    return union_labelled("layer", counts)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the enriched zones."""
    zones = open_study(spark, data_dir).enriched_zones
    return profile.null_counts(zones, zones.columns)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zones by data status: usable, unpopulated or missing income."""
    return profile.value_counts(
        open_study(spark, data_dir).enriched_zones, "tract_data_status"
    )


def check_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geoids that would violate a one-to-one join of raw boundaries and raw survey rows."""
    study = open_study(spark, data_dir)
    year_filter = F.col("survey_year") == study.settings.survey_year
    survey = with_geoid(
        read_header_matrix(study.table("survey_responses").where(year_filter)).kept
    )
    attributes = survey.dropna(subset="geoid").select("geoid", *VARIABLES)
    zones = study.table("tract_features")
    return keys.check_one_to_one(zones, attributes, "geoid", ("zones", "attributes"))


def unmatched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracts with no matching survey row, and survey rows with no matching tract."""
    study = open_study(spark, data_dir)
    return reports.unmatched_zones(study.table("tract_features"), study.attributes)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, mean, stddev, range and quartiles of each survey column by year."""
    attributes = yearly_attributes(
        open_study(spark, data_dir).table("survey_responses")
    ).kept
    return distribution.describe_numeric(attributes, NUMERIC_COLUMNS, ["survey_year"])


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five smallest and largest values of each survey column, with their tracts."""
    return reports.extreme_values(open_study(spark, data_dir).attributes)


def problem_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the joined inputs and the first tracts with no match, population or income."""
    study = open_study(spark, data_dir)
    return reports.problem_rows(study.table("tract_features"), study.attributes)


def park_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each park tag value and the number of unnamed parks."""
    return parks.profile_park_tags(open_study(spark, data_dir).parks)


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct features and values per tag key, to choose which to promote to columns."""
    return tag_cardinality(
        open_study(spark, data_dir).table("tagged_features"), FEATURE_KEY
    )


def sample_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty parks for manual inspection."""
    sampled = sample_rows(open_study(spark, data_dir).parks, PARK_KEY)
    return sampled.select("park_id", "draw_no", "name", "leisure")


def repair_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid park geometries and return them as GeoJSON with their repaired areas."""
    return with_geojson_text(parks.repair_parks(open_study(spark, data_dir).parks))


def duplicate_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parks duplicated under different IDs, which inflate the total park area."""
    return parks.find_duplicate_parks(open_study(spark, data_dir).parks)
