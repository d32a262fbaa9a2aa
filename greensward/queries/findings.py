"""Analytical queries on the access table: tiers, equity, spatial clustering and planning."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from greensward.analysis import (
    clusters,
    equity,
    places,
    scenarios,
    siting,
    supply,
    thresholds,
    tiers,
)
from greensward.plans.access import SOCIAL_MEASURES
from greensward.plans.attributes import yearly_attributes
from greensward.plans.runner import open_study
from greensward.plans.zones import unique_zones
from greensward.runtime import run_concurrently
from greensward.sources.geoparquet import scan_results

log = logging.getLogger(__name__)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the primary result: mean income, renter share, park area and distance per tier."""
    return tiers.tier_summary(
        scan_results(spark, open_study(spark, data_dir).published)
    )


def tier_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tract count, mean income and mean renter share per tier from the published table."""
    published = scan_results(spark, open_study(spark, data_dir).published)
    log.info(
        "The published table has %d rows of %s", published.count(), published.columns
    )
    means = tiers.tier_means(published, SOCIAL_MEASURES)
    return means.toDF("access_tier", "tract_count", "avg_income", "avg_renter")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracts in each tier."""
    return tiers.tier_counts(open_study(spark, data_dir).access)


def tier_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and quartiles of income and renter share within each tier."""
    return tiers.tier_spread(open_study(spark, data_dir).access)


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and quartiles of the two access metrics."""
    access = open_study(spark, data_dir).access
    return tiers.metric_summary(access).join(
        tiers.metric_quartiles(access), "column_name"
    )


def derive_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the four tier thresholds from quartiles and count the tracts they would reclassify."""
    return thresholds.derive_thresholds(open_study(spark, data_dir).access)


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate thresholds at county, state and national level."""
    return thresholds.compute_approx_thresholds(open_study(spark, data_dir).access)


def local_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tract a tier relative to its own county."""
    return thresholds.assign_local_tiers(open_study(spark, data_dir).access)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier sizes and incomes with the thresholds halved and doubled."""
    study = open_study(spark, data_dir)
    return thresholds.compute_threshold_sensitivity(
        study.access, study.settings.thresholds
    )


def public_park_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each tract's tier, excluding private parks."""
    study = open_study(spark, data_dir)
    return scenarios.compute_public_park_tiers(
        study.access_figures,
        study.parks,
        study.settings.thresholds,
        study.located_zones,
    )


def county_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each tract's tier, excluding parks outside its county."""
    study = open_study(spark, data_dir)
    tier_thresholds = study.settings.thresholds
    return scenarios.run_county_studies(
        study.access_figures,
        study.parks,
        study.places,
        tier_thresholds,
        study.located_zones,
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year tier transitions caused by changes in tract population."""
    study = open_study(spark, data_dir)
    return scenarios.compute_tier_transitions(
        unique_zones(study.zones).kept,
        yearly_attributes(study.table("survey_responses")).kept,
        study.park_blocks.keys_only(),
        study.settings.thresholds,
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population-weighted access metrics to county, state and national level."""
    return equity.rollup_access_by_region(open_study(spark, data_dir).access)


def place_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population, park area and access per study area, handling partial tract overlaps."""
    study = open_study(spark, data_dir)
    metrics, places_without_boundary = places.compute_place_access(
        study.places, study.access, study.parks
    )
    study.folder.save_set_aside("places", places_without_boundary)
    return metrics


def income_quintile_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate access metrics by tract income quintile within each state."""
    return equity.aggregate_access_by_income_quintile(
        open_study(spark, data_dir).access
    )


def income_access_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate income and renter share with park area and distance."""
    return equity.compute_income_access_correlation(open_study(spark, data_dir).access)


def access_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each county's park area inequality and concentration in higher-income tracts."""
    return equity.compute_access_inequality(open_study(spark, data_dir).access)


def underserved_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's top ten lower-income tracts by park area deficit."""
    study = open_study(spark, data_dir)
    return equity.rank_underserved_tracts(study.access, study.settings.thresholds)


def tier_income_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for mean income to assess differences between tiers."""
    return equity.bootstrap_tier_income_intervals(open_study(spark, data_dir).access)


def park_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each park's catchment population, assigning residents to their nearest park."""
    study = open_study(spark, data_dir)
    return supply.compute_park_catchments(study.access, study.parks)


def shared_park_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute park area per capita, dividing each park's area among its nearby population."""
    study = open_study(spark, data_dir)
    tracts, parks = run_concurrently(
        spark, lambda: study.located_zones, lambda: study.parks
    )
    return supply.compute_shared_park_supply(tracts, parks)


def park_buffer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each tract's area that is covered by park buffers."""
    study = open_study(spark, data_dir)
    tracts, parks = run_concurrently(
        spark, lambda: study.located_zones, lambda: study.park_blocks
    )
    return supply.compute_park_buffer_coverage(tracts, parks.keys_only())


def morans_i(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spatial autocorrelation (Moran's I) of access and income, nationally and by state."""
    study = open_study(spark, data_dir)
    access = study.access_figures
    return clusters.morans_i(access, clusters.build_zone_adjacency(study.located_zones))


def getis_ord_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Getis-Ord hot and cold spots in tract distance to the nearest park."""
    study = open_study(spark, data_dir)
    access = study.access_figures
    return clusters.compute_getis_ord_hotspots(
        access, clusters.build_zone_adjacency(study.located_zones)
    )


def low_access_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent low-access tracts into regions and compute each region's population."""
    return clusters.find_low_access_regions(open_study(spark, data_dir).access)


def site_new_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five new park sites per county that most reduce residents' park distance."""
    return siting.site_new_parks(open_study(spark, data_dir).access_figures)
