"""Machine learning jobs. Evaluation metrics, where available, are saved as reports and logged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from greensward.models import imputation, regression, tagging, typology
from greensward.plans.amenities import current_features
from greensward.plans.runner import open_study
from greensward.plans.study import Study
from greensward.runtime import materialize

log = logging.getLogger(__name__)


def distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress park distance on income, controlling for renter share and population density."""
    return regression.distance_regression(open_study(spark, data_dir).access)


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income for every populated tract to impute missing survey values."""
    study = open_study(spark, data_dir)
    imputed = materialize(imputation.impute_income(study.enriched_zones))
    _log_report(study, "imputation_error", imputation.imputation_error(imputed))
    return imputed


def tract_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracts into five neighbourhood types by income, renter share and access."""
    study = open_study(spark, data_dir)
    tracts, tract_types = typology.tract_typology(study.access)
    study.folder.save_report("tract_types", tract_types)
    return tracts


def suggest_park_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each mapped polygon is to be a park, to find missing or incorrect tags."""
    study = open_study(spark, data_dir)
    features = current_features(study.table("tagged_features"))
    scored = materialize(tagging.suggest_park_tags(features))
    _log_report(study, "park_score_quality", tagging.area_under_roc(scored))
    return scored


def _log_report(study: Study, name: str, metrics: DataFrame) -> None:
    study.folder.save_report(name, metrics)
    log.info("%s: %s", name, study.folder.report(name).first().asDict())
