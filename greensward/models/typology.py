"""Clustering of tracts into neighbourhood types, as an alternative to fixed tiers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greensward.functions.sql import extend, summarize
from greensward.models.folds import (
    MAX_ITERATIONS,
    check_converged,
    repartition_deterministically,
)
from greensward.plans.access import AVAILABILITY, PROXIMITY
from greensward.runtime import materialize

FEATURES = {
    "income": "med_income",
    "renting": "pct_renter",
    "park_area": f"log1p({AVAILABILITY})",
    "park_distance": f"log1p({PROXIMITY})",
}


class Typology(NamedTuple):
    """Cluster assignments per tract, and each cluster's size and mean feature z-scores."""

    tracts: DataFrame
    types: DataFrame


def tract_typology(
    access: DataFrame, num_clusters: int = 5, seed: int = 42
) -> Typology:
    """Cluster tracts with complete data using k-means. Types are numbered by their lowest geoid."""
    complete_cases = access.where("med_income > 0").dropna(
        subset=["pct_renter", PROXIMITY]
    )
    scaled = repartition_deterministically(
        _standardise_features(extend(complete_cases, **FEATURES)), ["geoid"]
    )
    if scaled.isEmpty():
        clustered = extend(scaled, group="0")
    else:
        vectors = scaled.withColumn("features", array_to_vector(F.array(*FEATURES)))
        k_means = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=0.003,
            predictionCol="group",
        )
        clustered = check_converged(k_means.fit(vectors)).transform(vectors)
    cluster_stats = summarize(
        clustered,
        ["group"],
        first_geoid="min(geoid)",
        tract_count="count(*)",
        **{f"mean_{name}": f"avg({name})" for name in FEATURES},
    )
    # An unpartitioned window is safe here because there are at most ``num_clusters`` rows.
    type_id = F.row_number().over(Window.orderBy("first_geoid"))
    types = materialize(
        cluster_stats.limit(num_clusters).withColumn("type_id", type_id)
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES)
    return Typology(
        clustered.join(types, "group").selectExpr(
            "geoid", "type_id", f"sqrt({squared_distance}) AS center_distance"
        ),
        types.select("type_id", "tract_count", *(f"mean_{name}" for name in FEATURES)),
    )


def _standardise_features(tracts: DataFrame) -> DataFrame:
    aggregates = {f"mean_{name}": f"avg({name})" for name in FEATURES} | {
        f"spread_{name}": f"IF(min({name}) < max({name}), stddev_pop({name}), NULL)"
        for name in FEATURES
    }
    feature_stats = summarize(tracts, [], **aggregates).select(F.struct("*")).scalar()
    # Round for reproducibility: the last digits of a floating-point sum depend on summation order.
    z_scores = (
        f"coalesce(round(({name} - scale.mean_{name}) / scale.spread_{name}, 10), 0D) AS {name}"
        for name in FEATURES
    )
    return tracts.withColumn("scale", feature_stats).selectExpr("geoid", *z_scores)
