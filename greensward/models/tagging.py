"""Polygon classifier for finding parks with missing or incorrect tags."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greensward.functions.geometry import hole_count, polygon_count, position_count
from greensward.functions.sql import extend, summarize
from greensward.models.folds import (
    MAX_ITERATIONS,
    cross_fit,
    assign_fold,
    repartition_deterministically,
)
from greensward.operators.ordering import with_running_totals
from greensward.operators.shapes import keep_valid, with_area_sqm
from greensward.operators.tags import tag
from greensward.plans.amenities import FEATURE_KEY
from greensward.plans.settings import PARK_TAGS

# Tags encoded as categorical features. All other tags are encoded by presence only.
CATEGORY_TAGS = ("access", "amenity", "landuse", "sport")

_FEATURE_TOKENS = f"""concat(
    array(
        concat('area ', floor(log2(1 + area_sqm))),
        concat('positions ', floor(2 * log2({position_count()}))),
        concat('holes ', least({hole_count()}, 2)),
        concat('pieces ', least({polygon_count()}, 3))),
    transform(
        filter(map_entries(coalesce(tags, map())), tag ->
            tag.key != 'leisure' AND tag.value IS NOT NULL),
        tag -> concat(tag.key, '=', IF(tag.key IN {CATEGORY_TAGS}, tag.value, '*'))))"""


def suggest_park_tags(features: DataFrame) -> DataFrame:
    """Compute a ``park_score`` from 0 to 1 for every valid polygon in the current ``features``.

    ``label`` indicates whether the leisure tag denotes a park, and is null if that tag is missing.
    A logistic regression predicts it from size, shape and the other tags. Scores are out-of-fold.
    """
    tokenized = with_area_sqm(keep_valid(features)).select(
        *FEATURE_KEY,
        tag("leisure").isin(*PARK_TAGS["leisure"]).cast("int").alias("label"),
        F.expr(f"{assign_fold(FEATURE_KEY)} AS fold"),
        F.expr(f"{_FEATURE_TOKENS} AS traits"),
    )
    hashing_tf = HashingTF(
        numFeatures=1 << 12, binary=True, inputCol="traits", outputCol="features"
    )
    examples = repartition_deterministically(
        hashing_tf.transform(tokenized).drop("traits"), FEATURE_KEY
    )
    convergence_params = {"tol": 1e-4, "maxIter": MAX_ITERATIONS}
    scored = cross_fit(
        lambda _: examples,
        partial(
            LogisticRegression, family="binomial", regParam=0.01, **convergence_params
        ),
        vector_to_array("probability")[1],
    )
    return scored.selectExpr(
        *FEATURE_KEY, "label", "coalesce(score, 0.5D) AS park_score"
    )


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC over labelled rows, counting tied scores as half."""
    labelled = extend(scored.dropna(subset="label"), scope="'all'")
    counts_by_score = summarize(
        labelled, ["scope", "park_score"], parks="sum(label)", rest="sum(1 - label)"
    )
    u_statistic = "sum(parks * (rest_before + rest / 2))"
    pair_count = "sum(double(parks) * rest_total)"
    return summarize(
        with_running_totals(
            counts_by_score, ["scope"], ["park_score"], {"rest": "rest"}
        ),
        [],
        labelled_count="coalesce(sum(parks + rest), 0)",
        area_under_roc=f"try_divide({u_statistic}, {pair_count})",
    )
