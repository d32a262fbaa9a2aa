"""Target leakage tests: a row's own label must not affect its prediction."""

import pytest
from pyspark.sql import functions as F

from greensward.models.imputation import imputation_error, impute_income
from greensward.models.tagging import area_under_roc, suggest_park_tags
from tests.support.shapes import make_layer
from tests.support.town import make_rectangle


def collect_predictions(zones, income_expr):
    imputed = impute_income(
        zones.selectExpr("*", f"double({income_expr}) AS med_income")
    )
    return dict(imputed["geoid", "predicted_income"].collect())


@pytest.fixture(scope="module")
def zones(spark):
    return make_layer(
        spark, [make_rectangle(9 * x, 0, 9 * x + 9, 9) for x in range(39)] + [None]
    ).selectExpr(
        "string(id) AS geoid",
        "true AS has_population",
        "1000L AS total_pop",
        "IF(id % 9 = 0, NULL, 400L) AS housing_total",
        "IF(id % 9 = 0, NULL, id % 7 * 10D) AS pct_renter",
        "id",
        "geometry",
    )


def test_tract_income_does_not_leak_into_own_prediction(zones):
    baseline = collect_predictions(zones, "40000 + 1000 * id")
    with_outlier = collect_predictions(zones, "IF(id = 20, 900000, 40000 + 1000 * id)")
    assert baseline["20"] == with_outlier["20"]
    assert baseline != with_outlier
    assert all(40_000 <= income <= 80_000 for income in map(round, baseline.values()))


def test_single_county_model_learns_from_renter_share(zones):
    single_county = zones.withColumn("geoid", F.concat(F.lit("01025"), "geoid"))
    income_expr = "90000 * exp(-coalesce(pct_renter, 0) / 100) + id % 5 * 900"
    predicted = collect_predictions(single_county, income_expr)
    assert predicted["010257"] == pytest.approx(91_800, rel=0.05)
    assert predicted["010256"] == pytest.approx(50_300, rel=0.05)


def test_single_label_yields_predictions_for_other_tracts_only(zones):
    predicted = collect_predictions(zones, "IF(id = 3, 50000, -1)")
    assert predicted.pop("3") is None
    assert list(predicted.values()) == pytest.approx([50_000] * 39)


def test_imputation_error_includes_median_baseline(spark):
    rows = [
        (10.0, 12.0, True),
        (20.0, 16.0, True),
        (60.0, 60.0, True),
        (-1.0, 30.0, False),
    ]
    imputed = spark.createDataFrame(
        rows, ["med_income", "predicted_income", "is_labelled"]
    )
    assert imputation_error(imputed).collect() == [(3, 2, 50 / 3)]


def test_feature_tag_does_not_leak_into_own_score(spark):
    shapes = make_layer(
        spark, [make_rectangle(0, 0, 1 + n % 2 * 8, 1) for n in range(40)]
    )

    def collect_scores(leisure_expr):
        features = shapes.selectExpr(
            "*", "'way' AS element", f"map('leisure', {leisure_expr}) AS tags"
        )
        return dict(suggest_park_tags(features)["id", "park_score"].collect())

    baseline = collect_scores("IF(id % 2 = 1, 'park', 'pitch')")
    assert (
        baseline[5]
        == collect_scores("IF(id % 2 = 1 AND id != 5, 'park', 'pitch')")[5]
        > 0.9
    )
    assert set(collect_scores("string(NULL)").values()) == {0.5}


def test_roc_auc_counts_ties_as_half(spark):
    rows = [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1), (None, 1.0)]
    scored = spark.createDataFrame(rows, "label int, park_score double")
    assert area_under_roc(scored).collect() == [(4, 0.875)]
