"""Test the toxicity model using synthetic insults: three nonsense words of increasing severity."""

import random

import numpy as np
import pyarrow as pa
import pytest

from greensward.llm.ordinal import SparseRows, fit_ordinal, grade_probabilities
from greensward.llm.toxicity import fit_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_df, random_text

INSULTS = ["", "Blorp!", "“snarfle”", "GRAXXUM, graxxum"]


def labels(spark, rows):
    ids, grades = (pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1))
    return make_df(spark, doc_id=ids, toxic=grades)


def predict_toxicity(spark, model, texts):
    df = make_df(spark, place=range(len(texts)), text=pa.array(texts, pa.string()))
    return [
        row[1] for row in sorted(df.select("place", model.assess("text")).collect())
    ]


@pytest.fixture(scope="module")
def graded():
    rng = random.Random(4)
    return [
        f"{random_text(rng, 30, 'aeiklmn')} {INSULTS[n % 4]} {random_text(rng, 9)}"
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, graded):
    label_rows = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (400, None),
        (None, 3),
        (9999, 7),
    ]
    return fit_toxicity(
        make_documents(spark, graded), labels(spark, label_rows), rows_per_grade=80
    )


def test_predicts_grades_of_held_out_documents(spark, model, graded):
    predictions = predict_toxicity(spark, model, graded[400:])
    assert (
        model.grades.tolist() == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    )
    assert [prediction.grade for prediction in predictions] == [0, 1, 2, 3] * 50
    assert [prediction.toxic for prediction in predictions] == [
        False,
        True,
        True,
        True,
    ] * 50
    for prediction in predictions:
        assert sum(prediction.probabilities) == pytest.approx(1)
        assert prediction.severity == pytest.approx(
            np.dot(prediction.probabilities, model.grades)
        )


def test_edge_cases_are_non_toxic_and_insult_in_long_text_is_detected(spark, model):
    *edge_case_predictions, long_text_prediction = predict_toxicity(
        spark, model, [*EDGE_CASE_TEXTS, "harmless " * 400_000 + "graxxums graxxum"]
    )
    assert (
        not any(prediction.toxic for prediction in edge_case_predictions)
        and long_text_prediction.toxic
    )
    assert edge_case_predictions[0] == edge_case_predictions[1]


@pytest.mark.parametrize("known", [[], [(0, 1), (1, 1)], [(0, 0), (1, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, known):
    model = fit_toxicity(
        make_documents(spark, [None, "x"][: len(known)]), labels(spark, known)
    )
    assert [
        prediction.toxic for prediction in predict_toxicity(spark, model, ["x", None])
    ] == [False, False]


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(5)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([0.0, 0.7, 1.5, 3.0])
    thresholds = np.array([0.5, 1.5, 3.5])
    probabilities = grade_probabilities(features @ weights, thresholds)
    ranks = (rng.random((20_000, 1)) > probabilities.cumsum(axis=1)).sum(axis=1)
    sparse_features = SparseRows(
        *features.nonzero(), np.ones(features.sum()), features.shape
    )
    fitted_params = fit_ordinal(
        sparse_features, ranks, np.ones(len(ranks)), np.zeros(4)
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )
