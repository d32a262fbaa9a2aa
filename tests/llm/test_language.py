"""Language identification tests on synthetic languages, one of which uses two scripts."""

import random

import pyarrow as pa
import pytest

from greensward.llm.language import fit_languages
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text

ALPHABETS = [
    ("aa", "aeiklmnst"),
    ("bb", "aeiobdgst"),
    ("cc", "aeuprvzst"),
    ("cc", "аеупрвзст"),
]


def make_samples(seed, count):
    rng = random.Random(seed)
    alphabets = (ALPHABETS[n % 4] for n in range(count))
    return [
        (lang, random_text(rng, rng.choice([6, 20, 200]), alphabet))
        for lang, alphabet in alphabets
    ]


def table(spark, rows):
    langs, texts = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    return make_df(
        spark, doc_id=pa.array(range(len(rows)), pa.int64()), lang=langs, text=texts
    )


def predict_languages(spark, model, texts):
    df = table(spark, [(None, text) for text in texts]).select(
        "doc_id", model.identify("text")
    )
    return [row[1] for row in df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xyz xyz"), ("dd", None), ("dd", "123 ...")]
    train_df = table(spark, make_samples(6, 600) + invalid_rows)
    return fit_languages(train_df.union(train_df.limit(5)), rows_per_language=120)


def test_identifies_language_of_held_out_texts(spark, model):
    langs, texts = zip(*make_samples(7, 400))
    predictions = predict_languages(spark, model, texts)
    assert set(model.languages) == set(langs) and model.languages.count("cc") > 1
    assert (
        sum(prediction.lang == lang for prediction, lang in zip(predictions, langs))
        >= 396
    )
    assert not any(prediction.rejected for prediction in predictions)


def test_unknown_script_is_rejected_but_assigned_nearest_language(spark, model):
    (prediction,) = predict_languages(
        spark, model, [random_text(random.Random(8), 80, "αβγδεζηθικλ")]
    )
    assert prediction.rejected and prediction.lang in model.languages


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(9)
    text = (
        random_text(rng, 2000, ALPHABETS[0][1])
        + " "
        + random_text(rng, 200_000, ALPHABETS[1][1]).upper()
    )
    assert predict_languages(spark, model, [text])[0].lang == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, prediction in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        assert 0 <= prediction.score <= 1
        assert (prediction == ("und", 0, True)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_model_fit_on_empty_table_rejects_only_texts_without_letters(spark):
    predictions = predict_languages(
        spark, fit_languages(table(spark, [])), ["word", None]
    )
    assert predictions == [("und", 0, False), ("und", 0, True)]
