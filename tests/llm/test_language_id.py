"""Test language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.language_id import fit_language_model, identify_languages
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)

TRAINING_SCHEMA = "doc_id long, lang string, text string"
# The languages share half of their syllables, so single words are often ambiguous.
SYLLABLES = {
    "north": ("ka", "lo", "mi", "sk", "ør", "tj"),
    "south": ("ka", "lo", "mi", "ña", "que", "os"),
    "west": ("ka", "lo", "mi", "th", "wh", "ing"),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["north"] * 200 + ["south"] * 30 + ["west"] * 30
    rows = [
        (n, lang, random_text(rng, 60, SYLLABLES[lang]))
        for n, lang in enumerate(languages)
    ]
    edge_cases = [
        (900, None, "no language"),
        (901, "digits", "123"),
        (902, "west", None),
        (None, "lost", "no id"),
        rows[0],
    ]
    return fit_language_model(
        with_clashing_columns(literal_rows(spark, rows + edge_cases, TRAINING_SCHEMA)),
        steps=400,
    )


def make_held_out_texts(n_words, n_texts):
    rng = random.Random(n_words)
    labels = rng.choices(list(SYLLABLES), k=n_texts)
    return pa.array(
        [random_text(rng, n_words, SYLLABLES[lang]) for lang in labels]
    ), np.array(labels)


def test_held_out_texts_are_classified_correctly_and_accepted(model):
    texts, labels = make_held_out_texts(20, 300)
    predicted, _, accepted = model.predict(texts)
    assert model.languages == list(SYLLABLES)
    assert predicted.to_pylist() == labels.tolist() and accepted.all()


def test_scores_are_calibrated_and_rejection_improves_precision(model):
    texts, labels = make_held_out_texts(1, 3000)
    predicted, scores, accepted = model.predict(texts)
    is_correct = np.array(predicted.to_pylist()) == labels
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct.mean() < 0.9 < is_correct[accepted].mean()


def test_prediction_uses_full_text_not_just_prefix(model):
    rng = random.Random(2)
    text = f"{random_text(rng, 2_000, SYLLABLES['north'])} {random_text(rng, 50_000, SYLLABLES['south']).upper()}"
    assert model.predict(pa.array([text]))[0].to_pylist() == ["south"]


def test_texts_without_letters_are_undetermined_and_unseen_script_is_rejected(
    spark, model
):
    texts = ["12 + 3 … 🙂", "это совсем другое письмо", *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(
        documents(spark, texts), "language", "lang_pred", "accepted"
    )
    predictions = collect_by_doc_id(identify_languages(docs_df, model))
    assert [
        n for n in sorted(predictions) if predictions[n][1:] == ("und", 0, False)
    ] == [0, 2, 3, 4]
    assert predictions[1].lang_pred in SYLLABLES and not predictions[1].accepted
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert identify_languages(docs_df.union(docs_df), model).count() == 2 * len(texts)
    assert values(identify_languages(docs_df.limit(0), model)) == []


def test_identifies_languages_written_without_whitespace(spark):
    rng = random.Random(3)
    scripts = {"east": "山川田木水火", "far east": "あいうえお木"}
    rows = [
        (n, lang, "".join(rng.choices(scripts[lang], k=100_000)))
        for n, lang in enumerate(scripts)
    ]
    model = fit_language_model(literal_rows(spark, rows, TRAINING_SCHEMA), steps=100)
    predicted, _, accepted = model.predict(
        pa.array(["火山水田", "あおい木", "neither of the two languages"])
    )
    assert predicted.to_pylist()[:2] == list(scripts) and accepted.tolist() == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0, False)), ([(1, "only", "a")], ("only", 1, True))],
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_model(literal_rows(spark, rows, TRAINING_SCHEMA), steps=5)
    assert values(identify_languages(documents(spark, ["some text"]), model)) == [
        (0, *expected)
    ]
