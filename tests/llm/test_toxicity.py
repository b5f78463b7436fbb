"""Check the per-class Kneser-Ney models against the textbook formula, and toxicity scores on held-out texts."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.toxicity import (
    ClassModels,
    SmoothingConfig,
    fit_toxicity_model,
    score_toxicity,
    tokenize_with_stems,
)
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made up for the test. The last is toxic only as a bigram, since both of its words are common.
INSULTS = ("blorg", "snarf", "grubnik", "wet sock")


def text_of(rng, toxic, n_words=80):
    words = [*random_text(rng, n_words).split(), "wet ka", "lo sock"]
    words += rng.choices(INSULTS, k=3) if toxic else []
    rng.shuffle(words)
    return " ".join(words)


def fit_class_models(texts, toxic):
    tokens, offsets = tokenize_with_stems(pa.array(texts))
    return ClassModels.fit(
        tokens, np.repeat(toxic, np.diff(offsets)), SmoothingConfig()
    )


def kneser_ney(train_texts, text, discount=0.75):
    """Return the per-token log-likelihood of ``text`` under an interpolated Kneser-Ney bigram model."""
    bigrams = Counter(
        bigram for doc in train_texts for bigram in pairwise(["", *doc.split(), ""])
    )
    continuations = Counter(word for _, word in bigrams)
    log_likelihood = 0
    for context, word in pairwise(["", *text.split(), ""]):
        backoff_prob = (
            max(continuations[word] - discount, 0)
            + discount * len(continuations) / (len(continuations) + 1)
        ) / len(bigrams)
        successor_counts = [
            count for (first, _), count in bigrams.items() if first == context
        ]
        smoothed_count = (
            max(bigrams[context, word] - discount, 0)
            + discount * len(successor_counts) * backoff_prob
        )
        log_likelihood += math.log(
            smoothed_count / sum(successor_counts) if successor_counts else backoff_prob
        )
    return log_likelihood / (len(text.split()) + 1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = documents(spark, [*(text_of(rng, n % 6 == 0) for n in range(900)), None])
    labels = [
        *((n, int(n % 6 == 0)) for n in range(901)),
        (6, 1),
        (7, None),
        (None, 1),
        (8, 5),
        (5000, 1),
    ]
    return fit_toxicity_model(
        with_clashing_columns(docs, "toxic"), literal_rows(spark, labels, LABELS_SCHEMA)
    )


def test_identical_classes_match_pooled_kneser_ney_model():
    rng = random.Random(2)
    texts = [random_text(rng, 30) for _ in range(20)]
    models = fit_class_models(texts * 2, [False] * 20 + [True] * 20)
    for text in (texts[0], random_text(rng, 30), "never seen", ""):
        log_likelihoods = models.log_likelihoods(*tokenize_with_stems(pa.array([text])))
        assert log_likelihoods.ravel() == pytest.approx(
            [kneser_ney(texts * 2, text)] * 2, rel=1e-6
        )


def test_both_class_models_are_normalised_for_every_context():
    rng = random.Random(3)
    toxic = [n % 3 == 0 for n in range(150)]
    texts = [text_of(rng, is_toxic, 10) for is_toxic in toxic]
    models = fit_class_models(texts, toxic)
    outcomes = np.append(models.words, np.uint64(12345))
    for context in tokenize_with_stems(pa.array(["ka blorg wet unknown"]))[0]:
        tokens = np.array(
            [row for outcome in outcomes for row in (context, (outcome, outcome))]
        )
        log_probs = models.log_likelihoods(tokens, np.arange(len(tokens) + 1))[:, 1::2]
        assert np.exp(log_probs).sum(axis=1) == pytest.approx([1, 1], rel=1e-5)


def test_classifies_held_out_texts_accurately(model):
    rng = random.Random(4)
    toxic = np.arange(400) % 4 == 0
    scores, _, _ = model.predict(
        pa.array([text_of(rng, is_toxic) for is_toxic in toxic])
    )
    assert ((scores >= 0.3) == toxic).mean() >= 0.98


def test_detects_toxic_bigrams_and_unseen_inflections_regardless_of_length(model):
    harmless = "wet ka lo sock mi nu pe ra " * 2
    texts = [
        harmless,
        harmless * 2000,
        harmless + "WET sock!",
        harmless + "grubniks",
        (harmless + "ka snarf ") * 900,
    ]
    assert (model.predict(pa.array(texts))[0] >= 0.3).tolist() == [
        False,
        False,
        True,
        True,
        True,
    ]


def test_handles_edge_case_texts_duplicate_rows_and_empty_input(spark, model):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS), "toxicity")
    scored = collect_by_doc_id(score_toxicity(docs, model))
    assert [scored[n].score for n in range(3)] == [0, 0, 0]
    assert all(0 <= row.score < 0.3 for row in scored.values())
    assert score_toxicity(docs.union(docs), model).count() == 2 * len(EDGE_CASE_TEXTS)
    assert values(score_toxicity(docs.limit(0), model)) == []


@pytest.mark.parametrize(
    ("labels", "flagged"), [([], False), ([(0, 0)], False), ([(0, 1), (1, 1)], True)]
)
def test_fits_with_no_labels_or_single_class(spark, labels, flagged):
    docs = documents(spark, ["a b", "b c"])
    model = fit_toxicity_model(docs, literal_rows(spark, labels, LABELS_SCHEMA))
    assert [score >= 0.3 for score in values(score_toxicity(docs, model), "score")] == [
        flagged
    ] * 2
