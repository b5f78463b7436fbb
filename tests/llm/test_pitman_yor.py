"""Check the Gibbs step against enumerated seating arrangements, and the fitted model's counts and normalisation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lotline.llm import seating
from lotline.llm.arrays import hash_rows
from lotline.llm.pitman_yor import SamplerConfig, fit_pitman_yor
from lotline.llm.seating import RestaurantParams
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    with_clashing_columns,
    words_of,
)

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=2)


def tokens_of(text):
    return [*words_of(lower_ascii(text)), ""]


def make_markov_text(rng, n_words):
    """Generate text in which most words depend on the previous word."""
    word_id, words = 0, []
    for _ in range(n_words):
        word_id = (
            (7 * word_id + rng.randrange(2)) % 60
            if rng.random() < 0.7
            else int(rng.paretovariate(0.8))
        )
        words.append(f"w{word_id}")
    return " ".join(words)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *EDGE_CASE_TEXTS[:-2],
        EDGE_CASE_TEXTS[-1],
        *(make_markov_text(rng, rng.randint(0, 80)) for _ in range(200)),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    """Fit with low broadcast limits so that most words and bigrams use the non-broadcast path meant for rare ones."""
    docs = with_clashing_columns(documents(spark, training), "word", "tables")
    return fit_pitman_yor(docs, FAST_SAMPLER, broadcast_words=20, broadcast_pairs=20)


def draw_table_counts(params, customers, other_tables, parent_prob, n_samples=20_000):
    inputs = (
        np.full(n_samples, value) for value in (customers, other_tables, parent_prob)
    )
    return params.draw_tables(*inputs, hash_rows(np.arange(n_samples)))


def test_table_counts_match_chinese_restaurant_process():
    params = RestaurantParams(0.6, 2.0)
    other_tables = 5
    parent_prob = 0.3
    seatings = Counter({(): 1.0})
    for _ in range(7):
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[(*tables, 1)] += (
                weight * (2.0 + 0.6 * (other_tables + len(tables))) * parent_prob
            )
            for i, size in enumerate(tables):
                next_seatings[(*tables[:i], size + 1, *tables[i + 1 :])] += weight * (
                    size - 0.6
                )
        seatings = next_seatings
    expected = (
        np.bincount([len(tables) for tables in seatings], list(seatings.values()))
        / seatings.total()
    )
    assert np.bincount(
        draw_table_counts(params, 7, other_tables, parent_prob)
    ) / 20_000 == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize(
    ("other_tables", "parent"),
    [(0, 1e-6), (50, 0.02), (2000, 0.02), (10**5, 0.01), (10**8, 0.1)],
)
def test_approximate_sampling_is_close_to_exact_for_large_counts(
    monkeypatch, other_tables, parent
):
    exact = draw_table_counts(
        RestaurantParams(0.8, 1.0), 256, other_tables, parent, 3000
    )
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 255)
    approximate = draw_table_counts(
        RestaurantParams(0.8, 1.0), 256, other_tables, parent, 3000
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.04)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15, abs=0.05)
    assert 1 <= approximate.min() and approximate.max() <= 256


def test_counts_and_baseline_are_exact_and_model_beats_baseline_on_held_out_texts(
    spark, model, training
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(make_markov_text(rng, 80) for _ in range(30))]
    counts = Counter(token for text in training for token in tokens_of(text))
    scored = collect_by_doc_id(model.score(documents(spark, texts)))
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    for n, tokens in enumerate(map(tokens_of, texts)):
        baseline = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert scored[n][1:3] == (len(tokens), sum(token in counts for token in tokens))
        assert scored[n].base_score == pytest.approx(baseline, rel=1e-12)
        assert scored[n].perplexity == pytest.approx(
            10 ** (-scored[n].score / len(tokens))
        )
        assert n < len(EDGE_CASE_TEXTS) or scored[n].score > 0.9 * baseline


def test_probabilities_of_all_possible_texts_sum_to_one(spark, model, training):
    """Appending a word scales a text's probability by a factor set by the last bigram, so the sum is geometric."""
    words = sorted({word for text in training for word in tokens_of(text)} - {""}) + [
        "unknown"
    ]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    probs = (
        10
        ** np.array(values(model.score(documents(spark, texts)), "doc_id", "score"))[
            :, 1
        ]
    )
    p_empty, p_one_word, p_two_words = np.split(probs, [1, 1 + len(words)])
    factors = p_two_words.reshape(len(words), -1) / p_one_word[:, None]
    assert p_empty + p_one_word @ np.linalg.solve(
        np.eye(len(words)) - factors, np.ones(len(words))
    ) == pytest.approx(1, 1e-4)


def test_model_is_independent_of_broadcast_limits_and_partitioning(
    spark, model, training
):
    docs = documents(spark, training)
    other_model = fit_pitman_yor(docs.repartition(5), FAST_SAMPLER)
    expected = [
        (n, pytest.approx(score))
        for n, score in values(model.score(docs), "doc_id", "score")
    ]
    assert values(other_model.score(docs), "doc_id", "score") == expected


def test_scores_are_summed_per_doc_id_and_empty_input_returns_no_rows(spark, model):
    docs = literal_rows(
        spark,
        [(1, "w1 w7"), (2, "w1 w7"), (2, "w1 w7"), (None, "W1 W7")],
        "doc_id int, text string",
    )
    scored = collect_by_doc_id(
        model.score(with_clashing_columns(docs, "n_tokens", "n_keys"))
    )
    assert [scored[n].score for n in (None, 2)] == pytest.approx(
        [scored[1].score, 2 * scored[1].score]
    )
    assert values(model.score(docs.limit(0))) == []


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_pitman_yor(documents(spark, []), SamplerConfig(burn_in=0, samples=1))
    assert values(model.score(documents(spark, ["a b"]))) == [(0, 3, 0, 0, 1, 0)]
