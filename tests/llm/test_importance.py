"""Test importance weights against an unhashed model, and Gumbel top-k sampling against its expected distribution."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from lotline.llm.importance import (
    fit_log_ratios,
    gumbel_top_k,
    compute_importance_weights,
)
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    with_clashing_columns,
    words_of,
)


def features_of(text):
    return [*words_of(text), *pairwise(words_of(text))]


def test_weights_match_bag_of_ngrams_likelihood_ratio(spark):
    texts = ["a b a", "a b c", "c c d", "D", "a b a", None]
    n_buckets = 2**20
    docs_df = documents(spark, texts)
    log_ratios = fit_log_ratios(
        docs_df.filter("doc_id < 2"), docs_df, n_buckets, prior_count=1e-5
    )
    target, raw = (
        Counter(feature for text in corpus for feature in features_of(text))
        for corpus in (texts[:2], texts)
    )

    def log_ratio(feature):
        raw_prob = (raw[feature] + 1) / (raw.total() + n_buckets)
        prior = 1e-5 * n_buckets
        return math.log(
            (target[feature] + prior * raw_prob) / (target.total() + prior) / raw_prob
        )

    weights = collect_by_doc_id(
        compute_importance_weights(docs_df, log_ratios, nominal_features=10)
    )
    for n, features in enumerate(map(features_of, texts[:-1])):
        assert weights[n][1:] == (
            len(features),
            pytest.approx(10 * sum(map(log_ratio, features)) / len(features)),
        )
    assert weights[5][1:] == (0, None)


def test_selects_unlabelled_documents_similar_to_target(spark):
    rng = random.Random(1)
    # Every fourth text is deliberately corrupted.
    texts = [
        random_text(rng, 150).replace(" ", " | " if n % 4 == 0 else " ")
        for n in range(400)
    ]
    docs_df = documents(spark, texts)
    log_ratios = fit_log_ratios(
        docs_df.filter("doc_id < 150 AND doc_id % 4 > 0"), docs_df
    )
    ranked_df = gumbel_top_k(compute_importance_weights(docs_df, log_ratios), 0.75)
    assert values(ranked_df.filter("NOT selected"), "doc_id") == list(range(0, 400, 4))


def test_sampling_is_proportional_to_weights_and_deterministic(spark, as_on_large_data):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sampled_df = gumbel_top_k(weighted_df, 0.02).filter("selected")
    counts = Counter(doc_id % 3 for doc_id in values(sampled_df, "doc_id"))
    assert counts == {
        0: pytest.approx(200, abs=45),
        1: pytest.approx(400, abs=55),
        2: pytest.approx(600, abs=60),
    }
    assert values(sampled_df, "rank") == list(range(1, 1201))
    assert values(
        gumbel_top_k(weighted_df.repartition(5), 0.02).filter("selected")
    ) == values(sampled_df)


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "no id")]
    docs_df = with_clashing_columns(
        literal_rows(spark, rows, "doc_id long, text string"), "log_weight", "sums"
    )
    log_ratios = fit_log_ratios(docs_df.limit(0), docs_df)
    assert log_ratios == pytest.approx(0, abs=1e-12)
    ranked_df = gumbel_top_k(compute_importance_weights(docs_df, log_ratios), 1)
    assert values(ranked_df, "rank") == list(range(1, len(rows) + 1))
    assert values(ranked_df.filter("NOT selected"), "doc_id") == [0, 1, 2]
    empty_df = docs_df.limit(0)
    assert (
        values(
            gumbel_top_k(
                compute_importance_weights(
                    empty_df, fit_log_ratios(empty_df, empty_df)
                ),
                0.5,
            )
        )
        == []
    )
