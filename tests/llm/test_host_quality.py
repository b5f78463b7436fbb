"""Tests for text quality signals and shrinkage estimates of host failure rates."""

import random
import re
from collections import Counter

import pytest

from lotline.llm.host_quality import (
    evaluate_quality_by_host,
    estimate_host_failure_rates,
    text_signals,
)
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, site string, text string"


def expected_signals(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a ", "A ", "b ", "é# ", "\n", "\n", " \n", "\r\n", "<>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)),
    ]
    signals_df = (
        documents(spark, texts)
        .select("doc_id", text_signals().alias("s"))
        .select("doc_id", "s.*")
    )
    assert values(signals_df) == [
        (n, *expected_signals(text)) for n, text in enumerate(texts)
    ]


def test_drops_good_pages_only_from_large_low_quality_hosts(spark, at_either_size):
    rng = random.Random(2)
    page_counts = {
        **{f"usual{n}": (45, 3 + n % 5) for n in range(30)},
        "spam": (30, 170),
        "small": (1, 2),
        None: (5, 0),
    }
    pages = [
        (site, n < n_good)
        for site, (n_good, n_bad) in page_counts.items()
        for n in range(n_good + n_bad)
    ]
    rows = [
        (n, site, random_text(rng, 60) if is_good else "too short")
        for n, (site, is_good) in enumerate(pages)
    ]
    result_df = evaluate_quality_by_host(
        literal_rows(spark, rows, DOCUMENTS_SCHEMA), "site"
    )
    kept_counts = dict(result_df.filter("kept").groupBy("host").count().collect())
    assert kept_counts == {
        site: n_good for site, (n_good, _) in page_counts.items() if site != "spam"
    }


def test_hosts_are_not_penalised_for_high_global_failure_rate(spark):
    rng = random.Random(4)
    rows = [
        (n, f"site{n % 3}", random_text(rng, 60 if n % 5 == 0 else 9))
        for n in range(300)
    ]
    assert (
        evaluate_quality_by_host(literal_rows(spark, rows, DOCUMENTS_SCHEMA), "site")
        .filter("kept")
        .count()
        == 60
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(3)
    true_rates = [rng.betavariate(2, 8) for _ in range(400)]
    rows = [
        (host, rng.random() < rate)
        for host, rate in enumerate(true_rates)
        for _ in range(rng.randint(1, 20))
    ]
    host_stats = estimate_host_failure_rates(
        literal_rows(spark, rows, "host int, any_failed boolean")
    ).collect()
    errors = [
        sum((estimator(row) - true_rates[row.host]) ** 2 for row in host_stats)
        for estimator in (
            lambda r: r.host_rate,
            lambda r: (r.n_failed + 2) / (r.n_docs + 10),
            lambda r: r[2] / r[1],
        )
    ]
    assert errors[0] == pytest.approx(errors[1], rel=0.15)
    assert errors[0] < errors[2] / 2


def test_handles_threshold_boundaries_nulls_duplicates_and_column_collisions(spark):
    unique_words = [f"w{n}" for n in range(50)]
    half_repeated = " ".join(unique_words[:26] + ["x"] * 26)
    texts = [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        half_repeated,
        half_repeated + " x",
        None,
    ]
    rows = [
        *((n, f"s{n}", text) for n, text in enumerate(texts)),
        *[(None, None, texts[0])] * 6,
    ]
    docs_df = with_clashing_columns(
        literal_rows(spark, rows, DOCUMENTS_SCHEMA), "host", "kept", "n_words"
    )
    expected = [
        *[(None, False, True)] * 6,
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
    ]
    assert values(
        evaluate_quality_by_host(docs_df, "site"), "doc_id", "base_failed", "kept"
    ) == [*expected, (4, True, False)]
    assert values(evaluate_quality_by_host(docs_df.limit(0), "site")) == []
