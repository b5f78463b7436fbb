"""Tests for source mixing: per-source targets, sampled word counts and schedule uniformity."""

import random
from collections import Counter

import pytest

from lotline.llm.mixing import mix_sources, assign_cyclic_weights
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_text,
    with_clashing_columns,
    words_of,
)

DOCUMENTS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big"] * 200 + ["Z"] * 40 + ["a"] * 3 + ["é"] * 60 + [None] * 30
    return [
        (n, source, random_text(rng, rng.randint(0, 90)))
        for n, source in enumerate(sources)
    ]


def expected_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        over_cap = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def test_weights_cycle_over_sources_in_code_point_order(spark, rows):
    weights = assign_cyclic_weights(literal_rows(spark, rows, DOCUMENTS), (5, 2, 1))
    assert dict(weights.collect()) == {"Z": 5, "a": 2, "big": 1, "é": 5, None: 2}


def test_sources_meet_targets_without_exceeding_max_epochs(
    spark, rows, as_on_large_data
):
    docs = literal_rows(spark, rows, DOCUMENTS)
    weights = {"Z": 5, "a": 2, "big": 1, "é": 1, None: 2}
    mix = mix_sources(
        docs, literal_rows(spark, weights.items(), WEIGHTS), 1.1, 2, block_words=16
    )
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes, weights, 1.1, 2)
    for row in mix.taken().collect():
        assert (row.size, row.source_size) == (
            len(words_of(rows[row.doc_id][2])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: pytest.approx(target, abs=0.5) for source, target in targets.items()
    }


def test_schedule_matches_weights_in_every_window_and_is_deterministic(spark, rows):
    docs = literal_rows(spark, rows, DOCUMENTS)
    weights = literal_rows(spark, [("big", 5), ("é", 2), ("Z", 1)], WEIGHTS)
    pieces = mix_sources(docs, weights, 0.8, block_words=16).pieces.drop("row")
    slots = values(pieces.groupBy("slot", "source").sum("n_words"))
    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert sum(n_words != 16 for _, _, n_words in slots) <= 3
    for start in range(0, len(slots) - 64, 7):
        slot_counts = Counter(source for _, source, _ in slots[start : start + 64])
        assert slot_counts == {
            source: pytest.approx(n, abs=3)
            for source, n in (("big", 40), ("é", 16), ("Z", 8))
        }
    assert values(
        mix_sources(docs.repartition(5), weights, 0.8, block_words=16).pieces.drop(
            "row"
        )
    ) == values(pieces)


def test_handles_edge_case_texts_duplicate_rows_and_clashing_columns(
    spark, at_either_size
):
    edge_rows = [
        *((n, "s", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (3, "s", "One"),
        (None, "s", "a b"),
        (99, "t", ""),
    ]
    docs = with_clashing_columns(
        literal_rows(spark, edge_rows, DOCUMENTS), "target", "taken"
    )
    result = (
        mix_sources(docs, assign_cyclic_weights(docs, [1]), budget=3).taken().collect()
    )
    assert sorted(row.size for row in result) == sorted(
        len(words_of(text)) for _, _, text in edge_rows
    )
    assert all(
        row.taken == 2 * row.size and row.target == 2 * row.source_size
        for row in result
    )


def test_no_documents(spark):
    docs = literal_rows(spark, [], DOCUMENTS)
    assert values(mix_sources(docs, assign_cyclic_weights(docs, [1])).taken()) == []
