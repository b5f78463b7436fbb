"""Test the Jaccard join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lotline.llm import verification
from lotline.llm.jaccard_join import jaccard_join
from lotline.llm.shingles import PartitionScheme
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    lower_ascii,
    random_text,
    with_clashing_columns,
    words_of,
)


def shingles_of(text, width):
    words = words_of(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_join(texts, width, threshold):
    """Return the expected ``components`` rows and links, representing each shingle set by its first document."""
    sets, threshold = [shingles_of(text, width) for text in texts], Fraction(
        str(threshold)
    )
    first_doc_ids = {
        shingles: n for n, shingles in reversed(list(enumerate(sets))) if shingles
    }
    pairs = combinations(sorted(first_doc_ids.values()), 2)
    links = sorted(
        (b, a)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    )
    component_ids = [first_doc_ids.get(shingles, n) for n, shingles in enumerate(sets)]
    for a, b in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [low if label == high else label for label in component_ids]
    return [(n, len(sets[n]), component_ids[n]) for n in range(len(texts))], links


def make_varied_corpus(seed):
    """Generate near-duplicates of varying similarity, a chain of overlapping texts, nested texts and boilerplate."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (2, 5, 9, 14, 20, 33, 50, 80, 130, 400, 1500):
        original = random_text(rng, n_words)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 1 + n_words // 15))
            for _ in range(12)
        ]
    chain_words = random_text(rng, 260).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 6)]
    texts += [" ".join(chain_words[-length:]) for length in range(1, 60)]
    footer = random_text(rng, 25)
    texts += [f"{random_text(rng, rng.randint(0, 8))} {footer}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_finds_all_links_and_components(spark, width, threshold):
    texts = make_varied_corpus(width)
    expected_components, expected_links = brute_force_join(texts, width, threshold)
    result = jaccard_join(documents(spark, texts), width, threshold, every_link=True)
    assert values(result.links) == expected_links
    assert values(result.components()) == expected_components


@pytest.mark.parametrize("every_link", [False, True])
def test_handles_near_duplicate_cluster_spanning_many_blocks(
    spark, monkeypatch, as_on_large_data, every_link
):
    monkeypatch.setattr(verification, "BLOCK_TOKENS", 5000)
    rng = random.Random(5)
    original = random_text(rng, 90)
    texts = [
        make_near_duplicate(rng, original, rng.randint(1, 4)) for _ in range(300)
    ] + make_varied_corpus(6)[:100]
    expected_components, expected_links = brute_force_join(texts, 4, 0.85)
    result = jaccard_join(documents(spark, texts), 4, 0.85, every_link)
    assert values(result.components()) == expected_components
    if every_link:
        assert values(result.links) == expected_links


def test_similarity_threshold_is_inclusive(spark, at_either_size):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    assert values(jaccard_join(documents(spark, texts), 1, 0.85).components()) == [
        (0, 20, 0),
        (1, 17, 0),
        (2, 16, 2),
    ]


def test_similar_set_sizes_share_a_band_with_enough_segments():
    for threshold in (Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)):
        scheme = PartitionScheme(threshold)
        larger, smaller = np.array(
            [
                (a, b)
                for a in range(1, 400)
                for b in range(1, a + 1)
                if b >= threshold * a
            ]
        ).T
        same_band = scheme._band(smaller, False) == scheme._band(larger, False)
        cross_band = scheme.is_guest(smaller) & (
            scheme._band(smaller, True) == scheme._band(larger, False)
        )
        distance = scheme.max_distance(larger, smaller)
        assert (same_band | cross_band).all()
        assert (scheme.n_segments(larger, False) > distance).all()
        assert (
            np.where(
                same_band, scheme.reach(smaller, False), scheme.reach(smaller, True)
            )
            >= distance
        ).all()


def test_handles_duplicate_ids_null_ids_and_column_collisions(spark):
    text = random_text(random.Random(7), 60)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (-3, text + " more"),
        (9, "short"),
        (9, text.upper()),
    ]
    docs_df = with_clashing_columns(
        literal_rows(spark, rows, "doc_id int, text string"),
        "n_shingles",
        "component_id",
    )
    assert values(jaccard_join(docs_df).components()) == [
        (None, 56, None),
        (-3, 57, -3),
        (5, 56, -3),
        (9, 56, -3),
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert values(jaccard_join(documents(spark, [])).components()) == []
    with pytest.raises(ValueError):
        jaccard_join(documents(spark, []), threshold=0)
