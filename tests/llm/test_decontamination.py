"""Test benchmark contamination detection against a brute-force comparison of every window and passage."""

import math
import random
import re

import pytest

from lotline.llm.decontamination import find_contamination
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    lower_ascii,
    random_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def matches_passage(window, passage, min_containment):
    offsets = range(max(len(window) - 2, 1))
    n_matches = sum(window[i : i + 3] == passage[i : i + 3] for i in offsets)
    return len(passage) == len(window) and n_matches >= math.ceil(
        min_containment * len(offsets)
    )


def expected_hits(text, items, width, min_containment):
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text)) for item_id, item_text in items
    ):
        for window in (
            item_words[i : i + width]
            for i in range(max(len(item_words) - width + 1, bool(item_words)))
        ):
            for start in range(len(words)) if set(window) & set(words) else ():
                if matches_passage(
                    window, words[start : start + len(window)], min_containment
                ):
                    hit_positions |= set(range(start, start + len(window)))
                    item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    ("width", "min_containment", "block_bytes"),
    [(10, 1.0, 10**6), (10, 1.0, 600), (10, 0.5, 10**6), (2, 1.0, 10**6)],
)
def test_hits_match_brute_force_search(spark, width, min_containment, block_bytes):
    rng = random.Random(1)
    texts = [random_text(rng, n_words) for n_words in (2, 3, 4, 9, 10, 11, 25, 30, 30)]
    items = [
        *enumerate(texts, 5),
        (100, texts[-1]),
        (5, "Lone!"),
        (None, "no id here"),
        (7, None),
        (8, "?!"),
    ]
    items.append((9, "again " * 12))
    docs = [*EDGE_CASE_TEXTS, "LONE", "no, id; here", texts[6][:40], texts[6][40:]]
    for _ in range(60):
        passage = make_near_duplicate(
            rng, rng.choice(texts), rng.randint(0, 2)
        ).replace(" ", rng.choice([" ", ",\n"]))
        docs.append(
            " ".join(
                [
                    random_text(rng, rng.randint(0, 9)),
                    passage.title(),
                    rng.choice(["", *texts]),
                ]
            )
        )
    benchmark_df = literal_rows(spark, items, ITEMS_SCHEMA)
    result_df = find_contamination(
        documents(spark, docs), benchmark_df, width, min_containment, block_bytes
    )
    expected = [
        (n, *expected_hits(text, items, width, min_containment))
        for n, text in enumerate(docs)
    ]
    assert (
        values(result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_spans_are_merged_within_document_boundaries(spark):
    docs_df = (
        documents(spark, ["x a b c y c d", "a b", "x a", "b x"])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    items_df = literal_rows(spark, [(1, "a b"), (2, "b c"), (3, "c d")], ITEMS_SCHEMA)
    spans = values(
        find_contamination(docs_df, items_df, block_bytes=3), "doc_id", "spans"
    )
    assert spans == [(0, [(1, 4), (5, 7)]), (1, [(0, 2)]), (2, []), (3, [])]


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    input_df = literal_rows(
        spark, [(1, "a b c"), (1, "a b c"), (None, "b c")], "doc_id long, text string"
    )
    docs_df = with_clashing_columns(input_df, "spans", "n_words", "item_id", "hits")
    items_df = with_clashing_columns(
        literal_rows(spark, [(4, "b c"), (4, "b c")], ITEMS_SCHEMA), "doc_id"
    )
    assert values(
        find_contamination(docs_df, items_df), "doc_id", "n_hit", "item_ids"
    ) == [(None, 2, ["4"]), (1, 2, ["4"])]
    assert values(
        find_contamination(docs_df, items_df.limit(0)), "n_words", "contaminated"
    ) == [(2, False), (3, False)]
    assert values(find_contamination(docs_df.limit(0), items_df)) == []
