"""Test licence matching against dense TF-IDF cosine similarity, and inheritance in a synthetic directory tree."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from lotline.llm.license_templates import TEMPLATES
from lotline.llm.licenses import scan_licenses
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_near_duplicate,
    random_text,
    with_clashing_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
STANDARD_TEXT = dict(reversed(TEMPLATES))


def extract_terms(text):
    return re.findall(r"[^\W_]+", text.lower())


def as_comment(text):
    return textwrap.fill(text, 60, initial_indent="# ", subsequent_indent="# ")


def test_closest_template_matches_dense_tfidf_reference(spark):
    rng = random.Random(1)
    # Deliberately corrupt the notices so that cosine similarities fall on both sides of the threshold.
    texts = [
        make_near_duplicate(rng, rng.choice(TEMPLATES)[1], rng.randint(0, 6))
        for _ in range(150)
    ]
    doc_freq = Counter(term for text in texts for term in set(extract_terms(text)))

    def to_unit_vector(text):
        counts = Counter(extract_terms(text)).items()
        weights = {
            t: (1 + math.log(n)) * (1 + math.log((1 + len(texts)) / (1 + doc_freq[t])))
            for t, n in counts
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vectors = [(name, to_unit_vector(text)) for name, text in TEMPLATES]
    results = collect_by_doc_id(
        scan_licenses(
            literal_rows(
                spark,
                [(n, f"{n}.txt", text) for n, text in enumerate(texts)],
                FILES_SCHEMA,
            )
        )
    )
    for n, vector in enumerate(map(to_unit_vector, texts)):
        similarity, name = max(
            (
                round(
                    sum(
                        weight * template.get(term, 0)
                        for term, weight in vector.items()
                    ),
                    9,
                ),
                name,
            )
            for name, template in template_vectors
        )
        expected = (
            (name, pytest.approx(similarity)) if similarity >= 0.8 else (None, None)
        )
        assert (results[n].own_license, results[n].similarity) == expected
    assert 10 < sum(row.own_license is None for row in results.values()) < 100


def test_files_inherit_license_from_nearest_ancestor_directory(spark, at_either_size):
    rng = random.Random(2)
    long_text = "\n".join(random_text(rng, 12) for _ in range(3000))
    header = f"# Copyright 2020 Nobody\n# All rights reserved.\n#\n{as_comment(STANDARD_TEXT['BSD-3-Clause'])}"
    tree = {
        "LICENSE": (f"{STANDARD_TEXT['MIT']}\n\n{random_text(rng, 40)}", "MIT", None),
        "top.py": ("code", "MIT", "LICENSE"),
        "lib/COPYING.txt": (
            STANDARD_TEXT["GPL-3.0"].replace("\n", "\n\n"),
            "GPL-3.0",
            None,
        ),
        "lib/deep/er/a.py": ("code", "GPL-3.0", "lib/COPYING.txt"),
        "lib/own.py": (f"{header}\n\ncode", "BSD-3-Clause", None),
        "lib/late.txt": (
            f"{long_text}\nSPDX-License-Identifier: Apache-2.0\nend",
            "Apache-2.0",
            None,
        ),
        "library/b.py": ("The license of the public house", "MIT", "LICENSE"),
        "library/license.py": ("code", "MIT", "LICENSE"),
        "vendor/licence.md": ("Terms of our own.", None, None),
        "vendor/c.py": (None, None, None),
    }
    files_df = literal_rows(
        spark,
        [(n, path, text) for n, (path, (text, _, _)) in enumerate(tree.items())],
        FILES_SCHEMA,
    )
    actual = values(scan_licenses(files_df), "path", "license", "inherited_from")
    assert actual == sorted((path, *expected) for path, (_, *expected) in tree.items())


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(spark):
    notice = "Released under the ISC License."
    rows = [
        *((n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "LICENSE", notice)] * 2,
        (99, "", ""),
    ]
    files_df = with_clashing_columns(
        literal_rows(spark, rows, FILES_SCHEMA), "license", "term", "directory"
    )
    actual = values(scan_licenses(files_df), "license", "doc_id")
    assert actual == [
        *((None, n) for n in range(len(EDGE_CASE_TEXTS))),
        ("ISC", None),
        ("ISC", None),
        ("ISC", 99),
    ]
    assert values(scan_licenses(files_df.limit(0))) == []
