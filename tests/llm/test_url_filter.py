"""Check URL rule matching against a brute-force search over all rules."""

import random
import re

import pytest

from lotline.llm.url_filter import apply_url_rules, match_prefixes
from lotline.sources.literals import literal_rows
from tests.comparing import values
from tests.llm.texts import lower_ascii, with_clashing_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def expected_verdict(url, rules, default):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_nested_rules_resolve_to_longest_match(spark, as_on_large_data):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "b", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_chars):
        return "".join(["/", *rng.choices("ab/é", k=rng.randint(0, max_chars))])[
            : rng.randint(0, 12)
        ]

    rules = [
        (random_host(3), random_path(3), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{random_host(4)}{random_path(5)}{rng.choice(['', '?q=/a', '#/b'])}"
        for _ in range(600)
    ]
    urls += [urls[0]] * 300
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "HTTP://A.B/A",
        "x://a?://b/a",
        "http://a.b:80/a",
        "http://.a./",
        "http://É/\na",
    ]
    result = apply_url_rules(
        literal_rows(spark, enumerate(urls), PAGES),
        literal_rows(spark, rules, RULES),
        "block",
    )
    assert values(result) == [
        (n, *expected_verdict(url, rules, "block")) for n, url in enumerate(urls)
    ]


def test_matching_prefixes_are_returned_shortest_first(spark, as_on_large_data):
    prefixes = literal_rows(
        spark,
        [(key, key) for key in ("a", "ab", "abc", "ac", "c")],
        "key string, entry string",
    )
    lookups = literal_rows(
        spark,
        [(key, key) for key in ("", "abcd", "abd", "ac", "b")],
        "key string, name string",
    )
    expected = [
        ("", []),
        ("abcd", ["a", "ab", "abc"]),
        ("abd", ["a", "ab"]),
        ("ac", ["a", "ac"]),
        ("b", []),
    ]
    assert values(match_prefixes(lookups, prefixes)) == expected


def test_handles_duplicate_pages_edge_case_rules_and_clashing_columns(spark):
    pages = literal_rows(
        spark, [(1, "http://a.b"), (1, "http://a.b"), (None, "http://c/")], PAGES
    )
    rules = [
        ("B", None, "block"),
        ("b", "", "allow"),
        (None, "/", "block"),
        ("c", "/", "ban"),
        ("c", "/", None),
    ]
    clashing_df = with_clashing_columns(pages, "host", "path", "rule", "verdict")
    result = apply_url_rules(clashing_df, literal_rows(spark, rules, RULES))
    assert values(result) == [
        (None, "c", "/", None, "allow"),
        *[(1, "a.b", "", "b", "block")] * 2,
    ]


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    pages = literal_rows(spark, [(1, "http://a/")], PAGES)
    rules = literal_rows(spark, [("a", "/", "block")], RULES)
    assert values(apply_url_rules(pages.limit(0), rules)) == []
    assert values(apply_url_rules(pages, rules.limit(0))) == [
        (1, "a", "/", None, "allow")
    ]
    with pytest.raises(ValueError):
        apply_url_rules(pages, rules, default="maybe")
