"""Allow and block URLs by host and path rules, using a sort-merge range join built only from DataFrame operations.

With domain labels reversed, a host and all its subdomains share a key prefix, and keys that share a prefix form one
interval in sort order. These intervals nest but never partially overlap, so a sweep over the sorted keys can track
the active rules on a stack. The first sweep finds the rule hosts that cover each URL. The second, keyed on rule host
and path, finds the matching rules. There is no limit on the number of rules or URLs.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    ifnull,
    isnotnull,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from lotline.operators.joins import lookup
from lotline.operators.ordered import fill_forward, running_sum
from lotline.sources.scratch import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, ``host``, ``path``, best matching ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the ``url`` path. The longest rule takes precedence, with ties going to the longer host and then to
    "block". If no rule matches, ``rule`` is null and the verdict is ``default``. Host matching ignores ASCII case.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages each get a row, and other columns
    are ignored. A null rule path matches every path; rules with a null host or an unknown verdict are ignored.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    host, path = (
        coalesce(regexp_extract("url", _HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        id_column, _lower_ascii(host).alias("host"), path.alias("path")
    )
    keyed_rules = stage(_index_rules(rules))

    distinct_urls = (
        parsed_pages.select("host", "path")
        .distinct()
        .withColumn("key", _host_key(col("host")))
    )
    rule_hosts = keyed_rules.selectExpr(
        "host_key AS key", "host_key AS entry"
    ).distinct()
    host_matches = match_prefixes(distinct_urls, rule_hosts).select(
        "host", "path", explode("stack").alias("host_key")
    )

    path_key = concat("host_key", lit("/"), "path").alias("key")
    rule_matches = match_prefixes(
        host_matches.select("host", "path", path_key),
        keyed_rules.select(path_key, "entry"),
    )
    best_matches = rule_matches.groupBy("host", "path").agg(
        F.max(try_element_at("stack", lit(-1))).alias("winner")
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return lookup(parsed_pages, best_matches, ["host", "path"], "left").select(
        id_column, "host", "path", "winner.rule", verdict
    )


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with ``stack``: the ``entry`` of every matching prefix, shortest first.

    ``prefixes`` must have distinct keys. Each is pushed at the start of its interval and popped at the end. The stack
    is stored as a depth plus one column per level, forward-filled over the sorted union of bounds and points. That
    union is partitioned evenly, so a skewed host with a third of all URLs is spread over many tasks.
    """
    # Byte 0xFF never occurs in UTF-8, so appending it gives the upper bound of a prefix's interval.
    bounds_expr = "stack(2, binary(key), 1, entry, concat(binary(key), X'FF'), -1, NULL) AS (position, step, entry)"
    bounds = stage(
        running_sum(prefixes.selectExpr(bounds_expr), [], ["position"], "step", "depth")
    )
    max_depth = bounds.agg(F.max("depth")).first()[0] or 1
    levels = {
        f"level_{depth}": when(col("depth") == depth, col("entry"))
        for depth in range(1, max_depth + 1)
    }

    passthrough_cols = [name for name in points.columns if name != "key"]
    events = bounds.withColumns(levels).select(
        "position", lit(False).alias("is_point"), "depth", *levels
    )
    merged = events.unionByName(
        points.selectExpr(
            "binary(key) AS position", "true AS is_point", *passthrough_cols
        ),
        True,
    )
    filled = fill_forward(
        merged, [], ["position", "is_point", *passthrough_cols], ["depth", *levels]
    )
    stack = F.slice(array(*levels), 1, zeroifnull("depth").cast("int"))
    return filled.filter("is_point").select(*passthrough_cols, stack.alias("stack"))


def _index_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule host and path, with an ``entry`` struct that sorts by precedence."""
    valid_rules = rules.filter(isnotnull("host") & col("verdict").isin(*VERDICTS))
    grouped = valid_rules.groupBy(
        _lower_ascii(col("host")).alias("host"), ifnull("path", lit("")).alias("path")
    )
    rule = concat("host", "path")
    entry = struct(
        length(rule).alias("size"),
        length("host").alias("host_size"),
        rule.alias("rule"),
        "verdict",
    )
    strictest_rules = grouped.agg(F.max("verdict").alias("verdict"))
    return strictest_rules.select(
        _host_key(col("host")).alias("host_key"), "path", entry.alias("entry")
    )


def _host_key(host: Column) -> Column:
    """Reverse the domain labels, so ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot limits matches to whole labels: ``example.org`` does not match ``myexample.org`` or ``examples.org``.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
