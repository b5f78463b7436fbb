"""Look up keys in a large stored table, using range predicates for data skipping.

Parquet stores min/max statistics for every row group and page. When files are sorted by an ID, filtering on a
few ID ranges skips almost all of them. With sequential IDs, the keys of an incremental load fall into such
ranges regardless of their number. Random IDs see no benefit, but the overhead is small.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from lotline.operators.bloom import BloomFilter
from lotline.operators.joins import fits_broadcast, lookup, lookup_small
from lotline.sources.scratch import Stager, stage, staging

MAX_RANGES = 16

# Approximate cap on the runs of keys with a common prefix that are collected to the driver and merged into ranges.
_MAX_RUNS = 2000
_LONGEST_PREFIX = 32


class KeySet:
    """Distinct values of one string column, materialized as ``rows``. ``stager`` stages a Bloom filter if needed."""

    def __init__(self, rows: DataFrame, stager: Stager = stage):
        self.rows = rows
        (self.column,) = rows.columns
        self._keep = stager

    def __bool__(self) -> bool:
        return bool(self.ranges)

    @cached_property
    def ranges(self) -> list[tuple[str, str]]:
        """Up to ``MAX_RANGES`` inclusive ranges that cover all keys, split at the widest gaps."""
        runs = sorted(self._runs())
        gaps = sorted(
            range(1, len(runs)),
            key=lambda i: _key_ordinal(runs[i - 1][1]) - _key_ordinal(runs[i][0]),
        )
        bounds = [0, *sorted(gaps[: MAX_RANGES - 1]), len(runs)] if runs else []
        return [
            (runs[start][0], runs[stop - 1][1])
            for start, stop in zip(bounds, bounds[1:], strict=False)
        ]

    @cached_property
    def nearby(self) -> Column:
        """A range predicate that covers all keys and that Spark pushes down to the file scan."""
        predicates = [col(self.column).between(low, high) for low, high in self.ranges]
        return reduce(operator.or_, predicates, lit(False))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` by key without a shuffle. A few false positive keys may pass, the same in every table."""
        if fits_broadcast(self.rows):
            return lookup_small(
                rows.filter(self.nearby), self.rows, self.column, "left_semi"
            )
        return self._filter.candidates(rows.filter(self.nearby))

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set."""
        candidates = self.candidates(rows)
        return (
            candidates
            if fits_broadcast(self.rows)
            else lookup(candidates, self.rows, self.column, "left_semi")
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.rows, [self.column], self._keep)

    def _runs(self) -> list[tuple[str, str]]:
        first_keys = self.rows.coalesce(1).limit(_MAX_RUNS + 1).collect()
        if len(first_keys) <= _MAX_RUNS:
            return [(key, key) for (key,) in first_keys]
        prefixes = self.rows.selectExpr(
            self.column, f"explode(sequence(0, {_LONGEST_PREFIX})) AS length"
        )
        counts = prefixes.groupBy("length").agg(
            expr(f"approx_count_distinct(left({self.column}, length))")
        )
        prefix_len = max(
            length for length, n_prefixes in counts.collect() if n_prefixes <= _MAX_RUNS
        )
        runs = self.rows.groupBy(substring(self.column, 1, prefix_len)).agg(
            F.min(self.column), F.max(self.column)
        )
        return [(low, high) for _, low, high in runs.collect()]


@contextmanager
def keys_of(rows: DataFrame, column: str) -> Iterator[KeySet]:
    """Yield the distinct non-null values of ``column``, staged until the context exits."""
    with staging() as stager:
        yield materialize_keys(rows, column, stager)


def materialize_keys(rows: DataFrame, column: str, stager: Stager = stage) -> KeySet:
    """Stage the distinct non-null values of ``column``, by default for the lifetime of the application."""
    return KeySet(stager(rows.select(column).dropna().distinct()), stager)


def _key_ordinal(key: str) -> int:
    """Convert a key to an order-preserving integer, used to compare gap widths."""
    return int.from_bytes(key.encode()[:_LONGEST_PREFIX].ljust(_LONGEST_PREFIX, b"\0"))
