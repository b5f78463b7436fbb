"""Bloom filters that let most rows skip the join shuffle when the key set is too large to broadcast.

A filter is a small bitset table that Spark builds and broadcasts. It has no false negatives, and the few ambiguous
rows are resolved with an exact join. Filter size is capped: beyond roughly ten million keys, the false positive rate
rises until the cost matches that of a regular join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lotline.operators.joins import fits_broadcast, lookup
from lotline.operators.slices import distinct_keys
from lotline.sources.scratch import Stager, stage

MAX_BLOCKS = 2**19
# Each task that inserts keys shuffles an almost full copy of the filter, so keep the task count low.
KEYS_PER_TASK = 4_000_000

# Adds a lookup table's columns to the DataFrame it was prepared for, or to a subset of its rows.
Lookup = Callable[[DataFrame], DataFrame]

_KEYS_PER_BLOCK = 16
_COMMON_VALUES = 7
_WORDS = ("_word_0", "_word_1", "_word_2", "_word_3")
_LABELS = "_labels"


class BloomFilter:
    """Blocked Bloom filter over ``columns`` of the materialized ``keys_df``. Null is treated as a regular key.

    Each key sets one bit in every word of its block. ``label``, a SQL expression with values below ``n_labels``,
    offsets those bits so that a single probe tests all labels.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        columns: Sequence[str],
        keep: Stager,
        label: str = "0",
        n_labels: int = 1,
    ):
        self._columns = columns
        self._n_labels = n_labels
        n_keys = keys_df.count()
        self._n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        width = 65 - n_labels
        self._bits = {
            word: f"int(shiftright(_hash, {10 * i}) & 1023) % {width}"
            for i, word in enumerate(_WORDS)
        }
        words = [
            expr(f"bit_or(shiftleft(1L, {bit} + {label})) AS {word}")
            for word, bit in self._bits.items()
        ]
        self._blocks = keep(
            self._hashed(keys_df)
            .coalesce(n_keys // KEYS_PER_TASK + 1)
            .groupBy("_block")
            .agg(*words)
        )

    def with_labels(self, rows: DataFrame) -> DataFrame:
        """Add ``_labels``, a bitmask of the labels that the row's key may have been inserted with."""
        mask_expr = " & ".join(
            f"shiftright({word}, {bit})" for word, bit in self._bits.items()
        )
        probed = self._hashed(rows).join(broadcast(self._blocks), "_block", "left")
        return probed.select(
            *rows.columns,
            expr(f"coalesce({mask_expr} & {2**self._n_labels - 1}, 0) AS {_LABELS}"),
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return self.with_labels(rows).filter(f"{_LABELS} != 0").drop(_LABELS)

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``candidates``."""
        return self.with_labels(rows).filter(f"{_LABELS} = 0").drop(_LABELS)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashed = rows.withColumn(
            "_hash", xxhash64(*(col(name).cast("string") for name in self._columns))
        )
        return hashed.selectExpr(
            "*",
            f"pmod(shiftright(_hash, {10 * len(_WORDS)}), {self._n_blocks}) AS _block",
        )


def bloom_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    keep: Stager = stage,
    gather_by: str | None = None,
) -> DataFrame:
    """Left-join materialized ``rows`` to a large ``table`` in which most keys share a few value combinations.

    Only the distinct keys of ``rows`` are joined, and each is inserted into a Bloom filter with a label for its values.
    There are no false negatives, so a row that matches exactly one label can take its values from that label. Rows
    that match several labels, or the label for rare values, fall back to an exact join: a broadcast join if the size
    estimate allows, otherwise a shuffle join whose output is rebalanced by ``gather_by``.
    """
    return prepare_lookup(rows, table, key, keep, gather_by)(rows)


def prepare_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    keep: Stager,
    gather_by: str | None = None,
) -> Lookup:
    """Return a reusable ``bloom_lookup`` for any subset of ``rows``, joining the keys and building the filter once.

    A key that is absent from ``rows`` is not in the filter and could be assigned another key's values.
    """
    dtypes = {field.name: field.dataType for field in table.schema if field.name != key}
    matched = distinct_keys(rows, key).join(table.hint("merge"), key, "left")
    mapping = keep(
        matched.selectExpr("*", f"count(*) OVER (PARTITION BY {key}) = 1 AS _is_unique")
    )
    common = (
        mapping.groupBy(*dtypes)
        .agg(count("*").alias("_n"))
        .orderBy(desc("_n"), *dtypes)
        .take(_COMMON_VALUES)
    )
    if not common:
        return lambda df: lookup(df, table, key, "left").select(*df.columns, *dtypes)
    arrays = {
        name: lit([row[name] for row in common]).cast(ArrayType(dtype))
        for name, dtype in dtypes.items()
    }
    position = array_position(
        arrays_zip(*(arrays[name].alias(name) for name in dtypes)), struct(*dtypes)
    )
    labelled = mapping.withColumn(
        "_label", when(col("_is_unique"), position).otherwise(0).cast("int")
    )
    bloom = BloomFilter(labelled, [key], keep, "_label", len(common) + 1)
    is_resolved = expr(f"{_LABELS} > 1 AND bit_count({_LABELS}) = 1")
    values = {
        name: get(arrays[name], expr(f"bit_count({_LABELS} - 1) - 1"))
        for name in dtypes
    }
    unresolved_keys = keep(
        bloom.with_labels(mapping).filter(~is_resolved).select(key, *dtypes)
    )

    def apply_lookup(df: DataFrame) -> DataFrame:
        probed = bloom.with_labels(df)
        if fits_broadcast(unresolved_keys):
            value_cols = [
                when(is_resolved, values[name]).otherwise(col(name)).alias(name)
                for name in dtypes
            ]
            return probed.join(broadcast(unresolved_keys), key, "left").select(
                *df.columns, *value_cols
            )
        resolved = probed.filter(is_resolved).select(
            *df.columns, *(values[name].alias(name) for name in dtypes)
        )
        joined = lookup(
            probed.filter(~is_resolved), unresolved_keys, key, "left"
        ).select(*df.columns, *dtypes)
        return resolved.union(
            joined.hint("rebalance", gather_by) if gather_by else joined
        )

    return apply_lookup
