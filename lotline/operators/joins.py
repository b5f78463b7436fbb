"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

MAX_BROADCAST_BYTES = 8 * 1024**2
CHEAP_SHUFFLE_BYTES = 8 * 1024**2

_KEY_HASH = "_key_hash"


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that grows with the data but has only one or a few rows per key.

    Spark broadcasts the lookup table while it is small. Beyond that, adaptive query execution splits a
    skewed key across tasks, but only if no other operator shares either of the join's shuffles. Adding
    the key's hash to the join keys ensures this: neither an upstream deduplication nor a downstream
    aggregation can share that partitioning.
    """
    keys = _as_list(on)
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)}) AS {_KEY_HASH}"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def lookup_small(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized lookup table if its size estimate allows, otherwise fall back to ``lookup``."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), _as_list(on), how)
    return lookup(df, lookup_df, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping one copy of each join key column."""
    right_keys = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a materialized table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the materialized ``df`` is small enough to broadcast."""
    return estimated_bytes(df) <= MAX_BROADCAST_BYTES


def is_cheap_to_shuffle(df: DataFrame) -> bool:
    """Return whether shuffling the materialized ``df`` costs less than the extra jobs needed to avoid it."""
    return estimated_bytes(df) <= CHEAP_SHUFFLE_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``df`` if its size estimate allows."""
    return broadcast(df) if fits_broadcast(df) else df


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
