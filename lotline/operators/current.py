"""Deterministic deduplication of repeated, corrected and conflicting extract rows.

The latest row for a key is the one with the highest ``extract_day``. Ties are broken by the remaining
columns, ascending with nulls last, so the result does not depend on input order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

from lotline.operators.keys import key_head, key_tail
from lotline.sources.tables import Table

_SORT_PREFIX = "_sort_prefix"
_RANK = "_rank"


def nan_as_null(df: DataFrame, table: Table) -> DataFrame:
    """Replace NaN with null. Sources use either for a missing day, and Spark sorts NaN above every valid day."""
    return df.selectExpr(*_nan_as_null_exprs(df, table))


def content_columns(table: Table) -> list[str]:
    """Return the payload columns: everything except the key and ``extract_day``."""
    return list(table.fields_without(*table.key, "extract_day"))


def latest_rows(df: DataFrame, table: Table, per: str | None = None) -> DataFrame:
    """Return the latest row for each key, or for each combination of the key and the column ``per``."""
    return _deduplicate_by_rank(df, table, per).drop(_SORT_PREFIX, _RANK)


def latest_rows_for_keys(df: DataFrame, table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the latest rows for ``keys_df``, which must be distinct. The join reuses the deduplication shuffle."""
    prefixed_keys = keys_df.selectExpr(
        *table.key, f"{key_tail(*table.key)} AS {_SORT_PREFIX}"
    )
    return (
        _deduplicate_by_rank(df, table)
        .join(prefixed_keys, [_SORT_PREFIX, *table.key])
        .drop(_SORT_PREFIX, _RANK)
    )


def join_latest_rows(extracts: Mapping[Table, DataFrame], how: str) -> DataFrame:
    """Join the latest rows of tables that share a key, in the given order.

    Each table's ``extract_day`` is replaced by an ``in_<table name>`` flag, which is null if the key is missing
    from that table. Deduplication leaves all sides co-partitioned and sorted, so the joins need no further
    shuffle or sort. The string key is split into head and tail so that none of its bytes are shuffled twice.
    """
    (key,) = next(iter(extracts)).key
    deduplicated = {
        table: _deduplicate_by_rank(df, table, head_only=True)
        for table, df in extracts.items()
    }
    join_inputs = [
        df.selectExpr(f"* EXCEPT (extract_day, {_RANK})", f"true AS in_{table.name}")
        for table, df in deduplicated.items()
    ]
    joined = reduce(
        lambda left, right: left.join(right.hint("merge"), [_SORT_PREFIX, key], how),
        join_inputs,
    )
    return joined.withColumn(key, concat(key, _SORT_PREFIX).cast("string")).drop(
        _SORT_PREFIX
    )


def latest_row_aggregate(table: Table, condition: str = "true") -> Column:
    """Build the aggregate equivalent of ``latest_rows``, restricted to rows that match ``condition``.

    The result is a struct of all non-key columns. Apply ``nan_as_null`` to the input first.
    """
    tiebreak = ", ".join(f"isnull({name}), {name}" for name in content_columns(table))
    fields = ", ".join(table.fields_without(*table.key))
    return expr(
        f"min_by(struct({fields}), struct(-bigint(extract_day), {tiebreak})) FILTER (WHERE {condition})"
    )


def _nan_as_null_exprs(df: DataFrame, table: Table) -> list[str]:
    return [
        f"nanvl({name}, NULL) AS {name}" if table.fields.get(name) == "double" else name
        for name in df.columns
    ]


def _deduplicate_by_rank(
    df: DataFrame, table: Table, per: str | None = None, head_only: bool = False
) -> DataFrame:
    """Keep the top-ranked row per key. Spark also filters map-side, so each task shuffles at most one row per hot key.

    With ``head_only``, the key column keeps only the bytes that are not in the sort prefix.
    """
    (key,) = table.key
    group = [key, per] if per else [key]
    tiebreak = ", ".join(f"{name} NULLS LAST" for name in content_columns(table))
    rank = f"row_number() OVER (PARTITION BY {_SORT_PREFIX}, {', '.join(group)} ORDER BY extract_day DESC, {tiebreak})"
    prefixed = df.selectExpr(
        *_nan_as_null_exprs(df, table), f"{key_tail(key)} AS {_SORT_PREFIX}"
    )
    if head_only:
        prefixed = prefixed.withColumn(key, expr(key_head(key)))
    return prefixed.selectExpr("*", f"{rank} AS {_RANK}").filter(
        f"{_RANK} = 1 AND {key} IS NOT NULL"
    )
