"""Helpers for unions, row counts, unpivoting and subtotals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Name = TypeVar("Name")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(dfs: Mapping[Name, DataFrame]) -> dict[Name, int]:
    """Count the rows of several DataFrames in a single job."""
    tagged = union_all(
        df.selectExpr(f"{position} AS position")
        for position, df in enumerate(dfs.values())
    )
    counts = dict(tagged.groupBy("position").count().collect())
    return {name: counts.get(position, 0) for position, name in enumerate(dfs)}


def unpivot_measures(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot all non-key columns into (``keys``, measure, value) rows, preserving null values."""
    value_cols = [name for name in df.columns if name not in keys]
    as_doubles = df.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in value_cols)
    )
    return as_doubles.unpivot(list(keys), value_cols, "measure", "value")


def subtotals(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate over several grouping sets in one pass, naming each row's set in the ``level`` column.

    ``level`` distinguishes a subtotal from a group whose key is actually null. Each input row is replicated
    once per level, so pre-aggregate to the finest grain when the aggregates allow it.
    """
    columns = list(
        dict.fromkeys(column for grouping in levels.values() for column in grouping)
    )

    def grouping_id(grouping: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in grouping
        )

    cases = " ".join(
        f"WHEN {grouping_id(grouping)} THEN '{name}'"
        for name, grouping in levels.items()
    )
    grouped = df.groupingSets(
        [list(grouping) for grouping in levels.values()], *columns
    )
    result = grouped.agg(*aggregates, expr(f"CASE grouping_id() {cases} END AS level"))
    return result.select("level", *result.columns[:-1])
