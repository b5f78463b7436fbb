"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from lotline.operators.ordered import running_sum


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the nearest-rank percentiles and the non-null count ``n_values`` for each group.

    Spark's built-in exact percentile collects a group's values in one task. This ranks the distinct values
    in parallel and compares ranks as integers to avoid rounding errors at exact percentile boundaries.
    """
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*by, value_col)
        .agg(count("*").alias("n_equal"))
    )
    ranked = running_sum(
        histogram, by, [value_col], "n_equal", "n_at_or_below", total_alias="n_values"
    )
    return ranked.groupBy(*by, "n_values").agg(
        *(
            expr(
                f"min({value_col}) FILTER (WHERE n_at_or_below * 100 >= {percent:d} * n_values) AS {name}"
            )
            for name, percent in percentiles.items()
        )
    )
