"""Running sums and forward fill over ordered groups of any size.

A window sorts each group in a single task, which fails when one customer or batch holds a third of the
rows. These operators range-partition the rows into slices of similar size instead. The window runs
within each slice, and groups that span slices are combined using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lotline.operators.joins import join_null_safe
from lotline.operators.keys import window_by
from lotline.sources.scratch import stage

SLICE = "_slice"

Order = Sequence[str | Column]


def assign_ordered_slices(
    df: DataFrame, by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``SLICE``, a range partition ID that is non-decreasing in each group's sort order.

    ``order_by`` must be unique within a group. The result is staged because the partition boundaries
    are sampled and would change on recomputation.
    """
    return stage(
        df.repartitionByRange(*by, *order_by).withColumn(SLICE, spark_partition_id())
    )


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    value_col: str,
    alias: str,
    total_alias: str | None = None,
) -> DataFrame:
    """Add the per-group cumulative sum of the non-null column ``value_col``, including the current row.

    If ``total_alias`` is set, also add the group total. Null is treated as a regular grouping key.
    """
    sliced = assign_ordered_slices(df, by, order_by)
    group_window = Window.partitionBy(*by)
    slice_offsets = (
        sliced.groupBy(SLICE, *by)
        .agg(F.sum(value_col).alias("_own"))
        .select(
            SLICE,
            *by,
            F.sum("_own").over(_preceding_slices_window(by)).alias("_earlier"),
            (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
            count("*").over(group_window).alias("_n_slices"),
        )
        .filter("_n_slices > 1")
    )
    sums = {
        alias: F.sum(value_col).over(_running_slice_window(by, order_by))
        + zeroifnull("_earlier")
    }
    if total_alias:
        sums[total_alias] = F.sum(value_col).over(window_by(SLICE, *by)) + zeroifnull(
            "_elsewhere"
        )
    joined = with_slice_summaries(sliced, slice_offsets, by)
    return joined.withColumns(sums).drop(SLICE, "_earlier", "_elsewhere", "_n_slices")


def running_sum_per_id(
    df: DataFrame, key: str, order_by: Order, value_col: str, alias: str
) -> DataFrame:
    """Compute ``running_sum`` for a high-cardinality key with only a few large groups. Scans ``df`` several times.

    Only hot keys with more rows than the average shuffle partition are sliced, so their number is bounded by
    the partition count. All other keys use a regular window, with one shuffle and no staging.
    """
    skew_threshold = df.count() / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = [
        row[key]
        for row in df.groupBy(key)
        .count()
        .filter(col("count") > skew_threshold)
        .collect()
    ]
    cumsum = F.sum(value_col).over(
        window_by(key).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    if not hot_keys:
        return df.withColumn(alias, cumsum)
    is_hot = when(isnull(key), None in hot_keys).otherwise(
        col(key).isin(set(hot_keys) - {None})
    )
    hot_key_sums = running_sum(df.filter(is_hot), [key], order_by, value_col, alias)
    return df.filter(~is_hot).withColumn(alias, cumsum).unionByName(hot_key_sums)


def fill_forward(
    df: DataFrame, by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value in the group."""
    sliced = assign_ordered_slices(df, by, order_by)
    sort_key = struct(*order_by)
    prev_cols = {name: f"_earlier_{name}" for name in columns}
    prev_slice_values = (
        sliced.groupBy(SLICE, *by)
        .agg(
            *(
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in columns
            )
        )
        .select(
            SLICE,
            *by,
            *(
                last(name, True).over(_preceding_slices_window(by)).alias(alias)
                for name, alias in prev_cols.items()
            ),
        )
        .dropna("all", subset=list(prev_cols.values()))
    )
    fill_exprs = {
        name: coalesce(
            last(name, True).over(_running_slice_window(by, order_by)), alias
        )
        for name, alias in prev_cols.items()
    }
    joined = with_slice_summaries(sliced, prev_slice_values, by)
    return joined.withColumns(fill_exprs).drop(SLICE, *prev_cols.values())


def with_slice_summaries(
    sliced: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Broadcast-join one summary row per slice and group. Pass summaries only for groups that span slices.

    Only the first and last group in a slice can span slices, which limits the broadcast to two rows per
    shuffle partition.
    """
    return join_null_safe(sliced, broadcast(summaries), [SLICE, *by], "left")


def _running_slice_window(by: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        window_by(SLICE, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _preceding_slices_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
