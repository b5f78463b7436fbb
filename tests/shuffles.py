"""Helpers for inspecting executed query plans and counting shuffled rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

# These columns only appear together once orders have been joined to shipments.
LINE_COLUMNS = ("qty_ordered", "qty_shipped")


def iter_executed_operators(df: DataFrame) -> Iterator:
    """Execute ``df`` and yield the operators of its final physical plan after adaptive query execution."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            children = node.children()
            stack.extend(map(children.apply, range(children.size())))
            yield node


def count_shuffled_rows(df: DataFrame, *columns: str) -> int:
    """Count the rows written by all shuffles whose schema includes ``columns``."""
    shuffles = (
        node for node in iter_executed_operators(df) if node.nodeName() == "Exchange"
    )
    matching_shuffles = (
        node for node in shuffles if set(columns) <= set(node.schema().fieldNames())
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    )


@contextmanager
def shuffled_lines(columns: tuple[str, ...] = LINE_COLUMNS) -> Iterator[list[int]]:
    """Record how many rows with ``columns`` are shuffled by each order-line write inside the block."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if {"order_id", *columns} <= set(writer._df.columns):
            counts.append(count_shuffled_rows(writer._df, *columns))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", count_and_write)
        yield counts
