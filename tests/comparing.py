"""Helpers for comparing Spark results with DuckDB queries, other results and stored files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from lotline.crosscheck import build_crosscheck_sql


def run_duckdb(raw_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(raw_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def expected_table(raw_dir: str, table_name: str) -> pa.Table:
    """Compute a layer table, such as ``gold_order_lines``, from the raw directory using DuckDB."""
    return run_duckdb(raw_dir, build_crosscheck_sql("lotline.layers", table_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding differences in doubles."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for row, ref_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in (actual, expected)),
        strict=True,
    ):
        assert row == {
            name: close_to(value) if isinstance(value, float) else value
            for name, value in ref_row.items()
        }


def close_to(expected: float):
    return pytest.approx(expected, rel=1e-9, abs=1e-9)


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as tuples sorted with nulls first, or as scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def data_files(root: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet data file under ``root`` to its modification time."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in Path(root).rglob("part-*.parquet")
    }
