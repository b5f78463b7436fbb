"""Tests for the bronze, silver and gold layers with hand-computed expected results."""

import json
import logging

import pyarrow.parquet as pq
import pytest

from lotline.access.statements import query_gold
from lotline.errors import CheckFailed
from lotline.layers.bronze import (
    RUN_ID_COLUMN,
    append_run,
    ingest_extracts,
    read_bronze_table,
)
from lotline.layers.gold import build_gold, derive_gold, read_gold
from lotline.layers.history import customer_history
from lotline.layers.silver import calendar_dimension, silver_order_lines
from lotline.sources.extracts import read_extracts
from lotline.sources.tables import RAW_ORDERS, RAW_TABLES
from tests.comparing import values
from tests.samples import (
    NAN,
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    order,
    write_sources,
)


def test_bronze_ingestion_preserves_values_and_is_idempotent(
    spark, dirty_dir, tmp_path
):
    extracts = read_extracts(spark, dirty_dir)
    ingest_extracts(extracts, str(tmp_path), run=4)
    bronze = ingest_extracts(extracts, str(tmp_path), run=5)
    for table in RAW_TABLES:
        assert sorted(map(repr, bronze[table].collect())) == sorted(
            map(repr, extracts[table].collect())
        )
    assert set(
        values(read_bronze_table(spark, RAW_ORDERS, str(tmp_path)), RUN_ID_COLUMN)
    ) == {5}
    assert {path.parent.name for path in tmp_path.glob("*/plant_folder=007-*")} == {
        "raw_orders",
        "raw_batches",
    }
    assert values(spark.read.parquet(f"{tmp_path}/raw_orders"), "plant_id") == values(
        extracts[RAW_ORDERS], "plant_id"
    )


def test_append_run_retry_adds_only_missing_rows(spark, tmp_path):
    bronze_dir = str(tmp_path / "bronze")
    duplicate_order = order("O1", promised_date_day=NAN, plant_id="")
    ingest_extracts(
        read_extracts(spark, write_sources(tmp_path / "first", duplicate_order)),
        bronze_dir,
    )
    append_run(
        read_extracts(spark, write_sources(tmp_path / "part", duplicate_order)),
        bronze_dir,
        run=2,
    )
    full_extracts = read_extracts(
        spark, write_sources(tmp_path / "whole", duplicate_order * 3, order("O2"))
    )
    append_run(full_extracts, bronze_dir, run=2)
    append_run(full_extracts, bronze_dir, run=2)
    bronze_rows = values(
        read_bronze_table(spark, RAW_ORDERS, bronze_dir), RUN_ID_COLUMN, "order_id"
    )
    assert bronze_rows == [(1, "O1"), (2, "O1"), (2, "O1"), (2, "O1"), (2, "O2")]


def test_delivery_flags(spark, tmp_path):
    raw_dir = write_sources(
        tmp_path,
        make_batch_rows() + make_customer_rows(),
        make_order_line_rows("on the promised day", delivery_date_day=30.0),
        make_order_line_rows("an hour late", delivery_date_day=30.04),
        make_order_line_rows("in transit", delivery_date_day=NAN),
        make_order_line_rows("no promise", promised_date_day=None),
        make_order_line_rows("partial", qty_shipped=4),
        make_order_line_rows("dated backorder", qty_shipped=0),
    )
    flag_columns = (
        "shipped",
        "on_time_delivery",
        "in_full_delivery",
        "otif",
        "backorder",
    )
    lines_df = derive_gold(read_extracts(spark, raw_dir)).lines
    assert values(lines_df, "order_id", *flag_columns) == [
        ("an hour late", True, False, True, False, False),
        ("dated backorder", False, False, False, False, True),
        ("in transit", True, False, True, False, False),
        ("no promise", True, False, True, False, False),
        ("on the promised day", True, True, True, True, False),
        ("partial", True, True, False, False, False),
    ]


def test_month_index_rounds_down(spark, tmp_path):
    days = [None, -1, 0, 29, 30, 45, 719, 720]
    raw_dir = write_sources(
        tmp_path,
        make_batch_rows(),
        make_customer_rows(),
        *(make_order_line_rows(f"O{day}", order_date_day=day) for day in days),
    )
    lines_df = derive_gold(read_extracts(spark, raw_dir)).lines
    expected_months = [None, -1, 0, 0, 1, 1, 23, 24]
    assert values(lines_df, "order_date_day", "month_index") == list(
        zip(days, expected_months, strict=True)
    )


def test_invalid_correction_drops_line_and_logs_dropped_count(spark, tmp_path, caplog):
    rows = (
        make_order_line_rows("kept")
        + make_order_line_rows("cancelled")
        + order("cancelled", qty_ordered=0, extract_day=41)
    )
    with caplog.at_level(logging.INFO, "lotline"):
        lines_df = silver_order_lines(
            spark,
            write_sources(tmp_path, make_batch_rows(), make_customer_rows(), rows),
        )
    assert values(lines_df, "order_id") == ["kept"]
    assert "kept 1 of 3 order rows and dropped 2" in caplog.text


def test_calendar_covers_valid_rows_only(spark, tmp_path):
    rows = make_order_line_rows("late", delivery_date_day=750.5) + make_order_line_rows(
        "rejected", delivery_date_day=5000.0, qty_ordered=0
    )
    calendar_rows = values(
        calendar_dimension(
            spark,
            write_sources(
                tmp_path,
                make_batch_rows(batch_start_day=-1),
                make_customer_rows(),
                rows,
            ),
        )
    )
    assert calendar_rows == [(day, day // 30) for day in range(-30, 780)]


def test_out_of_range_day_error_identifies_order(spark, tmp_path):
    raw_dir = write_sources(
        tmp_path,
        make_batch_rows(),
        make_customer_rows(),
        make_order_line_rows("O1"),
        make_order_line_rows("O2", promised_date_day=1.7e12),
    )
    with pytest.raises(CheckFailed, match="order O2 mentions day 1700000000000"):
        calendar_dimension(spark, raw_dir)


def test_customer_history_adds_scd2_version_on_change_and_revert(spark, tmp_path):
    versions = [(0, "North"), (5, "North"), (10, None), (10, "South"), (20, "North")]
    raw_dir = write_sources(
        tmp_path,
        *(
            make_customer_rows(region=region, extract_day=day)
            for day, region in versions
        ),
    )
    assert values(
        customer_history(spark, raw_dir),
        "valid_from",
        "valid_to",
        "region",
        "is_current",
    ) == [
        (0, 10, "North", False),
        (10, 20, "South", False),
        (20, None, "North", True),
    ]


def test_build_gold_rejects_silver_directory_as_output(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        build_gold(spark, str(tmp_path), f"file://{tmp_path}/")
