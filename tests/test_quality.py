"""Test that each data quality check detects the defects it targets."""

import json

import pytest

from lotline.errors import CheckFailed
from lotline.layers.silver import conform
from lotline.layers.star import BATCHES
from lotline.quality.accounting import require_reconciled, reconcile_row_counts
from lotline.quality.arrivals import (
    check_manifest,
    extract_manifest_check,
    extract_volume_check,
    late_arrival_profile,
)
from lotline.quality.profiles import repeated_key_report
from lotline.quality.ranges import require_one_row_per_group
from lotline.quality.reconcile import reconcile_measures
from lotline.quality.unconformed import unconformed_measures
from lotline.sources.extracts import read_extracts
from lotline.sources.tables import RAW_LINKS
from tests.comparing import assert_same_rows, values
from tests.samples import (
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    order,
    shipment,
    write_sources,
)


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("clean"),
        make_batch_rows(),
        make_customer_rows(),
        make_order_line_rows("O1"),
        make_order_line_rows("O2", qty_shipped=4),
    )


@pytest.mark.parametrize(
    ("measure", "value"), [("otif_pct", 50.000001), ("n_batches", 2), ("rft_pct", None)]
)
def test_reconciliation_writes_report_before_failing(
    spark, clean_dir, tmp_path, measure, value
):
    reconcile_measures(spark, clean_dir, str(tmp_path))
    published_path = tmp_path / "gold_measures.json"
    published_path.write_text(
        json.dumps({**json.loads(published_path.read_text()), measure: value}, indent=2)
    )
    with pytest.raises(CheckFailed, match=measure):
        reconcile_measures(spark, clean_dir, str(tmp_path), str(published_path))
    assert values(
        spark.read.parquet(f"{tmp_path}/reconciliation").filter("NOT matches"),
        "measure",
    ) == [measure]
    assert values(
        spark.read.parquet(f"{tmp_path}/reconciliation_verdict"), "all_match"
    ) == [False]


def test_quantity_range_totals_match_pairwise_totals(
    spark, dirty_dir, as_on_large_data
):
    extracts = read_extracts(spark, dirty_dir)
    assert_same_rows(
        unconformed_measures(extracts, max_paired=0),
        unconformed_measures(extracts, max_paired=10**6),
    )


def test_row_count_reconciliation_detects_missing_bronze_and_duplicate_silver_rows(
    spark, clean_dir
):
    source = read_extracts(spark, clean_dir)
    silver = conform(source)
    incomplete_bronze = source.replace(
        {RAW_LINKS: source[RAW_LINKS].filter("order_id = 'O1'")}
    )
    with pytest.raises(CheckFailed, match=RAW_LINKS.name):
        require_reconciled(reconcile_row_counts(source, incomplete_bronze, silver))
    duplicated_silver = silver.replace(
        {BATCHES: lambda: silver.batches.union(silver.batches)}
    )
    with pytest.raises(CheckFailed, match="raw_batches"):
        require_reconciled(reconcile_row_counts(source, source, duplicated_silver))


def test_rejects_breakdown_with_duplicate_group(spark):
    with pytest.raises(CheckFailed):
        require_one_row_per_group(
            spark.sql("VALUES (1), (NULL), (NULL) AS t(month_index)"), ["month_index"]
        )


def test_repeated_key_report_distinguishes_duplicates_corrections_and_conflicts(
    spark, tmp_path, at_either_size
):
    raw_dir = write_sources(
        tmp_path,
        order("once") + order("repeat") * 2,
        order("correction") + order("correction", qty_ordered=3, extract_day=41),
        order("conflict") + order("conflict", qty_ordered=3),
    )
    assert values(
        repeated_key_report(spark, raw_dir), "key_value", "n_versions", "conflict"
    ) == [
        ("conflict", 2, True),
        ("correction", 2, False),
        ("repeat", 1, False),
    ]


def test_volume_check_flags_missing_deliveries_drops_and_spikes(spark, tmp_path):
    daily_counts = [100, 90, 110, 0, 100, 95, 400, 100, 30, 100]
    rows = [
        order(f"O{day}-{n}", extract_day=day)
        for day, n_rows in enumerate(daily_counts)
        for n in range(n_rows)
    ]
    raw_dir = write_sources(tmp_path, *rows, make_batch_rows(extract_day=10))
    anomalies_df = extract_volume_check(spark, raw_dir, history_days=3).filter(
        "status NOT IN ('usual', 'no_history')"
    )
    assert values(anomalies_df, "extract_day", "status") == [
        (3, "missing"),
        (6, "surge"),
        (8, "short"),
        (10, "missing"),
    ]


def test_lateness_is_measured_from_month_of_latest_order_version(spark, tmp_path):
    rows = (
        order("O1", extract_day=10)
        + order("O1", order_date_day=35, extract_day=100)
        + shipment("no order")
    )
    assert values(late_arrival_profile(spark, write_sources(tmp_path, rows))) == [
        ("raw_orders", 0, 1, 50.0),
        ("raw_orders", 2, 1, 100.0),
    ]


def test_manifest_must_match_delivered_row_counts(spark, clean_dir):
    manifest = {"raw_batches": 1, "raw_orders": 2}
    assert dict(values(check_manifest(spark, clean_dir, manifest))) == manifest
    with pytest.raises(CheckFailed, match="raw_orders has 2 rows, not 3"):
        check_manifest(spark, clean_dir, {**manifest, "raw_orders": 3})
    with pytest.raises(ValueError, match="invoices"):
        check_manifest(spark, clean_dir, {"invoices": 1})


def test_manifest_check_reports_row_count_discrepancies(spark, tmp_path):
    received_rows = [
        order("O1", extract_day=0) * 10,
        order("O2", extract_day=29),
        order("O3", extract_day=31),
        make_customer_rows(),
    ]
    report_df = extract_manifest_check(
        spark, write_sources(tmp_path / "raw", *received_rows), str(tmp_path)
    )
    assert values(report_df) == [
        ("RAW_ORDERS", 30, 1, 3, 0, -3, "missing"),
        ("raw_batches", 30, 2, None, 0, None, "unstated"),
        ("raw_customers", 40, 0, None, 1, None, "unlisted"),
        ("raw_orders", 0, 2, 10, 10, 0, "match"),
        ("raw_orders", 29, 1, 9000, 1, -8999, "short"),
        ("raw_orders", 31, 1, 0, 1, 1, "excess"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/manifest_check_verdict")) == [
        (False, 5)
    ]
