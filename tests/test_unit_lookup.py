"""Test that the business unit lookup joins a customer table too large to broadcast only once across all months."""

import pytest
from pyspark.sql import DataFrame

from lotline.layers import gold
from lotline.layers.silver import build_silver
from lotline.layers.star import LINES
from lotline.plans.backfill import backfill_gold
from lotline.sources.extracts import read_extracts
from tests.comparing import assert_same_rows, expected_table
from tests.shuffles import count_shuffled_rows


@pytest.fixture(scope="module")
def silver_dir(spark, settled_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("silver"))
    build_silver(read_extracts(spark, settled_dir), output_dir)
    return output_dir


@pytest.fixture
def looked_up(beyond_all_size_checks, monkeypatch) -> list[DataFrame]:
    """Capture the order lines passed to each ``prepare_lookup`` call during the test."""
    captured_dfs = []
    original_prepare_lookup = gold.prepare_lookup

    def record_and_prepare(lines: DataFrame, *args, **kwargs):
        captured_dfs.append(lines)
        return original_prepare_lookup(lines, *args, **kwargs)

    monkeypatch.setattr(gold, "prepare_lookup", record_and_prepare)
    return captured_dfs


def test_backfill_joins_customers_once(
    spark, settled_dir, silver_dir, tmp_path, looked_up
):
    assert backfill_gold(spark, silver_dir, str(tmp_path)).count() == 2
    assert_same_rows(
        gold.read_gold(spark, str(tmp_path)).lines,
        expected_table(settled_dir, "gold_order_lines"),
    )
    assert len(looked_up) == 1


def test_customer_ids_are_not_shuffled_once_per_month(
    spark, settled_dir, silver_dir, tmp_path, looked_up, configure
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    gold.promote(spark, LINES, silver_dir, str(tmp_path))
    assert_same_rows(
        gold.read_gold(spark, str(tmp_path)).lines,
        expected_table(settled_dir, "gold_order_lines"),
    )
    (customer_ids_df,) = (
        lines_df.select("customer_id").distinct() for lines_df in looked_up
    )
    assert count_shuffled_rows(customer_ids_df) <= customer_ids_df.count()
