"""Check that order lines are written without a shuffle when every month partition has enough rows to fill files."""

from lotline.layers.gold import derive_gold, write_gold
from lotline.layers.releases import ReleaseStore
from lotline.layers.silver import conform, write_silver
from lotline.layers.star import LINES
from lotline.sources.extracts import read_extracts
from tests.comparing import assert_same_rows, expected_table
from tests.shuffles import shuffled_lines


def test_silver_lines_are_not_repartitioned_by_month(
    spark, dirty_dir, tmp_path, filling_files
):
    with shuffled_lines() as shuffled_row_counts:
        silver = write_silver(
            conform(read_extracts(spark, dirty_dir)), str(tmp_path), [LINES]
        )
    assert_same_rows(silver.lines, expected_table(dirty_dir, "silver_order_lines"))
    assert shuffled_row_counts == [0]


def test_gold_lines_derived_from_extracts_are_not_repartitioned_by_month(
    spark, dirty_dir, tmp_path, filling_files
):
    with shuffled_lines() as shuffled_row_counts:
        gold = write_gold(
            derive_gold(read_extracts(spark, dirty_dir)), str(tmp_path), [LINES]
        )
    assert_same_rows(gold.lines, expected_table(dirty_dir, "gold_order_lines"))
    assert shuffled_row_counts == [0]


def test_published_lines_are_not_repartitioned_by_month(
    spark, dirty_dir, tmp_path, filling_files
):
    release_store = ReleaseStore(spark, str(tmp_path))
    with shuffled_lines() as shuffled_row_counts:
        release_store.publish(
            derive_gold(read_extracts(spark, dirty_dir)), "first", [LINES]
        )
    assert_same_rows(
        release_store.open().lines, expected_table(dirty_dir, "gold_order_lines")
    )
    assert shuffled_row_counts == [0]
