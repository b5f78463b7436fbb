"""Test that large extracts are deduplicated and joined in key slices, so no task sorts an entire input split."""

from lotline.layers.gold import derive_gold
from lotline.operators import slices
from lotline.sources.extracts import read_extracts
from lotline.sources.tables import GOLD_LINES, ORDER_KEYED_TABLES, RAW_ORDERS
from tests.comparing import assert_same_rows, expected_table
from tests.shuffles import iter_executed_operators


def test_sliced_join_produces_same_lines_with_smaller_sorts(
    spark, dirty_dir, monkeypatch
):
    extracts = read_extracts(spark, dirty_dir)
    assert extracts.slices_for(*ORDER_KEYED_TABLES) == 1
    for name, value in {"SLICE_BYTES": 1, "SLICE_ROWS": 1, "_MAX_SLICES": 3}.items():
        monkeypatch.setattr(slices, name, value)
    lines_df = derive_gold(extracts).lines.select(*GOLD_LINES.columns)
    assert_same_rows(lines_df, expected_table(dirty_dir, "gold_order_lines"))
    shuffles = [
        node
        for node in iter_executed_operators(lines_df)
        if node.nodeName() == "Exchange"
    ]
    order_shuffles = [
        node for node in shuffles if "qty_ordered" in list(node.schema().fieldNames())
    ]
    row_counts = [
        node.metrics().apply("shuffleRecordsWritten").value() for node in order_shuffles
    ]
    assert (
        len(row_counts) == 3
        and 2 * max(row_counts) < sum(row_counts) <= extracts[RAW_ORDERS].count()
    )
