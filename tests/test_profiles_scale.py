"""Test profiling of extracts with high-cardinality keys."""

from lotline.crosscheck import build_crosscheck_sql
from lotline.operators import counting
from lotline.quality.profiles import extract_column_profile, repeated_key_report
from tests.comparing import assert_same_rows, run_duckdb
from tests.samples import N_SETTLED
from tests.shuffles import iter_executed_operators, count_shuffled_rows


def test_compares_row_values_only_for_duplicate_keys(
    spark, settled_dir, dirty_dir, beyond_all_size_checks
):
    assert (
        count_shuffled_rows(repeated_key_report(spark, settled_dir), "qty_shipped")
        < N_SETTLED / 10
    )
    expected = run_duckdb(
        dirty_dir, build_crosscheck_sql("lotline.quality", "repeated_key_report")
    )
    assert_same_rows(repeated_key_report(spark, dirty_dir), expected)


def test_id_count_shuffle_partitions_scale_with_row_count(
    spark, settled_dir, monkeypatch
):
    monkeypatch.setattr(counting, "ROWS_PER_TASK", N_SETTLED // 10)
    operators = iter_executed_operators(extract_column_profile(spark, settled_dir))
    shuffles = [node for node in operators if node.nodeName() == "Exchange"]
    largest_shuffle = max(
        shuffles, key=lambda node: node.metrics().apply("shuffleRecordsWritten").value()
    )
    assert largest_shuffle.numPartitions() >= 30
