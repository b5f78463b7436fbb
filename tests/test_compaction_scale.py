"""Tests for compacting partitions that are too large for a single task."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from lotline.layers.bronze import append_run, ingest_extracts, read_bronze_table
from lotline.operators import counting
from lotline.plans import compaction
from lotline.sources.extracts import read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.tables import RAW_ORDERS
from tests.comparing import values
from tests.samples import link, order, write_sources


def get_max_partition_rows(df) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"), default=0)


def test_compaction_writes_sorted_files_without_single_task_sort(
    spark, tmp_path, monkeypatch
):
    rows = [
        order(f"O{n}", plant_id=["a/b *%+", None][n % 2]) + link(f"O{n}")
        for n in range(600)
    ]
    lake = LakeLayout(str(tmp_path / "lake"))
    extracts = read_extracts(spark, write_sources(tmp_path / "raw", *rows))
    ingest_extracts(extracts, lake.bronze)
    append_run(extracts, lake.bronze, 2)
    rows_before = values(read_bronze_table(spark, RAW_ORDERS, lake.bronze))
    dataframe_cls = type(extracts[RAW_ORDERS])
    max_partition_sizes = []
    original_sort = dataframe_cls.sortWithinPartitions

    def record_size_and_sort(df, *columns):
        max_partition_sizes.append(get_max_partition_rows(df))
        return original_sort(df, *columns)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", record_size_and_sort)
    monkeypatch.setattr(compaction, "SORT_ROWS", 200)
    report_df = compaction.compact_bronze(spark, lake.root)

    assert (
        values(report_df, "n_rows", "n_keys", "n_files_after")
        == [(300, 300, 1)] * 4 + [(600, 600, 1)] * 2
    )
    assert values(read_bronze_table(spark, RAW_ORDERS, lake.bronze)) == rows_before
    assert max(max_partition_sizes) < 300
    for path in Path(lake.bronze).glob("raw_order*/**/part-*.parquet"):
        order_ids = pq.ParquetFile(path).read(["order_id"])["order_id"].to_pylist()
        assert order_ids == sorted(order_ids)


def test_value_counts_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(counting, "ROWS_PER_TASK", 200)
    df = spark.range(4000, numPartitions=2).selectExpr(
        "if(id % 4 = 0, NULL, string(id)) AS key"
    )
    counts_df = counting.value_counts(df, 4000)
    assert values(counts_df) == values(df.groupBy("key").count())
    assert get_max_partition_rows(counts_df) < 300
