"""Check that large extracts are ingested into bronze without a shuffle."""

import pyarrow.parquet as pq

from lotline.layers.bronze import append_run, ingest_extracts, read_bronze
from lotline.operators import slices
from lotline.sources.extracts import read_extracts
from lotline.sources.tables import RAW_TABLES
from tests.comparing import assert_same_rows
from tests.shuffles import shuffled_lines


def test_large_extracts_are_sorted_in_slices_and_not_shuffled(
    spark, settled_dir, tmp_path, filling_files, monkeypatch
):
    monkeypatch.setattr(slices, "slice_count", lambda *_: 2)
    extracts = read_extracts(spark, settled_dir)
    with shuffled_lines(("qty_ordered",)) as shuffled_row_counts:
        ingest_extracts(extracts.through(100), str(tmp_path))
        append_run(extracts.after(100), str(tmp_path), 2)
    assert shuffled_row_counts == [0, 0]
    for table in RAW_TABLES:
        assert_same_rows(
            read_bronze(str(tmp_path), extracts.master)[table], extracts[table]
        )
    for path in (tmp_path / "raw_orders").rglob("part-*.parquet"):
        order_ids = pq.ParquetFile(path).read(["order_id"])["order_id"].to_pylist()
        assert order_ids == sorted(order_ids) and len(order_ids) < 600
