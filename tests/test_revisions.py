"""Test master data updates, reference repairs and compaction on a lake with intentionally dirty data."""

import pytest
from lotline.errors import CheckFailed
from lotline.layers.bronze import append_run, ingest_extracts, read_bronze_table
from lotline.layers.gold import read_gold
from lotline.plans import compaction
from lotline.plans.compaction import compact_bronze
from lotline.sources.extracts import read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.tables import RAW_LINKS, RAW_ORDERS, RAW_TABLES
from tests.comparing import data_files, values
from tests.samples import generate_dirty_rows, link, order, write_sources
from tests.stopping import SimulatedFailure


def test_compaction_recovers_from_mid_table_failure_without_data_loss(
    spark, tmp_path, monkeypatch
):
    lake = LakeLayout(str(tmp_path / "lake"))
    rows = generate_dirty_rows()
    raw_dirs = [
        write_sources(tmp_path / str(n), rows[n::3], order("x", plant_id=f"only {n}"))
        for n in range(3)
    ]
    runs = [read_extracts(spark, raw_dir) for raw_dir in raw_dirs]
    ingest_extracts(runs[0], lake.bronze)
    for run_number in (2, 3):
        append_run(runs[run_number - 1], lake.bronze, run_number)

    def collect_bronze_rows():
        return [
            sorted(map(repr, read_bronze_table(spark, table, lake.bronze).collect()))
            for table in RAW_TABLES
        ]

    def truncate_links_and_fail(rewrite, stored):
        if stored.table.name == RAW_LINKS.name:
            stored.clear()
        raise SimulatedFailure

    ingested_rows = collect_bronze_rows()
    single_partition_files = {
        path: mtime for path, mtime in data_files(lake.bronze).items() if "only" in path
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(compaction, "swap_in", truncate_links_and_fail)
        compact_bronze(spark, lake.root)
    with pytest.raises(CheckFailed, match="interrupted"):
        append_run(runs[0], lake.bronze, 4)

    report_df = compact_bronze(spark, lake.root)

    assert (
        collect_bronze_rows() == ingested_rows
        and sum(values(report_df, "n_rows")) == len(rows) + 3
    )
    assert set(values(report_df, "n_files_after")) == {1} and set(
        values(report_df, "ingested_run")
    ) == {1, 2, 3}
    compacted_files = data_files(lake.bronze)
    assert (
        len(single_partition_files) == 3
        and single_partition_files.items() <= compacted_files.items()
    )
    compact_bronze(spark, lake.root)
    assert data_files(lake.bronze) == compacted_files
    append_run(runs[2], lake.bronze, 3)
    assert collect_bronze_rows() == ingested_rows


def test_compaction_uses_target_file_size(spark, tmp_path):
    lake = LakeLayout(str(tmp_path / "lake"))
    rows = [order(f"O{n}") + link(f"O{n}") for n in range(600)]
    source = read_extracts(spark, write_sources(tmp_path / "raw", *rows))
    ingest_extracts(
        source.replace({RAW_LINKS: source[RAW_LINKS].repartition(12)}), lake.bronze
    )
    total_bytes = sum(
        path.stat().st_size
        for path in (tmp_path / "lake/bronze" / RAW_LINKS.name).glob("part-*")
    )
    report_df = compact_bronze(spark, lake.root, total_bytes // 3)
    report_rows = values(
        report_df, "table_name", "n_rows", "n_files_before", "n_files_after"
    )
    assert report_rows == [(RAW_LINKS.name, 600, 12, 3), (RAW_ORDERS.name, 600, 1, 1)]
