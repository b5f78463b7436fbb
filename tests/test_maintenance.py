"""Tests for refresh, merge, backfill, publishing and the KPI store: results, unchanged files and failure recovery."""

import pytest

from lotline.access.roles import role_lines
from lotline.analytics.transit import kpi_by_lane
from lotline.layers.gold import derive_gold, read_gold, write_gold
from lotline.layers.releases import ReleaseStore
from lotline.layers.silver import conform, write_silver
from lotline.layers.star import BATCHES, FACTS, LINES
from lotline.plans.backfill import backfill_gold
from lotline.quality.reconcile import reconcile_by_plant_month
from lotline.sources.extracts import read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.storage import StoredTable
from lotline.sources.tables import DIM_CUSTOMER, GOLD_BATCHES
from tests.comparing import data_files, values
from tests.samples import (
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    write_sources,
)
from tests.stopping import SimulatedFailure


def version(spark, base_dir, prefix, days):
    """Build extracts with one order line and one batch per day in ``days``, with IDs starting with ``prefix``."""
    rows = [
        make_order_line_rows(
            f"{prefix}{day}", order_date_day=day, batch_id=f"{prefix}{day}"
        )
        + make_batch_rows(f"{prefix}{day}", batch_start_day=day)
        for day in days
    ]
    return read_extracts(
        spark, write_sources(base_dir / prefix, make_customer_rows(), *rows)
    )


@pytest.fixture
def stale(spark, tmp_path) -> LakeLayout:
    """Return a lake with stale gold rows in months 0, 1, 2 and null, and newer silver rows in all but month 0."""
    lake = LakeLayout(str(tmp_path))
    write_gold(
        derive_gold(version(spark, tmp_path, "old", [0, 30, 60, None])),
        lake.gold,
        FACTS,
    )
    write_silver(
        conform(version(spark, tmp_path, "new", [30, 60, None])),
        lake.silver,
        [*FACTS, DIM_CUSTOMER],
    )
    return lake


def get_stored_order_ids(gold):
    assert values(gold.lines, "order_id") == values(gold.batches, "batch_id")
    return values(gold.lines, "order_id")


def test_backfill_resumes_after_partially_written_month(
    spark, stale, tmp_path, monkeypatch
):
    gold_dir = str(tmp_path / "backfilled")
    original_replace_partitions = StoredTable.replace_partitions

    def fail_on_month_two_batches(stored_table, df, months):
        if stored_table.table is GOLD_BATCHES and months == [2]:
            raise SimulatedFailure
        original_replace_partitions(stored_table, df, months)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(StoredTable, "replace_partitions", fail_on_month_two_batches)
        backfill_gold(spark, stale.silver, gold_dir, max_months=2)
    month_one_files = {
        path: file_info
        for path, file_info in data_files(gold_dir).items()
        if "month_index=1" in path
    }

    report_df = backfill_gold(spark, stale.silver, gold_dir)
    assert values(report_df) == [(None, 1, 1, 1, 2), (1, 1, 1, 1, 1), (2, 1, 1, 1, 2)]
    files_after_resume = data_files(gold_dir)
    assert (
        len(month_one_files) == 2
        and month_one_files.items() <= files_after_resume.items()
    )
    backfill_gold(spark, stale.silver, gold_dir)
    assert data_files(gold_dir) == files_after_resume


def test_readers_see_consistent_release_snapshot(spark, tmp_path):
    old_gold, new_gold, newer_gold = (
        derive_gold(version(spark, tmp_path, prefix, [0]))
        for prefix in ("old", "new", "newer")
    )
    releases_dir = tmp_path / "releases"
    release_store = ReleaseStore(spark, str(releases_dir))
    with pytest.raises(FileNotFoundError):
        release_store.open()
    release_store.publish(old_gold, "old", FACTS)
    old_snapshot = release_store.open()

    release_store.prepare(new_gold, "new", [LINES])
    assert get_stored_order_ids(release_store.open()) == ["old0"]
    files_before_publish = data_files(releases_dir)
    release_store.publish(new_gold, "new", FACTS)
    assert get_stored_order_ids(release_store.open()) == ["new0"]
    assert get_stored_order_ids(old_snapshot) == ["old0"]
    assert files_before_publish.items() <= data_files(releases_dir).items()

    release_store.prepare(old_gold, "abandoned", [BATCHES])
    release_store.publish(newer_gold, "newer", FACTS)
    assert get_stored_order_ids(release_store.open()) == ["newer0"]
