"""Tests for the data that incremental loads scan, and the state after repeated, interrupted or consecutive jobs."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from lotline.layers.gold import read_gold
from lotline.operators import key_ranges
from lotline.operators.key_ranges import keys_of
from lotline.sources.literals import literal_rows
from lotline.streaming.shipments import follow_shipments
from tests.comparing import values


def corrupt_parquet_data(*paths: Path) -> None:
    """Corrupt the data pages of each Parquet file but keep its footer intact, so only row reads fail."""
    for path in paths:
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        file_stat = path.stat()
        path.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    "max_runs", [2000, 50], ids=["keys fetched", "prefixes fetched"]
)
def test_key_ranges_cover_all_keys_and_prune_most_history(spark, monkeypatch, max_runs):
    monkeypatch.setattr(key_ranges, "_MAX_RUNS", max_runs)
    edge_case_ids = [
        "",
        " OL-00007",
        "ol-00007",
        "Ö",
        "\U0001d40e",
        "Ｏ",
        "OL-" + "0" * 3000,
    ]
    sequential_ids = [f"OL-{number:05d}" for number in range(10_000)]
    expected_ids = [*edge_case_ids, sequential_ids[1234], *sequential_ids[9000::3]]
    history_df, increment_df = (
        literal_rows(spark, zip([*ids, None]), "id string")
        for ids in ([*edge_case_ids, *sequential_ids], expected_ids * 2)
    )
    with keys_of(increment_df, "id") as keys:
        assert values(keys.pick(history_df)) == sorted(expected_ids)
        assert (
            len(keys.ranges) <= key_ranges.MAX_RANGES
            and history_df.filter(keys.nearby).count() < 1100
        )
    with keys_of(increment_df.filter("false"), "id") as keys:
        assert not keys and keys.pick(history_df).isEmpty()
