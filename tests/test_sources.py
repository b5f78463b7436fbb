"""Test storage, staging directories, flat files and schema validation."""

import csv
import itertools
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from lotline.errors import CheckFailed
from lotline.sources import deliveries, master
from lotline.sources.deliveries import delivery_report, gate_delivery_folder
from lotline.sources.extracts import read_extracts
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import SHARED_FOLDER_SETTING, shared_root, stage, staged
from lotline.sources.storage import StoredTable
from lotline.sources.tables import PLANTS, RAW_ORDERS, ROLE_UNITS, Table
from tests.comparing import data_files, values
from tests.samples import order, write_sources
from tests.stopping import SimulatedFailure, stopping_after

MONTHLY = Table(
    "monthly", {"name": "string", "month_index": "int"}, partition="month_index"
)


def test_replace_partitions_clears_requested_partitions_and_preserves_others(
    spark, tmp_path
):
    stored_table = StoredTable(spark, MONTHLY, str(tmp_path))
    stored_table.overwrite(
        literal_rows(
            spark, [("old", -1), ("old", 1), ("old", 2), ("old", None)], MONTHLY.ddl
        )
    )
    untouched_files = data_files(tmp_path / "monthly/month_index=2")
    stored_table.replace_partitions(
        literal_rows(spark, [("new", 1), ("unasked", 2)], MONTHLY.ddl), [-1, 1, None, 9]
    )
    assert values(stored_table.read()) == [("new", 1), ("old", 2)]
    assert data_files(tmp_path / "monthly/month_index=2") == untouched_files


def test_overwrite_ignores_dynamic_partition_mode_and_preserves_sibling_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    (tmp_path / "notes.txt").write_text("keep")
    stored_table = StoredTable(spark, MONTHLY, str(tmp_path))
    stored_table.overwrite(literal_rows(spark, [("old", 1)], MONTHLY.ddl))
    assert values(
        stored_table.overwrite(literal_rows(spark, [("new", 2)], MONTHLY.ddl)).read()
    ) == [("new", 2)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_staging_uses_shared_dir_and_context_manager_cleans_up(spark):
    shared_dir = shared_root(spark).removeprefix("file:")
    assert all(shared_dir in path for path in stage(spark.range(3)).inputFiles())
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert values(staged_df) == [0, 1, 2] and staging_dir.exists()
    assert not staging_dir.exists()


def test_cluster_requires_shared_folder_setting():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={SHARED_FOLDER_SETTING: "hdfs:///shared"}
    )
    assert shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


@pytest.mark.parametrize("max_listed", [1000, 1], ids=["listed", "joined"])
def test_known_keys_match_exactly(spark, tmp_path, monkeypatch, max_listed):
    monkeypatch.setattr(master, "MAX_LISTED_KEYS", max_listed)
    orders = [
        order(f"O{n}", plant_id=plant)
        for n, plant in enumerate(["007", "7", "IDLE", "P1 ", None])
    ]
    extracts = read_extracts(spark, write_sources(tmp_path, *orders))
    flagged_df = extracts.master.mark_known(extracts[RAW_ORDERS], PLANTS, "known")
    assert [is_known for _, is_known in values(flagged_df, "order_id", "known")] == [
        True,
        False,
        True,
        False,
        False,
    ]


# Synthetic strings: every sequence of up to three characters that CSV readers and writers treat specially.
EDGE_CASE_STRINGS = ["007", "null", "\\N", "NaN", "日本", "﻿é"] + [
    "".join(characters)
    for length in range(4)
    for characters in itertools.product('a ,"\\\n\r\t#', repeat=length)
]


def test_validation_ingests_compatible_deliveries_and_records_rejections(
    spark, tmp_path
):
    raw_dir = write_sources(
        tmp_path / "raw", order("O1"), order("O1"), order("O2", qty_ordered=None)
    )
    orders_df = read_extracts(spark, raw_dir)[RAW_ORDERS]
    wrong_type_df = orders_df.withColumn(
        "order_date_day", col("order_date_day").cast("bigint")
    )
    inbox_dir = tmp_path / "inbox"
    landing_dir = str(tmp_path / "landing")
    parts_by_delivery = {
        "wider": [
            orders_df.select(lit("x").alias("remark"), *reversed(orders_df.columns))
        ],
        "narrower": [orders_df.drop("plant_id", "qty_ordered")],
        "retyped": [wrong_type_df],
        "partly_retyped": [orders_df, wrong_type_df],
        "partly_narrower": [orders_df, orders_df.drop("qty_ordered")],
    }
    for name, parts in parts_by_delivery.items():
        for part_df in parts:
            part_df.write.mode("append").parquet(str(inbox_dir / name))
    # Intentionally not a valid Parquet file.
    (inbox_dir / "garbled").write_text("made up for the test")
    (inbox_dir / "50% empty").mkdir()
    orders_df.write.parquet(str(inbox_dir / "z odd %20 name"))

    validation_df = gate_delivery_folder(
        spark, str(inbox_dir), "raw_orders", landing_dir
    )

    reasons = dict(values(validation_df, "delivery", "reason"))
    assert (reasons["wider"], reasons["narrower"]) == (None, "missing")
    assert reasons["retyped"] == "declared as int, delivered as bigint"
    assert reasons["garbled"].startswith("unreadable")
    assert values(delivery_report(spark, RAW_ORDERS, landing_dir, "qty_ordered")) == [
        ("50% empty", False, None, 0, 0),
        ("garbled", False, None, 0, 0),
        ("narrower", False, "plant_id", 0, 0),
        ("partly_narrower", False, "qty_ordered", 0, 0),
        ("partly_retyped", False, "order_date_day", 0, 0),
        ("retyped", False, "order_date_day", 0, 0),
        ("wider", True, None, 3, 20),
        ("z odd %20 name", True, None, 3, 20),
    ]
    assert values(read_extracts(spark, landing_dir)[RAW_ORDERS]) == values(
        orders_df.union(orders_df)
    )
    with pytest.raises(ValueError, match="already has raw_orders"):
        gate_delivery_folder(spark, str(inbox_dir), "raw_orders", raw_dir)


def test_validation_rejects_empty_and_missing_files_and_supports_reruns(
    spark, tmp_path
):
    orders_df = read_extracts(spark, write_sources(tmp_path / "raw", order("O1")))[
        RAW_ORDERS
    ]
    inbox_dir = tmp_path / "inbox"
    landing_dir = str(tmp_path / "landing")
    for name in ("first", "cut off"):
        orders_df.write.parquet(str(inbox_dir / name))
    # Simulate a transfer that failed before writing any bytes.
    (inbox_dir / "cut off/part-00001.parquet").touch()
    with stopping_after(deliveries, "judge_deliveries"), pytest.raises(
        SimulatedFailure
    ):
        gate_delivery_folder(spark, str(inbox_dir), "raw_orders", landing_dir)
    validation_df = gate_delivery_folder(
        spark, str(inbox_dir), "raw_orders", landing_dir
    )
    assert values(validation_df, "delivery", "reason") == [
        ("cut off", "empty files: 1"),
        ("first", None),
    ]
    ingested_files = data_files(f"{landing_dir}/raw_orders.parquet")

    orders_df.write.mode("overwrite").parquet(str(inbox_dir / "cut off"))
    gate_delivery_folder(spark, str(inbox_dir), "raw_orders", landing_dir)
    assert (
        values(
            delivery_report(spark, RAW_ORDERS, landing_dir, "qty_ordered"),
            "accepted",
            "n_landed",
        )
        == [(True, 1)] * 2
    )
    assert (
        ingested_files
        and ingested_files.items()
        <= data_files(f"{landing_dir}/raw_orders.parquet").items()
    )
    assert deliveries._first_schema_mismatch(
        f"file://{tmp_path}/gone.parquet", RAW_ORDERS.fields
    )[2].startswith("unreadable")


def test_master_data_json_import_is_all_or_nothing(spark, tmp_path):
    json_path = tmp_path / "master.json"
    raw_dir = tmp_path / "raw"

    def import_tables(**tables):
        json_path.write_text(json.dumps(tables, indent=2))
        return values(master.import_master_data(spark, str(json_path), str(raw_dir)))

    plants = [{"plant_id": "007", "name": "Annex", "region": "West"}]
    role = {"principal": "south", "business_unit": "Unit S"}
    for invalid_roles in (
        [role, {**role, "business_unit": "Unit N"}],
        [{"principal": "south"}],
    ):
        with pytest.raises(CheckFailed, match="south"):
            import_tables(ref_plants=plants, ref_role_units=invalid_roles)
    assert not raw_dir.exists()

    assert import_tables(ref_plants=plants) == [("ref_plants", 1)]
    with pytest.raises(ValueError, match="already has ref_plants"):
        import_tables(ref_plants=[], ref_role_units=[role])
    master_data = master.MasterData(spark, str(raw_dir))
    assert (
        values(master_data[PLANTS]) == [("007", "Annex", "West")]
        and ROLE_UNITS not in master_data
    )
