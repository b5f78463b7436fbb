"""Test the execution plan properties that jobs need to scale to 1000x the data volume."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from lotline.layers.gold import derive_gold, promote, read_gold
from lotline.measures.request import measure_request
from lotline.operators.key_ranges import KeySet
from lotline.sources.extracts import read_extracts
from lotline.sources.literals import literal_rows
from lotline.sources.storage import StoredTable
from lotline.sources.tables import (
    ORDER_KEYED_TABLES,
    RAW_BATCHES,
    RAW_CUSTOMERS,
    RAW_LINKS,
    RAW_TABLES,
    Table,
)
from tests.comparing import values
from tests.samples import VALID_VALUES

N_LINES = 90_000
N_PARTNERS = 3_000


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def in_miniature(configure):
    """Scale Spark's size thresholds down to the test data. The skew factor (5x the median) is unchanged."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture
def lopsided(spark, empty_dir):
    """Return valid synthetic extracts, skewed so one customer and one batch each have a third of the order lines."""

    def generate_table_df(table: Table) -> DataFrame:
        is_dimension = table in (RAW_BATCHES, RAW_CUSTOMERS)
        key_exprs = {"order_id": "string(id)"}
        for index, key in enumerate(["customer_id", "batch_id"]):
            key_exprs[key] = (
                "string(id)"
                if is_dimension
                else f"string(if(id % 3 = {index}, 0, id % {N_PARTNERS}))"
            )
        columns = (
            (expr(key_exprs[name]) if name in key_exprs else lit(VALID_VALUES[name]))
            .cast(data_type)
            .alias(name)
            for name, data_type in table.fields.items()
        )
        return spark.range(
            N_PARTNERS if is_dimension else N_LINES, numPartitions=4
        ).select(*columns)

    return read_extracts(spark, empty_dir).replace(
        {table: generate_table_df(table) for table in RAW_TABLES}
    )


def test_skew_joins_split_hot_batch_and_customer_despite_downstream_group_by(
    lopsided, in_miniature
):
    customer_stats_df = (
        derive_gold(lopsided)
        .lines.groupBy("customer_id")
        .agg(count("*"), F.max("order_id"))
    )
    assert (
        len(re.findall(r"Join\(skew=true\)", get_executed_plan(customer_stats_df))) == 2
    )
    assert sum(n_lines for _, n_lines, _ in customer_stats_df.collect()) == N_LINES


def test_order_keyed_tables_are_partially_deduplicated_before_single_shuffle(
    spark, dirty_dir, as_on_large_data
):
    plan = get_executed_plan(
        read_extracts(spark, dirty_dir).current_joined(*ORDER_KEYED_TABLES)
    )
    assert (
        plan.count("Exchange")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan))
        == 3
    )
    assert plan.count(" Sort [") == 6


def test_key_filter_avoids_shuffling_all_rows_of_hot_key(
    spark, empty_dir, in_miniature, at_either_size
):
    links_df = spark.range(3_000, numPartitions=4).selectExpr(
        "if(id % 30 = 1, string(id), 'hot') AS order_id",
        "string(id) AS batch_id",
        "int(id) AS extract_day",
    )
    keys = KeySet(
        literal_rows(spark, [("hot",), ("31",), ("absent",)], "order_id string")
    )
    filtered_extracts = (
        read_extracts(spark, empty_dir)
        .replace({RAW_LINKS: links_df})
        .restricted_to(keys, RAW_LINKS)
    )
    latest_df = filtered_extracts.current(RAW_LINKS)
    assert values(latest_df) == [("31", "31", 31), ("hot", "2999", 2999)]
    pre_shuffle_plan = (
        get_executed_plan(latest_df)
        .partition("Range (")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_write_parallelism_scales_with_month_partition_size(
    spark, tmp_path, in_miniature
):
    monthly_table = Table(
        "monthly", {"name": "string", "month_index": "int"}, partition="month_index"
    )
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS name", "int(id % 99 = 0) AS month_index"
    )
    stored_table = StoredTable(spark, monthly_table, str(tmp_path)).overwrite(df)
    assert len(stored_table.read_partitions([0]).inputFiles()) == 8
    assert len(stored_table.read_partitions([1]).inputFiles()) == 1
