"""Check that row count reconciliation bounds the rows per task, regardless of table size or key skew."""

import pytest

from lotline.layers.silver import conform, write_silver
from lotline.layers.star import FACTS
from lotline.operators import counting
from lotline.quality.accounting import reconcile_row_counts
from lotline.sources.extracts import read_extracts
from lotline.sources.tables import DIM_CUSTOMER
from tests.comparing import values
from tests.samples import (
    NAN,
    make_batch_rows,
    make_customer_rows,
    make_order_line_rows,
    order,
    shipment,
    write_sources,
)
from tests.shuffles import iter_executed_operators, count_shuffled_rows

N_LINES = 300
N_HOT_KEY_ROWS = 600


@pytest.fixture(autouse=True)
def more_orders_than_fit_a_task(monkeypatch):
    monkeypatch.setattr(counting, "ROWS_PER_TASK", 200)


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    """Build source, bronze and silver with a hot key of duplicates and corrections, plus null keys and values."""
    rows = [
        make_batch_rows() + make_customer_rows(),
        *(make_order_line_rows(f"O{n}") for n in range(N_LINES)),
        *(order("O0", extract_day=41 + n % 3) for n in range(N_HOT_KEY_ROWS)),
        order(None) * 2 + order(None, customer_id=None) + order("", plant_id=None) * 2,
        shipment("O1", ship_date_day=NAN) + shipment("O1", ship_date_day=None),
    ]
    source = read_extracts(spark, write_sources(tmp_path_factory.mktemp("raw"), *rows))
    return (
        source,
        source,
        write_silver(
            conform(source),
            str(tmp_path_factory.mktemp("silver")),
            [*FACTS, DIM_CUSTOMER],
        ),
    )


@pytest.mark.parametrize(
    "rows_per_task",
    [10_000, 100, 2],
    ids=["no hot key", "one hot key", "null is hot too"],
)
def test_duplicates_nulls_and_hot_keys_are_counted_exactly(
    layers, monkeypatch, rows_per_task
):
    monkeypatch.setattr(counting, "WIDE_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(counting, "_MAX_STREAMED_PARTITIONS", 5)
    assert values(reconcile_row_counts(*layers)) == [
        ("raw_batches", 1, 0, 0, 0, 1, 1, 1),
        ("raw_customers", 1, 0, 0, 0, 1, 1, 1),
        ("raw_order_batch_link", 300, 0, 0, 0, 300, 300, 300),
        ("raw_orders", 905, 599, 4, 2, 300, 300, 905),
        ("raw_shipments", 302, 1, 1, 0, 300, 300, 302),
    ]


def test_orders_skip_map_side_aggregation_and_each_row_is_shuffled_once(layers):
    aggregates = [
        node
        for node in iter_executed_operators(reconcile_row_counts(*layers))
        if node.nodeName() == "HashAggregate"
    ]
    child_plans = [
        node.child().treeString()
        for node in aggregates
        if "order_id" in list(node.schema().fieldNames())
    ]
    assert child_plans and not any(
        "FileScan" in plan.partition("QueryStage")[0] for plan in child_plans
    )
    n_bronze = 3 * N_LINES + N_HOT_KEY_ROWS + 7
    n_silver = N_LINES
    assert (
        count_shuffled_rows(reconcile_row_counts(*layers), "order_id")
        == n_bronze + n_silver
    )


def test_hot_key_is_pre_aggregated_before_shuffle(layers, monkeypatch):
    monkeypatch.setattr(counting, "WIDE_ROWS_PER_TASK", 100)
    assert (
        count_shuffled_rows(reconcile_row_counts(*layers), "qty_ordered") < N_LINES + 10
    )


def test_partitions_scale_with_row_count_and_exclude_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(counting, "WIDE_ROWS_PER_TASK", 100)
    for n_rows in (5_000, 60_000):
        df = spark.range(n_rows).selectExpr("if(id % 5 = 0, 'hot', string(id)) AS key")
        partitioned_df, hot_df = counting.KeyDistribution([df], "key").parts(df)
        partition_sizes = values(
            partitioned_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
        assert (
            max(partition_sizes) < 250
            and sum(partition_sizes) + hot_df.count() == n_rows
        )
