"""Test operators against brute-force results, using groups that span multiple tasks."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lotline.operators import joins
from lotline.operators.components import component_roots
from lotline.operators.current import latest_rows, latest_row_aggregate, nan_as_null
from lotline.operators.ordered import (
    SLICE,
    fill_forward,
    running_sum,
    running_sum_per_id,
    assign_ordered_slices,
)
from lotline.operators.quantiles import exact_percentiles
from lotline.operators.reshape import subtotals
from lotline.operators.sampling import stratified_sample
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location
from lotline.sources.scratch import shared_root
from lotline.sources.tables import RAW_SHIPMENTS, Table
from tests.comparing import values
from tests.samples import NAN

pytestmark = pytest.mark.usefixtures("as_on_large_data")

GROUPED_SCHEMA = "name string, place int, amount bigint"


def generate_skewed_rows(amounts):
    rng = random.Random(1)
    names = ["hot"] * 8 + [None] * 3 + list("abcde")
    return [
        (rng.choice(names), position, rng.choice(amounts)) for position in range(600)
    ]


def group_rows_by_name(rows):
    return {
        name: [row for row in rows if row[0] == name]
        for name in {row[0] for row in rows}
    }


def test_latest_row_breaks_ties_by_smallest_value_with_nulls_last(spark):
    rows = [
        ("corrected", 1.0, 2.0, 5, 10),
        ("corrected", None, None, None, 11),
        ("tied", NAN, 1.0, 1, 10),
        ("tied", 9.0, None, 2, 10),
        ("tied", 9.0, 8.0, 3, 10),
        ("nan_is_null", NAN, 1.0, 1, 10),
        ("nan_is_null", None, 0.5, 2, 10),
    ]
    expected = [
        ("corrected", None, None, None, 11),
        ("nan_is_null", None, 0.5, 2, 10),
        ("tied", 9.0, 8.0, 3, 10),
    ]
    for variant in (rows, rows[::-1] * 2):
        shipments_df = literal_rows(spark, variant, RAW_SHIPMENTS.ddl)
        assert values(latest_rows(shipments_df, RAW_SHIPMENTS)) == expected
        aggregated_df = (
            nan_as_null(shipments_df, RAW_SHIPMENTS)
            .groupBy("order_id")
            .agg(latest_row_aggregate(RAW_SHIPMENTS).alias("row"))
        )
        assert values(aggregated_df, "order_id", "row.*") == expected


def test_ordered_slices_split_skewed_group_in_sort_order(spark):
    sliced_df = assign_ordered_slices(
        literal_rows(spark, generate_skewed_rows([1]), GROUPED_SCHEMA),
        ["name"],
        ["place"],
    )
    slice_ids = [
        slice_id
        for _, slice_id in values(sliced_df.filter("name = 'hot'"), "place", SLICE)
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(slice_ids) / 2


def test_running_sum_and_total(spark):
    rows = generate_skewed_rows([-3, 0, 1, 40])
    result_df = running_sum(
        literal_rows(spark, rows, GROUPED_SCHEMA),
        ["name"],
        [desc("place")],
        "amount",
        "so_far",
        "total",
    )
    expected = []
    for group in group_rows_by_name(rows).values():
        sums = list(itertools.accumulate(amount for *_, amount in reversed(group)))
        expected += [
            (position, cumulative_sum, sums[-1])
            for (_, position, _), cumulative_sum in zip(
                reversed(group), sums, strict=True
            )
        ]
    assert values(result_df, "place", "so_far", "total") == sorted(expected)


@pytest.mark.parametrize(
    "n_partitions", ["1", "8"], ids=["no large id", "a large id and a large null"]
)
def test_running_sum_per_id(spark, configure, n_partitions):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    rows = generate_skewed_rows([-3, 0, 1, 40])
    expected = []
    for group in group_rows_by_name(rows).values():
        _, positions, amounts = zip(*group, strict=True)
        expected += zip(positions, itertools.accumulate(amounts), strict=True)
    result_df = running_sum_per_id(
        literal_rows(spark, rows, GROUPED_SCHEMA), "name", ["place"], "amount", "so_far"
    )
    assert values(result_df, "place", "so_far") == sorted(expected)


def test_fill_forward_across_all_null_slices(spark):
    rows = generate_skewed_rows([None] * 300 + [1, 2, 3, 4])
    expected = []
    for group in group_rows_by_name(rows).values():
        filled = itertools.accumulate(
            (amount for *_, amount in group),
            lambda previous, amount: amount or previous,
        )
        expected += [
            (position, amount)
            for (_, position, _), amount in zip(group, filled, strict=True)
        ]
    result_df = fill_forward(
        literal_rows(spark, rows, GROUPED_SCHEMA), ["name"], ["place"], ["amount"]
    )
    assert values(result_df, "place", "amount") == sorted(expected)


def test_exact_percentiles(spark):
    rows = generate_skewed_rows([None, *range(150)])
    result_df = exact_percentiles(
        literal_rows(spark, rows, GROUPED_SCHEMA),
        ["name"],
        "amount",
        {"p50": 50, "p99": 99},
    )
    expected = set()
    for name, group in group_rows_by_name(rows).items():
        amounts = sorted(amount for *_, amount in group if amount is not None)
        percentiles = (
            amounts[math.ceil(len(amounts) * percent / 100) - 1] for percent in (50, 99)
        )
        expected.add((name, len(amounts), *percentiles))
    assert set(values(result_df)) == expected


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((400, leaf) for leaf in range(300, 400)),
        (999, 999),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    shared_dir = Location(spark, shared_root(spark))
    n_entries_before = len(shared_dir.names())
    assert (
        values(
            component_roots(literal_rows(spark, edges, "a int, b int"), "a", "b"),
            "node",
            "root",
        )
        == expected
    )
    assert len(shared_dir.names()) == n_entries_before + 1


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id < 7, 'small', if(id >= 1000, 'large', NULL)) AS name"
    )
    sampled_rows = values(
        stratified_sample(df, ["name"], "id", 400, seed=1), "name", "id", "stratum_rows"
    )
    stratum_counts = Counter((name, size) for name, _, size in sampled_rows)
    assert stratum_counts == {("small", 7): 7, (None, 993): 400, ("large", 19_000): 400}
    assert (
        160
        < sum(name == "large" and key < 10_500 for name, key, _ in sampled_rows)
        < 240
    )
    keys = sorted(key for _, key, _ in sampled_rows)
    assert (
        values(stratified_sample(df.repartition(3), ["name"], "id", 400, seed=1), "id")
        == keys
    )
    assert values(stratified_sample(df, ["name"], "id", 400, seed=2), "id") != keys


def test_subtotals_distinguish_null_group_from_grand_total(spark):
    df = literal_rows(spark, [("a", 1, 5), (None, 1, 7)], GROUPED_SCHEMA)
    subtotals_df = subtotals(df, {"all": [], "by_name": ["name"]}, F.sum("amount"))
    assert values(subtotals_df) == [
        ("all", None, 12),
        ("by_name", None, 7),
        ("by_name", "a", 5),
    ]


def test_master_data_is_broadcast_only_within_size_limit(spark, monkeypatch):
    df = spark.range(100).selectExpr("id", "int(id % 3) AS kind")
    lookup_df = literal_rows(
        spark, [(0, "zero"), (1, "one")], "kind bigint, label string"
    )

    def run_lookup():
        result_df = joins.lookup_small(df, lookup_df, "kind", "left")
        return (
            values(result_df, "id", "label"),
            "Broadcast" in result_df._jdf.queryExecution().executedPlan().toString(),
        )

    labels, is_broadcast = run_lookup()
    assert is_broadcast
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1)
    assert run_lookup() == (labels, False)
