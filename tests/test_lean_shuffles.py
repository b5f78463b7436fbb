"""Check that the extract-to-gold pipeline avoids unnecessary shuffles of keys and rows."""

import pytest

from lotline.operators import bloom, joins, slices
from lotline.operators.bloom import bloom_lookup
from lotline.operators.current import join_latest_rows
from lotline.sources.scratch import stage
from lotline.sources.tables import RAW_LINKS, Table
from tests.comparing import values
from tests.shuffles import iter_executed_operators, count_shuffled_rows

AMOUNTS = Table(
    "amounts", {"order_id": "string", "amount": "bigint", "extract_day": "int"}
)


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 30])
def test_bloom_lookup_avoids_shuffle_when_unresolved_keys_fit_broadcast(
    spark, as_on_large_data, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    unit_expr = "CASE WHEN id % 100 = 0 THEN string(id) WHEN id % 3 > 0 THEN string(id % 3) END AS unit"
    lookup_df = (
        spark.range(3000)
        .union(spark.range(5))
        .selectExpr("string(id) AS key", unit_expr, "id % 2 = 0 AS is_even")
    )
    fact_df = spark.range(9000).selectExpr(
        "id", "if(id % 90 = 0, NULL, string(id % 3300)) AS key"
    )
    expected = values(
        fact_df.join(lookup_df, "key", "left"), "id", "key", "unit", "is_even"
    )
    result_df = bloom_lookup(fact_df, lookup_df, "key")
    assert values(result_df) == expected
    assert count_shuffled_rows(result_df, "id") == 0
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    result_df = bloom_lookup(fact_df, lookup_df, "key")
    assert values(result_df) == expected
    assert count_shuffled_rows(result_df, "id") > 0


def test_bloom_lookup_does_not_shuffle_each_key_once_per_input_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(slices, "DISTINCT_ROWS", 10_000, raising=False)
    n_partitions = 8 * max(spark.sparkContext.defaultParallelism, 4)
    staged_dfs = []
    fact_df = spark.range(500 * n_partitions, numPartitions=n_partitions).selectExpr(
        "nullif(string(id % 500), '7') AS key"
    )
    lookup_df = spark.range(450).selectExpr("string(id) AS key", "id % 3 AS unit")

    def record_and_stage(df):
        staged_dfs.append(df)
        return stage(df)

    result_df = bloom_lookup(fact_df, lookup_df, "key", record_and_stage)
    assert sorted(result_df.collect(), key=str) == sorted(
        fact_df.join(lookup_df, "key", "left").collect(), key=str
    )
    assert (
        count_shuffled_rows(staged_dfs[0]) - count_shuffled_rows(staged_dfs[0], "unit")
        <= fact_df.count() / 8
    )


def test_join_key_is_not_duplicated_in_shuffled_rows(spark):
    amounts_df = spark.range(100, numPartitions=2).selectExpr(
        "lpad(id, 16, 0) order_id", "id amount", "id extract_day"
    )
    operators = iter_executed_operators(join_latest_rows({AMOUNTS: amounts_df}, "left"))
    (exchange,) = (node for node in operators if node.nodeName() == "Exchange")
    # In addition to string data, an UnsafeRow uses 8 bytes per field and 8 bytes for the null bitmap.
    string_bytes_per_row = exchange.metrics().apply("dataSize").value() / 100 - 8 * (
        exchange.schema().size() + 1
    )
    assert string_bytes_per_row == 16


@pytest.mark.parametrize("how", ["left", "full"])
def test_join_preserves_key_bytes(spark, how):
    # Synthetic keys: short IDs, IDs with a shared prefix or suffix, and deliberately invalid UTF-8.
    string_keys = [
        "",
        " ",
        "1",
        "12345678",
        "012345678",
        "A-12345678",
        "B-12345678",
        "A-12345679",
        "€€€€",
        "ü" * 9,
    ]
    keys = [
        *(key.encode() for key in string_keys),
        b"A\xe2",
        b"\xf0",
        b"\xff\xfe123456789\xf0\x9f",
        None,
    ]
    keys_df = spark.createDataFrame(list(enumerate(keys)), "at int, key binary")
    amounts_df = keys_df.filter("at != 2").selectExpr(
        "string(key) order_id", "at amount", "explode(array(1, 2)) extract_day"
    )
    links_df = keys_df.filter("at != 5").selectExpr(
        "string(key) order_id", "string(at) batch_id", "1 extract_day"
    )
    joined_df = join_latest_rows({AMOUNTS: amounts_df, RAW_LINKS: links_df}, how)
    expected = [
        (key.hex(), None if index == 2 else index, None if index == 5 else str(index))
        for index, key in enumerate(keys)
        if key is not None and (index != 2 or how == "full")
    ]
    actual = joined_df.selectExpr(
        "lower(hex(order_id))", "amount", "batch_id"
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
