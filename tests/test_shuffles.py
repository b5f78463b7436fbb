"""Test that joins avoid shuffling most rows even when key sets and customer tables are too large to broadcast."""

import pytest

from lotline.operators import bloom
from lotline.operators.bloom import bloom_lookup
from lotline.operators.key_ranges import keys_of
from lotline.sources.tables import Table
from tests.comparing import values
from tests.shuffles import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("beyond_all_size_checks")


@pytest.mark.parametrize("is_overfull", [False, True])
def test_bloom_lookup_matches_left_join(spark, monkeypatch, is_overfull):
    if is_overfull:
        monkeypatch.setattr(bloom, "MAX_BLOCKS", 30)
    unit_expr = "CASE WHEN id % 100 = 0 THEN string(id) WHEN id % 3 > 0 THEN string(id % 3) END AS unit"
    lookup_df = (
        spark.range(3000)
        .union(spark.range(5))
        .selectExpr("string(id) AS key", unit_expr, "id % 2 = 0 AS is_even")
    )
    df = spark.range(9000).selectExpr(
        "id", "if(id % 90 = 0, NULL, string(id % 3300)) AS key"
    )
    result_df = bloom_lookup(df, lookup_df, "key")
    assert values(result_df) == values(
        df.join(lookup_df, "key", "left"), *result_df.columns
    )
    assert (count_shuffled_rows(result_df, "id") > 450) == is_overfull
    assert bloom_lookup(df.limit(0), lookup_df, "key").isEmpty()


def test_filtering_by_sparse_keys_shuffles_few_unmatched_rows(spark):
    df = spark.range(5000).selectExpr("md5(string(id)) AS key", "id")
    with keys_of(df.filter("id < 250"), "key") as keys:
        assert values(keys.pick(df), "id") == list(range(250))
        assert count_shuffled_rows(keys.pick(df), "id") < 400
