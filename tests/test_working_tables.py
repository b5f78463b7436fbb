"""Test that merge filters and indexes keep their size and build cost to a minimum."""

from lotline.operators.bloom import BloomFilter
from tests.comparing import values
from tests.shuffles import count_shuffled_rows


def test_bloom_filter_is_not_shuffled_once_per_input_partition(spark):
    captured_dfs = []
    BloomFilter(spark.range(16_000, numPartitions=10), ["id"], captured_dfs.append)
    (blocks_df,) = captured_dfs
    assert count_shuffled_rows(blocks_df) <= blocks_df.count()
