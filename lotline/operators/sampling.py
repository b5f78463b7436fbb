"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from lotline.operators.joins import broadcast_if_small, join_null_safe
from lotline.sources.scratch import stage

# The probability of getting fewer candidates than the sample size is below exp(-_SAFETY_MARGIN).
_SAFETY_MARGIN = 50


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller one, and add the stratum size as ``stratum_rows``.

    Each row is scored by hashing its unique ``key``, and the lowest scores are selected. The sample
    therefore depends only on the seed and the data, not on partitioning or task retries. Only a small
    set of low-scoring candidates is shuffled and ranked, regardless of stratum size (Meng, "Scalable
    Simple Random Sampling and Stratified Sampling", 2013).
    """
    expected_candidates = (
        size + _SAFETY_MARGIN + math.sqrt(_SAFETY_MARGIN**2 + 2 * _SAFETY_MARGIN * size)
    )
    stratum_sizes = stage(df.groupBy(*strata).agg(count("*").alias("stratum_rows")))
    score = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
    candidates = (
        join_null_safe(df, broadcast_if_small(stratum_sizes), strata, "inner")
        .withColumn("_ticket", score)
        .filter(col("_ticket") * col("stratum_rows") < expected_candidates)
    )
    rank = row_number().over(Window.partitionBy(*strata).orderBy("_ticket", key))
    return (
        candidates.withColumn("_place", rank)
        .filter(col("_place") <= size)
        .drop("_ticket", "_place")
    )
