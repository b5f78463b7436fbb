"""Check that sketches, samples and confidence intervals stay within their stated error bounds."""

import numpy as np
import pytest

from lotline.estimates.intervals import otif_confidence_intervals
from lotline.estimates.preview import sampled_kpi_preview
from lotline.estimates.sketches import (
    approx_active_customers,
    approx_frequent_misses,
    approx_lateness_quantiles,
    find_frequent_misses,
)
from tests.comparing import values


def assert_finds_frequent_pairs(result_df, lines_pdf):
    exact_counts = (
        lines_pdf[~lines_pdf["otif"]].groupby(["customer_id", "product_id"]).size()
    )
    total_misses = exact_counts.sum()
    estimates = {(row.customer_id, row.product_id): row for row in result_df.collect()}
    assert (
        set()
        < set(exact_counts[exact_counts >= 0.001 * total_misses].index)
        <= estimates.keys()
    )
    for pair, row in estimates.items():
        assert exact_counts[pair] >= 0.0005 * total_misses
        assert abs(row.approx_misses - exact_counts[pair]) <= 0.0005 * total_misses
        assert row.total_misses == total_misses


def test_finds_frequent_misses_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(600_000).selectExpr(
        """CASE WHEN id % 1000 < 30 THEN concat('at the threshold ', id % 1000)
                WHEN id % 2500 = 99 THEN 'below half of it' ELSE string(id) END AS customer_id""",
        "'A' AS product_id",
        "false AS otif",
    )
    assert_finds_frequent_pairs(
        find_frequent_misses(lines_df, 0.001), lines_df.toPandas()
    )
