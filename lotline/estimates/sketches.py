"""Distinct counts, quantiles and heavy hitters from Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from lotline.layers.lake import open_star
from lotline.measures.definitions import measures, measures_from_totals
from lotline.operators.reshape import subtotals
from lotline.sources.scratch import stage
from lotline.sources.storage import save_result

# 2**14 registers: at most 16 kB per sketch, with a standard error of about 0.8%.
LOG2_REGISTERS = 14
# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
FREQUENT_SHARE = 0.001

_CUSTOMER_LEVELS = {
    "plant_month": ["plant_id", "month_index"],
    "plant": ["plant_id"],
    "month": ["month_index"],
    "total": [],
}
_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def build_customer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per plant and month.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return lines.groupBy("plant_id", "month_index").agg(
        *measures("n_order_lines"),
        hll_sketch_agg(xxhash64("customer_id"), LOG2_REGISTERS).alias("customers"),
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at each subtotal level by merging sketches, as distinct counts are not additive."""
    estimate = hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers")
    return subtotals(
        sketches, _CUSTOMER_LEVELS, *measures_from_totals("n_order_lines"), estimate
    )


def estimate_lateness_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of delivery day minus promised day for shipped lines. Early deliveries are negative."""
    lateness = lines.filter("shipped").selectExpr(
        "plant_id", "delivery_date_day - promised_date_day AS days"
    )
    quantiles = (
        lateness.filter("days IS NOT NULL")
        .rollup("plant_id")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(
                "days", list(_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    )
    return quantiles.selectExpr("plant_id", "n_values", *quantile_exprs)


def find_frequent_misses(lines: DataFrame, share: float) -> DataFrame:
    """Find every customer-product pair with at least ``share`` of all OTIF misses, using one sketch per product.

    A frequent-items sketch never underestimates. At this size it overestimates by less than a quarter
    of ``share``, so no pair below three quarters of ``share`` is reported.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(12 / share)
    per_product = stage(
        lines.filter("NOT otif")
        .groupBy("product_id")
        .agg(
            count("*").alias("n_misses"),
            expr(f"approx_top_k(customer_id, {top_k}, {max_tracked}) AS top"),
        )
    )
    pairs = per_product.withColumn(
        "total_misses", per_product.agg(F.sum("n_misses")).scalar()
    ).selectExpr(
        "inline(top) AS (customer_id, approx_misses)", "product_id", "total_misses"
    )
    frequent_pairs = pairs.filter(f"approx_misses >= {share}BD * total_misses")
    return frequent_pairs.select(
        "customer_id", "product_id", "approx_misses", "total_misses"
    )


def approx_active_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save customer sketches per plant and month, and estimate distinct customers for all subtotals."""
    sketches = build_customer_sketches(open_star(spark, source_dir).lines)
    return estimate_active_customers(
        save_result(sketches, "customer_summaries", output_dir)
    )


def approx_lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and tail delivery lateness per plant and overall (the row with a null plant)."""
    return estimate_lateness_quantiles(open_star(spark, source_dir).lines)


def approx_frequent_misses(
    spark: SparkSession, source_dir: str, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find the customer-product pairs with the most OTIF misses, without counting every pair."""
    return find_frequent_misses(open_star(spark, source_dir).lines, share)
