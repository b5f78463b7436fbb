"""Rolling OTIF trends and mix/rate decomposition of month-over-month changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead, least

from lotline.layers.lake import open_star
from lotline.layers.star import LINES
from lotline.measures.definitions import (
    measures,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.keys import window_by

TRAILING_DAYS = 90

_PLANT_PRODUCT_KEYS = ["plant_id", "product_id"]
_ROLLING_TOTALS = ("n_order_lines", "n_otif", "qty_ordered", "qty_shipped")


def compute_trailing_service(lines: DataFrame, window_days: int) -> DataFrame:
    """Compute service measures per plant and product over the ``window_days`` ending on each order day.

    Distinct customers are counted without collecting a set per window. Each customer order day emits a
    +1 delta, then a -1 at the customer's next order or when the day leaves the window, whichever comes
    first. The running sum of these deltas is the exact distinct count.
    """
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    customer_days = (
        lines.filter("order_date_day IS NOT NULL")
        .groupBy(
            *_PLANT_PRODUCT_KEYS,
            "customer_id",
            expr("bigint(order_date_day) AS ordered_on"),
        )
        .agg(*total_aggregates(LINES, *_ROLLING_TOTALS))
    )
    next_order_day = lead("ordered_on").over(
        window_by(*_PLANT_PRODUCT_KEYS, "customer_id").orderBy("ordered_on")
    )
    daily_totals = (
        customer_days.withColumn(
            "counted_until", least(next_order_day, col("ordered_on") + window_days)
        )
        .selectExpr("*", "stack(2, ordered_on, 1, counted_until, -1) AS (day, step)")
        .groupBy(*_PLANT_PRODUCT_KEYS, "day")
        .agg(
            F.sum("step").alias("step"),
            *(
                expr(f"sum({name}) FILTER (WHERE step > 0) AS {name}")
                for name in _ROLLING_TOTALS
            ),
        )
    )
    day_window = Window.partitionBy(*_PLANT_PRODUCT_KEYS).orderBy("day")
    rolling_sums = {
        name: F.sum(name).over(day_window.rangeBetween(1 - window_days, 0))
        for name in _ROLLING_TOTALS
    }
    rolling_totals = daily_totals.withColumns(
        {
            "has_orders": isnotnull("n_order_lines"),
            "n_customers": F.sum("step").over(day_window),
            **rolling_sums,
        }
    )
    return (
        rolling_totals.filter("has_orders")
        .groupBy(*_PLANT_PRODUCT_KEYS, expr("int(day) AS order_date_day"))
        .agg(
            *measures_from_totals("n_order_lines"),
            F.max("n_customers").alias("n_customers"),
            *measures_from_totals("otif_pct", "order_fill_rate_pct"),
        )
    )


def compute_mix_and_rate_effects(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month OTIF change into mix and rate effects per plant and product.

    Effects are in percentage points. A pair missing from one month gets weight 0 and the other month's
    rate, so its entry or exit is attributed entirely to mix.
    """
    month_window = Window.partitionBy("month_index")
    monthly_rates = (
        lines.filter("month_index IS NOT NULL")
        .groupBy("month_index", *_PLANT_PRODUCT_KEYS)
        .agg(*measures("n_order_lines", "otif_pct"))
        .withColumn(
            "weight", col("n_order_lines") / F.sum("n_order_lines").over(month_window)
        )
    )
    month_pairs = (
        monthly_rates.selectExpr(
            *_PLANT_PRODUCT_KEYS,
            "weight",
            "otif_pct",
            "stack(2, month_index, true, month_index + 1, false) AS (month_index, later)",
        )
        .groupBy("month_index", *_PLANT_PRODUCT_KEYS)
        .agg(
            expr("sum(if(later, 0, weight)) AS weight_before"),
            expr("sum(if(later, weight, 0)) AS weight_after"),
            expr("min_by(otif_pct, later) AS rate_before"),
            expr("max_by(otif_pct, later) AS rate_after"),
        )
    )
    has_both_months = (
        least(
            F.max("weight_before").over(month_window),
            F.max("weight_after").over(month_window),
        )
        > 0
    )
    return (
        month_pairs.withColumn("comparable", has_both_months)
        .filter("comparable")
        .selectExpr(
            "month_index",
            *_PLANT_PRODUCT_KEYS,
            "(weight_after - weight_before) * rate_before AS mix_points",
            "weight_after * (rate_after - rate_before) AS rate_points",
        )
    )


def otif_rolling_trend(
    spark: SparkSession, source_dir: str, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Report rolling OTIF, fill rate and distinct customers per plant, product and order day."""
    return compute_trailing_service(open_star(spark, source_dir).lines, window_days)


def otif_mix_rate_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each month's change in OTIF into shifts of plant and product mix and changes in performance."""
    return compute_mix_and_rate_effects(open_star(spark, source_dir).lines)
