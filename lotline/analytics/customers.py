"""Service levels per customer. The data may be skewed: one wholesaler can account for a large share of all lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, last, struct, when

from lotline.layers.history import build_customer_periods
from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import (
    LINE_MEASURES,
    measures,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.joins import lookup
from lotline.operators.keys import window_by
from lotline.operators.ordered import running_sum, running_sum_per_id
from lotline.operators.reshape import union_all
from lotline.sources.tables import RAW_CUSTOMERS

MIN_STREAK_LINES = 3

# A customer is class A if higher-ranked customers account for under 80% of the volume, and class B if under 95%.
CLASS_A_PCT = 80
CLASS_B_PCT = 95


def rank_customers(lines: DataFrame) -> DataFrame:
    """Rank customers by misses within their business unit and assign ABC classes by volume.

    To avoid a single-partition sort, ranks use a histogram and classes use a running sum over slices.
    """
    customers = lines.groupBy("customer_id", "business_unit").agg(
        *measures("n_order_lines"),
        expr("count_if(NOT otif) AS n_missed"),
        *total_aggregates(LINES, "qty_ordered"),
        *measures("otif_pct", "order_fill_rate_pct"),
    )
    cumulative_volume = running_sum(
        customers.selectExpr(
            "*", "true AS everyone", "struct(business_unit, n_missed) AS peers"
        ),
        ["everyone"],
        [desc("qty_ordered"), "customer_id"],
        "qty_ordered",
        "qty_so_far",
        total_alias="qty_total",
    )
    rank_window = Window.partitionBy("peers.business_unit").orderBy(
        desc("peers.n_missed")
    )
    ranks = (
        cumulative_volume.groupBy("peers")
        .agg(count("*").alias("n_tied"))
        .select(
            "peers",
            (F.sum("n_tied").over(rank_window) - col("n_tied") + 1).alias("miss_rank"),
        )
    )
    scaled_prior_qty = "CAST(qty_so_far - qty_ordered AS decimal(20, 0)) * 100"
    return lookup(cumulative_volume, ranks, "peers").selectExpr(
        *customers.columns,
        "miss_rank",
        f"""CASE WHEN {scaled_prior_qty} < {CLASS_A_PCT}BD * qty_total THEN 'A'
                 WHEN {scaled_prior_qty} < {CLASS_B_PCT}BD * qty_total THEN 'B' ELSE 'C' END AS volume_class""",
    )


def find_miss_streaks(star: Star, min_lines: int) -> DataFrame:
    """Find runs of at least ``min_lines`` consecutive OTIF misses per customer (gaps and islands).

    Misses followed by the same number of OTIF lines form one streak, which is ongoing if that number is zero.
    """
    outcomes = star.lines.selectExpr(
        "customer_id", "order_date_day", "order_id", "int(otif) AS hit"
    )
    dated_outcomes = star.for_several_passes(
        outcomes.filter("order_date_day IS NOT NULL")
    )
    latest_first = [desc("order_date_day"), desc("order_id")]
    sort_key = struct("order_date_day", "order_id")
    streaks = (
        running_sum_per_id(
            dated_outcomes, "customer_id", latest_first, "hit", "later_hits"
        )
        .filter("hit = 0")
        .groupBy("customer_id", "later_hits")
        .agg(
            F.min(sort_key).alias("opening"),
            F.max(sort_key).alias("closing"),
            count("*").alias("n_missed"),
        )
    )
    return streaks.filter(col("n_missed") >= min_lines).selectExpr(
        "customer_id",
        "opening.order_id AS first_order_id",
        "closing.order_id AS last_order_id",
        "opening.order_date_day AS first_day",
        "closing.order_date_day AS last_day",
        "n_missed",
        "later_hits = 0 AS ongoing",
    )


def compute_service_by_owning_unit(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute service measures by business unit at order time and current business unit.

    Daily line totals are as-of joined to ``periods`` using a union and a forward fill per customer.
    A customer's first period has no lower bound, and undated orders sort last.
    """
    is_first_period = col("valid_from") == F.min("valid_from").over(
        Window.partitionBy("customer_id")
    )
    period_starts = periods.select(
        "customer_id",
        when(is_first_period, float("-inf")).otherwise(col("valid_from")).alias("day"),
        struct("business_unit").alias("owner"),
    )
    daily_totals = lines.groupBy(
        "customer_id",
        expr("coalesce(double(order_date_day), double('inf')) AS day"),
        expr("business_unit AS current_unit"),
    ).agg(*total_aggregates(LINES))
    customer_window = window_by("customer_id").orderBy("day")
    return (
        union_all([period_starts, daily_totals])
        .withColumn(
            "unit_at_order",
            last("owner", ignorenulls=True).over(customer_window)["business_unit"],
        )
        .filter("n_order_lines IS NOT NULL")
        .groupBy("unit_at_order", "current_unit")
        .agg(*measures_from_totals(*LINE_MEASURES))
    )


def customer_service_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each customer's service measures, ABC class by volume, and rank by misses within its unit."""
    return rank_customers(open_star(spark, source_dir).lines)


def customer_miss_streaks(
    spark: SparkSession, source_dir: str, min_lines: int = MIN_STREAK_LINES
) -> DataFrame:
    """Report runs of consecutive missed deliveries per customer to flag at-risk accounts."""
    return find_miss_streaks(open_star(spark, source_dir), min_lines)


def kpi_by_unit_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute service measures to the unit that owned the customer on the order date, alongside the current unit."""
    periods = build_customer_periods(open_extracts(spark, source_dir)[RAW_CUSTOMERS])
    return compute_service_by_owning_unit(open_star(spark, source_dir).lines, periods)
