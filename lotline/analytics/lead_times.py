"""Lead time distributions: tail percentiles, and survival curves that account for undelivered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, product

from lotline.layers.lake import open_star
from lotline.layers.star import Star
from lotline.operators.quantiles import exact_percentiles

OBSERVATION_END_DAY = 750

_STAGES = {
    "order_to_ship": "ship_date_day - order_date_day",
    "transit": "delivery_date_day - ship_date_day",
    "order_to_delivery": "delivery_date_day - order_date_day",
}
_PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100}


def compute_stage_percentiles(star: Star) -> DataFrame:
    """Compute duration percentiles per stage. A null or negative duration excludes a line from that stage only."""
    stack_args = ", ".join(
        f"'{name}', {duration}" for name, duration in _STAGES.items()
    )
    durations = (
        star.lines_with("family")
        .filter("shipped")
        .selectExpr(
            "plant_id",
            "family",
            f"stack({len(_STAGES)}, {stack_args}) AS (stage, days)",
        )
        .filter("days >= 0")
    )
    return exact_percentiles(
        durations, ["plant_id", "family", "stage"], "days", _PERCENTILES
    )


def estimate_survival_curves(star: Star, end_day: int) -> DataFrame:
    """Compute the Kaplan-Meier estimate. Window functions run over daily counts rather than individual lines."""
    daily_counts = (
        star.lines_with("family")
        .filter(f"order_date_day <= {end_day:d}")
        .selectExpr(
            "plant_id",
            "family",
            f"(shipped AND delivery_date_day <= {end_day:d}) IS TRUE AS delivered",
            f"int(greatest(ceil(if(delivered, delivery_date_day, {end_day:d}) - order_date_day), 0)) AS elapsed_days",
        )
        .groupBy("plant_id", "family", "elapsed_days")
        .agg(count("*").alias("n_ended"), count_if("delivered").alias("n_delivered"))
    )
    curve_window = Window.partitionBy("plant_id", "family")
    at_risk = daily_counts.withColumn(
        "n_at_risk", F.sum("n_ended").over(curve_window.orderBy(desc("elapsed_days")))
    )
    survival_prob = product(expr("1 - n_delivered / n_at_risk")).over(
        curve_window.orderBy("elapsed_days")
    )
    return at_risk.filter("n_delivered > 0").select(
        "plant_id",
        "family",
        "elapsed_days",
        "n_at_risk",
        "n_delivered",
        survival_prob.alias("share_waiting"),
    )


def lead_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report exact median and tail durations of each stage from order to delivery, per plant and family."""
    return compute_stage_percentiles(open_star(spark, source_dir))


def delivery_survival_curve(
    spark: SparkSession, source_dir: str, end_day: int = OBSERVATION_END_DAY
) -> DataFrame:
    """Estimate the share of lines awaiting delivery by days since ordering, right-censored at ``end_day``."""
    return estimate_survival_curves(open_star(spark, source_dir), end_day)
