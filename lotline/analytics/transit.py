"""Performance and delivery estimates for transit lanes (plant region to customer region)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import Star
from lotline.measures.definitions import LINE_MEASURES, measures
from lotline.operators.joins import lookup_small
from lotline.sources.tables import TRANSIT_LANES

LANE_KEY = TRANSIT_LANES.key


def compute_lane_performance(star: Star, lanes: DataFrame) -> DataFrame:
    """Compute service measures and mean transit time per lane.

    Deliveries dated before their shipment are recording errors and are excluded from the mean.
    """
    avg_sql = "avg(delivery_date_day - ship_date_day) FILTER (WHERE shipped AND delivery_date_day >= ship_date_day)"
    per_lane = (
        star.lines_with(*LANE_KEY)
        .groupBy(*LANE_KEY)
        .agg(*measures(*LINE_MEASURES), expr(f"{avg_sql} AS actual"))
    )
    return lookup_small(per_lane, lanes, LANE_KEY, "left").selectExpr(
        *LANE_KEY,
        *LINE_MEASURES,
        "transit_days AS standard_transit_days",
        "actual AS actual_transit_days",
    )


def estimate_delivery_days(star: Star, lanes: DataFrame) -> DataFrame:
    """Estimate delivery of in-transit lines as the ship day plus the lane's standard transit time.

    Lines missing either value are kept with a null estimate.
    """
    in_transit = star.lines_with(*LANE_KEY).filter(
        "shipped AND delivery_date_day IS NULL"
    )
    return lookup_small(in_transit, lanes, LANE_KEY, "left").selectExpr(
        "order_id",
        "transit_days",
        "ship_date_day + transit_days AS eta_day",
        "promised_date_day",
        "eta_day > promised_date_day AS expected_late",
    )


def kpi_by_lane(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report service measures per lane, with actual and standard transit times."""
    return compute_lane_performance(
        open_star(spark, source_dir), open_extracts(spark, source_dir)[TRANSIT_LANES]
    )


def delivery_eta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the delivery day of each shipped but undelivered line and flag those expected to be late."""
    return estimate_delivery_days(
        open_star(spark, source_dir), open_extracts(spark, source_dir)[TRANSIT_LANES]
    )
