"""Root cause analysis of missed deliveries, tracing each line back to the batch that supplied it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from lotline.functions.qc import qc_band
from lotline.layers.lake import open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import (
    LINE_MEASURES,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.joins import lookup

# Order matters: the first matching cause is the earliest stage at which the line failed.
_MISS_CAUSE_SQL = """
    CASE WHEN backorder THEN 'backorder'
         WHEN on_time_delivery THEN 'short_only'
         WHEN promised_date_day IS NULL THEN 'no_promise'
         WHEN batch_release_day > promised_date_day THEN 'released_late'
         WHEN ship_date_day > promised_date_day THEN 'shipped_late'
         WHEN delivery_date_day IS NULL THEN 'undelivered'
         ELSE 'late_in_transit' END
"""


def summarize_miss_causes(star: Star) -> DataFrame:
    """Count missed lines per plant, month and cause, with each cause's share of that plant-month's misses."""
    misses = lookup(
        star.lines.filter("NOT otif"),
        star.batches.select("batch_id", "batch_release_day"),
        "batch_id",
    )
    cause_totals = misses.groupBy(
        "plant_id", "month_index", expr(_MISS_CAUSE_SQL).alias("cause")
    ).agg(count("*").alias("n_missed"), *total_aggregates(LINES, "qty_ordered"))
    total_missed = F.sum("n_missed").over(Window.partitionBy("plant_id", "month_index"))
    return cause_totals.withColumn("share_pct", 100 * col("n_missed") / total_missed)


def compute_service_by_qc_band(star: Star) -> DataFrame:
    """Compute service measures per plant and QC band.

    Pre-aggregating lines per batch keeps the join small and avoids a distinct count of batches.
    """
    batch_totals = star.lines.groupBy("plant_id", "batch_id").agg(
        *total_aggregates(LINES)
    )
    bands = star.batches.select(
        "batch_id", coalesce(qc_band(), lit("Unknown")).alias("qc_band")
    )
    return (
        batch_totals.join(bands, "batch_id")
        .groupBy("plant_id", "qc_band")
        .agg(count("*").alias("n_batches_used"), *measures_from_totals(*LINE_MEASURES))
    )


def otif_miss_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute every missed line to one cause, from backorder to transit, per plant and month."""
    return summarize_miss_causes(open_star(spark, source_dir))


def service_by_batch_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how deviations in the supplying batch affect delivery performance, per plant."""
    return compute_service_by_qc_band(open_star(spark, source_dir))
