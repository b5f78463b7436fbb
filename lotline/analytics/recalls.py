"""Recall analysis: trace failed batches to customers and group batches that must be recalled together."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lag

from lotline.functions.qc import has_failed
from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import Star
from lotline.operators.components import component_roots
from lotline.operators.joins import lookup
from lotline.sources.extracts import Extracts
from lotline.sources.scratch import stage
from lotline.sources.tables import RAW_BATCHES, RAW_LINKS, RAW_ORDERS, RAW_SHIPMENTS

SHELF_DAYS = 120

_RECEIPT_KEYS = ["customer_id", "product_id"]


def find_failed_batch_recipients(extracts: Extracts) -> DataFrame:
    """Aggregate shipments of failed batches by batch and customer.

    Reads the extracts instead of gold because shipped stock must be recalled even if its order is invalid.
    """
    failed_batches = (
        extracts.current(RAW_BATCHES).filter(has_failed()).select("batch_id")
    )
    shipments = extracts.current_joined(RAW_LINKS, RAW_SHIPMENTS, RAW_ORDERS).filter(
        "qty_shipped > 0"
    )
    return (
        lookup(shipments, failed_batches, "batch_id")
        .groupBy("batch_id", "customer_id")
        .agg(
            count("*").alias("n_shipments"),
            F.sum("qty_shipped").alias("qty_shipped"),
            count_if(isnull("delivery_date_day")).alias("n_undelivered"),
            F.min("ship_date_day").alias("first_ship_day"),
        )
    )


def find_mixed_stock_groups(star: Star, shelf_days: int) -> DataFrame:
    """Group failed batches into connected components.

    Two batches of a product are connected if they shipped to the same customer at most ``shelf_days`` apart.
    """
    failed_batches = stage(
        star.batches.filter(has_failed()).select("batch_id", "product_id")
    )
    shipments = star.lines.filter("shipped AND ship_date_day IS NOT NULL").selectExpr(
        "batch_id", "customer_id", "floor(ship_date_day) AS day"
    )
    receipts = lookup(shipments, failed_batches, "batch_id").distinct()
    roots = component_roots(
        _build_receipt_session_edges(receipts, shelf_days), "batch_id", "anchor"
    )
    grouped = failed_batches.join(
        roots.withColumnRenamed("node", "batch_id"), "batch_id", "left"
    ).selectExpr("batch_id", "product_id", "coalesce(root, batch_id) AS group_id")
    group_sizes = grouped.groupBy("group_id").agg(count("*").alias("group_size"))
    return lookup(grouped, group_sizes, "group_id").select(
        *grouped.columns, "group_size"
    )


def _build_receipt_session_edges(receipts: DataFrame, shelf_days: int) -> DataFrame:
    """Sessionize receipts and link each receipt's batch to the minimum batch ID in its session.

    A gap of more than ``shelf_days`` starts a new session. This gives the same components as linking
    every pair within that gap, with only one edge per receipt. Receipts are aggregated by day first, so
    even the largest customer's window partition has at most one row per calendar day.
    """
    day_window = Window.partitionBy(*_RECEIPT_KEYS).orderBy("day")
    session_anchors = (
        receipts.groupBy(*_RECEIPT_KEYS, "day")
        .agg(F.min("batch_id").alias("anchor"))
        .withColumn("after_gap", col("day") - lag("day").over(day_window) > shelf_days)
        .withColumn("spell", count_if("after_gap").over(day_window))
        .withColumn(
            "anchor", F.min("anchor").over(Window.partitionBy(*_RECEIPT_KEYS, "spell"))
        )
    )
    return lookup(receipts, session_anchors, [*_RECEIPT_KEYS, "day"])


def failed_batch_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace every failed batch to the customers that it was shipped to."""
    return find_failed_batch_recipients(open_extracts(spark, source_dir))


def recall_groups(
    spark: SparkSession, source_dir: str, shelf_days: int = SHELF_DAYS
) -> DataFrame:
    """Group failed batches that must be recalled together because they may be mixed in customer inventory."""
    return find_mixed_stock_groups(open_star(spark, source_dir), shelf_days)
