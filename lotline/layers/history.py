"""Customer history dimension (SCD Type 2), tracking region and business unit over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag, lead, struct

from lotline.layers.lake import open_extracts
from lotline.operators.current import latest_rows
from lotline.sources.storage import save_result
from lotline.sources.tables import RAW_CUSTOMERS


def build_customer_periods(raw_customers_df: DataFrame) -> DataFrame:
    """Return one row per customer and period of unchanged attributes. ``valid_to`` is exclusive, or null if current.

    Rows are first deduplicated by customer and day, so each window partition has at most one row per calendar day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("extract_day")
    attributes = struct("region", "business_unit")
    changes_df = (
        latest_rows(raw_customers_df, RAW_CUSTOMERS, per="extract_day")
        .withColumn(
            "unchanged", lag(attributes).over(customer_window).eqNullSafe(attributes)
        )
        .filter("NOT unchanged")
    )
    return changes_df.withColumn(
        "valid_to", lead("extract_day").over(customer_window)
    ).selectExpr(
        "customer_id",
        "extract_day AS valid_from",
        "valid_to",
        "region",
        "business_unit",
        "valid_to IS NULL AS is_current",
    )


def customer_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validity periods of each customer's region and business unit."""
    periods_df = build_customer_periods(open_extracts(spark, source_dir)[RAW_CUSTOMERS])
    return save_result(periods_df, "dim_customer_history", output_dir)
