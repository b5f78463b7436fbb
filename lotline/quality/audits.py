"""Audit reported values for business rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count

from lotline.functions.qc import PASS, qc_band
from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import Star
from lotline.operators.joins import lookup, lookup_small
from lotline.operators.ordered import running_sum_per_id
from lotline.sources.tables import RAW_BATCHES, RAW_CUSTOMERS, RAW_ORDERS, REGION_UNITS


def qc_agreement(batches: DataFrame) -> DataFrame:
    """Compare each batch's reported QC results with those derived from its deviations. Nulls count as mismatches."""
    return batches.withColumn("derived_qc_result", qc_band()).selectExpr(
        "batch_id",
        "derived_qc_result",
        f"derived_qc_result = '{PASS}' AS derived_rft",
        "(qc_result = derived_qc_result) IS TRUE AS qc_agrees",
        "(right_first_time = derived_rft) IS TRUE AS rft_agrees",
    )


def misassigned_customers(
    customers: DataFrame, orders: DataFrame, region_units: DataFrame
) -> DataFrame:
    """Return customers with an unknown region or a missing or incorrect business unit, with their order counts."""
    expected_units = region_units.withColumnRenamed("business_unit", "derived_unit")
    flagged_customers = lookup_small(
        customers, expected_units, "region", "left"
    ).selectExpr(
        "customer_id",
        "region",
        "business_unit AS stated_unit",
        "derived_unit",
        """CASE WHEN derived_unit IS NULL THEN 'unknown_region'
                WHEN business_unit IS NULL THEN 'missing_unit'
                WHEN business_unit != derived_unit THEN 'wrong_unit' END AS problem""",
    )
    order_counts = orders.groupBy("customer_id").agg(count("*").alias("n_orders"))
    return (
        flagged_customers.filter("problem IS NOT NULL")
        .join(order_counts, "customer_id", "left")
        .fillna(0, ["n_orders"])
    )


def lines_contradicting_batches(star: Star) -> DataFrame:
    """Return shipped order lines that conflict with their batch.

    ``drawn_qty`` is the batch's cumulative shipped quantity up to and including the line.
    """
    shipped_lines = star.lines.filter("shipped").select(
        "order_id", "batch_id", "plant_id", "product_id", "ship_date_day", "qty_shipped"
    )
    sort_order = [asc_nulls_last("ship_date_day"), "order_id"]
    running_totals = running_sum_per_id(
        star.for_several_passes(shipped_lines),
        "batch_id",
        sort_order,
        "qty_shipped",
        "drawn_qty",
    )
    batches = star.batches_with("batch_yield_units").selectExpr(
        "batch_id",
        "plant_id AS made_at",
        "product_id AS made_of",
        "batch_release_day",
        "batch_yield_units",
    )
    flagged_lines = lookup(running_totals, batches, "batch_id").selectExpr(
        "order_id",
        "batch_id",
        "plant_id != made_at AS other_plant",
        "product_id != made_of AS other_product",
        "(ship_date_day < batch_release_day) IS TRUE AS before_release",
        "drawn_qty",
        "drawn_qty > batch_yield_units AS over_yield",
    )
    return flagged_lines.filter(
        "other_plant OR other_product OR before_release OR over_yield"
    )


def qc_band_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each batch's QC result and right-first-time flag from its deviations and compare with reported values."""
    return qc_agreement(open_extracts(spark, source_dir).current(RAW_BATCHES))


def customer_unit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers whose business unit does not match their region.

    Their orders are visible to the wrong role, or to no role.
    """
    extracts = open_extracts(spark, source_dir)
    return misassigned_customers(
        extracts.current(RAW_CUSTOMERS),
        extracts.current(RAW_ORDERS),
        extracts[REGION_UNITS],
    )


def line_batch_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find shipped lines that differ from their batch's plant or product, predate its release or exceed its yield."""
    return lines_contradicting_batches(open_star(spark, source_dir))
