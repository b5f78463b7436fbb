"""First-in, first-out allocation of remaining batch stock to short-shipped order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, lit

from lotline.functions.qc import CONDITIONAL_PASS, PASS
from lotline.layers.lake import open_star
from lotline.operators.ordered import fill_forward, running_sum

_ALLOCATION_KEYS = ["plant_id", "product_id"]


def get_unmet_demand(lines: DataFrame) -> DataFrame:
    """Return the unshipped quantity of short and backordered lines, with the promised date that sets their priority."""
    return lines.filter("qty_shipped < qty_ordered").selectExpr(
        *_ALLOCATION_KEYS,
        "order_id AS id",
        "promised_date_day AS day",
        "qty_ordered - qty_shipped AS qty",
    )


def get_remaining_stock(batches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the unshipped part of the nominal ``batch_yield_units`` for released batches that passed QC."""
    shipped_per_batch = lines.groupBy("batch_id").agg(
        F.sum("qty_shipped").alias("drawn")
    )
    usable_batches = batches.filter(
        isnotnull("batch_release_day") & col("qc_result").isin(PASS, CONDITIONAL_PASS)
    )
    remaining_stock = usable_batches.join(
        shipped_per_batch, "batch_id", "left"
    ).selectExpr(
        *_ALLOCATION_KEYS,
        "batch_id AS id",
        "batch_release_day AS day",
        "batch_yield_units - zeroifnull(drawn) AS qty",
    )
    return remaining_stock.filter("qty > 0")


def allocate_fifo(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate stock to demand within each plant and product, ordering both by day and then id.

    Running sums map lines and batches to intervals of cumulative quantity, and the allocation from a
    batch to a line is the overlap of their intervals. Every overlap begins at the start of one of the
    two intervals, so a single sweep over the starts finds them all without a loop or a range join.
    """
    combined = demand.withColumn("is_need", lit(True)).unionByName(
        stock.withColumn("is_need", lit(False))
    )
    intervals = running_sum(
        combined,
        [*_ALLOCATION_KEYS, "is_need"],
        [asc_nulls_last("day"), "id"],
        "qty",
        "reach",
    ).selectExpr(
        *_ALLOCATION_KEYS,
        "is_need",
        "reach - qty AS start",
        "if(is_need, struct(id, reach), NULL) AS line",
        "if(is_need, NULL, struct(id, reach)) AS batch",
    )
    overlaps = fill_forward(
        intervals, _ALLOCATION_KEYS, ["start", "is_need"], ["line", "batch"]
    )
    return overlaps.filter("line.reach > start AND batch.reach > start").selectExpr(
        "line.id AS order_id",
        "batch.id AS batch_id",
        "least(line.reach, batch.reach) - start AS allocated_qty",
    )


def shortfall_stock_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose an allocation of remaining stock to short and backordered lines, earliest promised date first."""
    star = open_star(spark, source_dir)
    lines = star.for_several_passes(
        star.lines.select(
            *_ALLOCATION_KEYS,
            "order_id",
            "batch_id",
            "promised_date_day",
            "qty_ordered",
            "qty_shipped",
        )
    )
    return allocate_fifo(
        get_unmet_demand(lines),
        get_remaining_stock(star.batches_with("batch_yield_units"), lines),
    )
