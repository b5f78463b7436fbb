"""Open order backlog and unmet demand.

These jobs read the extracts rather than gold because orders without a shipment row are excluded from
gold but must appear in the backlog.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, zeroifnull

from lotline.layers.lake import open_extracts
from lotline.operators.reshape import union_all
from lotline.sources.extracts import Extracts
from lotline.sources.tables import PLANTS, PRODUCTS, RAW_ORDERS, RAW_SHIPMENTS, Table

FIRST_BACKLOG_DAY = 0
LAST_BACKLOG_DAY = 749
AGEING_DAY = 750

_BACKLOG_MEASURES = ("n_open", "open_qty", "n_overdue")


def compute_daily_backlog(
    extracts: Extracts, first_day: int, last_day: int
) -> DataFrame:
    """Compute each plant's daily backlog as a running total.

    Each order contributes three deltas (opened, overdue, closed) instead of one row per open day.
    """
    if first_day > last_day:
        raise ValueError("first_day must not lie after last_day")
    order_intervals = (
        _join_orders_to_shipments(extracts, PLANTS)
        .filter("order_date_day IS NOT NULL")
        .selectExpr(
            "plant_id",
            "qty_ordered",
            f"bigint(greatest(order_date_day, {first_day:d})) AS opened",
            f"greatest(opened, least(if(qty_shipped > 0, ceil(delivery_date_day), NULL), {last_day + 1:d})) AS closed",
            "greatest(opened, least(floor(promised_date_day), closed - 1) + 1) AS overdue",
        )
    )
    deltas = order_intervals.selectExpr(
        "plant_id",
        f"""stack(3, opened, 1, qty_ordered, 0,
                     overdue, 0, 0L, 1,
                     closed, -1, -qty_ordered, -1) AS (day_index, {", ".join(_BACKLOG_MEASURES)})""",
    )
    date_spine = extracts[PLANTS].selectExpr(
        "plant_id", f"explode(sequence({first_day:d}, {last_day:d})) AS day_index"
    )
    daily_deltas = (
        union_all([deltas.filter(f"day_index <= {last_day:d}"), date_spine])
        .groupBy("plant_id", expr("int(day_index) AS day_index"))
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _BACKLOG_MEASURES))
    )
    running_window = Window.partitionBy("plant_id").orderBy("day_index")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in _BACKLOG_MEASURES}
    )


def compute_unmet_demand_ageing(extracts: Extracts, as_of_day: int) -> DataFrame:
    """Aggregate order counts and unshipped quantity by shortfall type and days overdue as of ``as_of_day``."""
    classified_orders = _join_orders_to_shipments(
        extracts, PLANTS, PRODUCTS
    ).selectExpr(
        "plant_id",
        "product_id",
        """CASE WHEN in_raw_shipments IS NULL THEN 'no_shipment'
                WHEN qty_shipped = 0 THEN 'backorder'
                WHEN qty_shipped > 0 AND qty_shipped < qty_ordered THEN 'partial' END AS kind""",
        f"{as_of_day:d} - promised_date_day AS age",
        """CASE WHEN age IS NULL THEN 'no_promise'
                WHEN age <= 0 THEN 'not_due'
                WHEN age <= 30 THEN 'up_to_30'
                WHEN age <= 90 THEN 'up_to_90' ELSE 'over_90' END AS age_band""",
        "qty_ordered",
        "qty_shipped",
    )
    return (
        classified_orders.filter("kind IS NOT NULL")
        .groupBy("plant_id", "product_id", "kind", "age_band")
        .agg(
            count("*").alias("n_orders"),
            expr("sum(qty_ordered - zeroifnull(qty_shipped)) AS unmet_qty"),
        )
    )


def _join_orders_to_shipments(extracts: Extracts, *master_tables: Table) -> DataFrame:
    orders = extracts.current_joined(RAW_ORDERS, RAW_SHIPMENTS)
    return extracts.master.keep_known(orders, *master_tables).filter("qty_ordered > 0")


def open_backlog_daily(
    spark: SparkSession,
    source_dir: str,
    first_day: int = FIRST_BACKLOG_DAY,
    last_day: int = LAST_BACKLOG_DAY,
) -> DataFrame:
    """Report open and overdue orders per plant and day. Any confirmed delivery closes an order."""
    return compute_daily_backlog(open_extracts(spark, source_dir), first_day, last_day)


def unmet_demand_aging(
    spark: SparkSession, source_dir: str, as_of_day: int = AGEING_DAY
) -> DataFrame:
    """Report unshipped, backordered and partially shipped demand per plant and product, by days overdue."""
    return compute_unmet_demand_ageing(open_extracts(spark, source_dir), as_of_day)
