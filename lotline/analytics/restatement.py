"""Point-in-time monthly OTIF at each month-end close, restated for late-arriving rows and corrections.

To avoid rebuilding gold for every close, each row version gets a validity interval. A line is valid
over the intersection of its order, shipment, link, batch and customer intervals. Lines are aggregated
per interval, and only those totals are exploded across the closes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    sequence,
    struct,
)

from lotline.functions.days import month_of
from lotline.layers.gold import flag_lines
from lotline.layers.lake import open_extracts
from lotline.layers.silver import (
    BATCH_IS_REJECTED,
    BATCH_REJECTIONS,
    ORDER_IS_REJECTED,
    ORDER_REJECTIONS,
    to_flag_exprs,
    mark_known_master_data,
)
from lotline.layers.star import LINES
from lotline.measures.definitions import measures_from_totals, total_aggregates
from lotline.operators.current import content_columns, latest_rows
from lotline.operators.joins import lookup
from lotline.operators.keys import window_by
from lotline.operators.reshape import union_all
from lotline.sources.extracts import Extracts
from lotline.sources.tables import ORDER_KEYED_TABLES, RAW_BATCHES, RAW_CUSTOMERS, Table


def compute_otif_by_close(extracts: Extracts) -> DataFrame:
    """Compute line counts and OTIF per close and order month.

    Closes range from the first one with lines through the month of the latest extract.
    """
    last_close = extracts.arrivals().agg(month_of("max(extract_day)")).scalar()
    interval_totals = (
        _build_line_intervals(extracts)
        .groupBy(
            month_of("order_date_day").alias("month_index"), "first_close", "end_close"
        )
        .agg(*total_aggregates(LINES, "n_order_lines", "n_otif"))
    )
    close_months = sequence("first_close", coalesce(col("end_close") - 1, last_close))
    return (
        interval_totals.withColumn("close_month", explode(close_months))
        .groupBy("close_month", "month_index")
        .agg(
            *measures_from_totals("n_order_lines"),
            F.sum("n_otif").alias("n_otif"),
            *measures_from_totals("otif_pct"),
        )
    )


def _build_line_intervals(extracts: Extracts) -> DataFrame:
    """Build gold lines valid over ``[first_close, end_close)``. A null ``end_close`` is open-ended."""
    customers = (
        extracts[RAW_CUSTOMERS]
        .groupBy("customer_id")
        .agg(
            month_of("min(extract_day)").alias("customer_from"),
            lit(True).alias("known_customer"),
        )
    )
    orders = mark_known_master_data(_build_order_intervals(extracts), extracts.master)
    joined = lookup(
        lookup(orders, _build_batch_intervals(extracts), "batch_id"),
        customers,
        "customer_id",
    )
    flagged = joined.selectExpr(
        "*",
        *to_flag_exprs(ORDER_REJECTIONS),
        "greatest(order_from, batch_from, customer_from) AS first_close",
        "least(order_until, batch_until) AS end_close",
    )
    return flag_lines(
        flagged.filter(
            f"NOT {ORDER_IS_REJECTED} AND (end_close <= first_close) IS NOT TRUE"
        )
    )


def _build_order_intervals(extracts: Extracts) -> DataFrame:
    """Build validity intervals per order ID, forward-filling the latest order, shipment and link."""
    versions = union_all(
        _get_versions_per_close(extracts, table).select(
            "order_id", "close", struct(*content_columns(table)).alias(table.name)
        )
        for table in ORDER_KEYED_TABLES
    )
    close_window = window_by("order_id").orderBy("close")
    fill_window = close_window.rowsBetween(Window.unboundedPreceding, 0)
    latest = {
        table.name: last(table.name, ignorenulls=True).over(fill_window)
        for table in ORDER_KEYED_TABLES
    }
    return versions.withColumns(
        {**latest, "order_until": lead("close").over(close_window)}
    ).selectExpr(
        *(f"{table.name}.*" for table in ORDER_KEYED_TABLES),
        *(
            f"nvl2({table.name}, true, NULL) AS in_{table.name}"
            for table in ORDER_KEYED_TABLES
        ),
        "close AS order_from",
        "order_until",
    )


def _build_batch_intervals(extracts: Extracts) -> DataFrame:
    next_version_close = lead("close").over(window_by("batch_id").orderBy("close"))
    versions = _get_versions_per_close(extracts, RAW_BATCHES).withColumn(
        "batch_until", next_version_close
    )
    flagged = mark_known_master_data(versions, extracts.master).selectExpr(
        "*", *to_flag_exprs(BATCH_REJECTIONS)
    )
    return flagged.selectExpr(
        "batch_id",
        f"{BATCH_IS_REJECTED} AS batch_rejected",
        "close AS batch_from",
        "batch_until",
    )


def _get_versions_per_close(extracts: Extracts, table: Table) -> DataFrame:
    """Return the latest row per key and close, which bounds downstream windows by the number of closes."""
    return latest_rows(
        extracts[table].withColumn("close", month_of("extract_day")), table, per="close"
    )


def otif_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each month's line count and OTIF as of every month-end close."""
    return compute_otif_by_close(open_extracts(spark, source_dir))
