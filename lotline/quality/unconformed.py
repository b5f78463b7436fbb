"""Compute the KPIs that would result from joining the raw rows without conforming them.

Duplicates cause fan-out in such a join, so it is never materialised. Customers, links and batches are reduced
to a weight on each order row, and only order IDs with few shipment rows are joined to their shipments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, expr, zeroifnull

from lotline.layers.gold import flag_batches, flag_lines
from lotline.layers.lake import open_extracts, open_star
from lotline.layers.silver import with_cycle_times
from lotline.layers.star import BATCHES
from lotline.measures.definitions import (
    ALL_MEASURES,
    measures_from_totals,
    total_aggregates,
)
from lotline.measures.kpis import kpis
from lotline.operators.current import nan_as_null
from lotline.operators.joins import lookup, lookup_small
from lotline.operators.ordered import running_sum
from lotline.operators.reshape import unpivot_measures, union_all
from lotline.quality.reconcile import compare_measures
from lotline.sources.extracts import Extracts
from lotline.sources.scratch import stage
from lotline.sources.tables import (
    PLANTS,
    RAW_BATCHES,
    RAW_CUSTOMERS,
    RAW_LINKS,
    RAW_ORDERS,
    RAW_SHIPMENTS,
)

# Order IDs with more shipment rows than this are hot keys, aggregated without joining orders to shipments.
MAX_PAIRED_SHIPMENTS = 16


def unconformed_measures(
    extracts: Extracts, max_paired: int = MAX_PAIRED_SHIPMENTS
) -> DataFrame:
    """Return one row of measures over the raw rows of known plants, without product validation or deduplication."""
    batches = extracts.master.keep_known(
        nan_as_null(extracts[RAW_BATCHES], RAW_BATCHES), PLANTS
    )
    orders = _weighted_orders(extracts, batches)
    shipments = nan_as_null(extracts[RAW_SHIPMENTS], RAW_SHIPMENTS).filter(
        "qty_shipped >= 0"
    )
    shipment_counts = (
        extracts[RAW_SHIPMENTS].groupBy("order_id").agg(count("*").alias("n_rows"))
    )
    hot_keys = stage(
        shipment_counts.filter(col("n_rows") > max_paired).select("order_id")
    )

    partial_totals = [
        flag_batches(with_cycle_times(batches)).agg(*total_aggregates(BATCHES))
    ]
    if hot_keys.isEmpty():
        partial_totals.append(_totals_by_pairing(orders, shipments))
    else:
        partial_totals.append(
            _totals_by_pairing(
                orders, lookup_small(shipments, hot_keys, "order_id", "left_anti")
            )
        )
        hot_key_dfs = (
            stage(lookup_small(df, hot_keys, "order_id", "left_semi"))
            for df in (orders, shipments)
        )
        partial_totals.append(_totals_by_ranges(*hot_key_dfs))
    return union_all(partial_totals).agg(*measures_from_totals(*ALL_MEASURES))


def _weighted_orders(extracts: Extracts, batches: DataFrame) -> DataFrame:
    """Weight each order row by its join fan-out: distinct customer versions times linked batch rows."""
    customer_versions = extracts[RAW_CUSTOMERS].drop("extract_day").distinct()
    version_counts = customer_versions.groupBy("customer_id").agg(
        expr("double(count(*)) AS n_variants")
    )
    batch_counts = batches.groupBy("batch_id").agg(
        expr("double(count(*)) AS n_batch_rows")
    )
    linked_batch_counts = (
        lookup(extracts[RAW_LINKS], batch_counts, "batch_id")
        .groupBy("order_id")
        .agg(F.sum("n_batch_rows").alias("n_batch_rows"))
    )
    valid_orders = extracts.master.keep_known(
        nan_as_null(extracts[RAW_ORDERS], RAW_ORDERS), PLANTS
    ).filter("qty_ordered > 0")
    joined_df = lookup(
        lookup(valid_orders, version_counts, "customer_id"),
        linked_batch_counts,
        "order_id",
    )
    return joined_df.selectExpr(
        "order_id",
        "qty_ordered",
        "promised_date_day",
        "n_variants * n_batch_rows AS order_weight",
    )


def _totals_by_pairing(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    lines = flag_lines(
        lookup(orders, shipments, "order_id").filter("qty_shipped <= qty_ordered")
    )
    return lines.selectExpr(
        "sum(order_weight) AS n_order_lines",
        "sum(order_weight * int(otif)) AS n_otif",
        "sum(order_weight * int(on_time_delivery)) AS n_on_time",
        "sum(order_weight * int(in_full_delivery)) AS n_in_full",
        "sum(order_weight * int(backorder)) AS n_backorder",
        "sum(order_weight * qty_ordered) AS qty_ordered",
        "sum(order_weight * qty_shipped) AS qty_shipped",
    )


def _totals_by_ranges(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute the ``_totals_by_pairing`` totals in near-linear time, for order IDs with many rows on both sides.

    The highest bit at which two quantities differ is set only in the larger one. Each order is therefore assigned
    to one range per set bit and each shipment to one per unset bit, keyed by the higher bits. Both are also assigned
    to the range for their exact quantity (bit -1). Every valid pair then shares exactly one range, within which
    totals are products of sums and on-time deliveries come from a running count by day.
    """
    max_quantity = orders.agg(F.max("qty_ordered")).first()[0] or 0

    def build_ranges_expr(quantity_column: str, bit_value: int) -> str:
        bits_expr = f"filter(sequence(-1, {max_quantity.bit_length() - 1}), b -> b < 0 OR getbit({quantity_column}, b) = {bit_value})"
        return f"inline(transform({bits_expr}, b -> struct(b AS bit, shiftright({quantity_column}, b + 1) AS upper_bits)))"

    sum_columns = (
        "n_orders",
        "qty_ordered",
        "n_shipments",
        "qty_shipped",
        "n_backorders",
        "n_arrived",
    )
    exploded_dfs = [
        orders.selectExpr(
            "order_id",
            build_ranges_expr("qty_ordered", 1),
            "promised_date_day AS day",
            "order_weight AS n_orders",
            "order_weight * qty_ordered AS qty_ordered",
        ),
        shipments.selectExpr(
            "order_id",
            build_ranges_expr("qty_shipped", 0),
            "delivery_date_day AS day",
            "1 AS n_shipments",
            "double(qty_shipped) AS qty_shipped",
            "int(qty_shipped = 0) AS n_backorders",
            "int(qty_shipped > 0 AND delivery_date_day IS NOT NULL) AS n_arrived",
        ),
    ]
    range_keys = ["order_id", "bit", "upper_bits"]
    daily_totals = (
        union_all(exploded_dfs)
        .groupBy(*range_keys, "day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in sum_columns))
    )
    cumulative_arrivals = running_sum(
        daily_totals,
        range_keys,
        [asc_nulls_first("day")],
        "n_arrived",
        "n_arrived_by_then",
    )
    range_totals = cumulative_arrivals.groupBy(*range_keys).agg(
        expr("sum(n_orders) * sum(n_shipments) AS n_order_lines"),
        expr("sum(n_orders * n_arrived_by_then) AS n_on_time"),
        expr("sum(n_orders) * sum(n_backorders) AS n_backorder"),
        expr("sum(qty_ordered) * sum(n_shipments) AS qty_ordered"),
        expr("sum(n_orders) * sum(qty_shipped) AS qty_shipped"),
    )
    return range_totals.selectExpr(
        "*",
        "if(bit < 0, n_order_lines, 0) AS n_in_full",
        "if(bit < 0, n_on_time, 0) AS n_otif",
    ).drop(*range_keys)


def reconcile_unconformed_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare KPIs computed from the unconformed raw rows with gold. Differences are expected."""
    raw_measures = unpivot_measures(
        unconformed_measures(open_extracts(spark, source_dir))
    )
    comparison = compare_measures(
        raw_measures, unpivot_measures(kpis(open_star(spark, source_dir)))
    )
    return comparison.selectExpr(
        "measure", "left_value AS direct_value", "right_value AS gold_value", "matches"
    )
