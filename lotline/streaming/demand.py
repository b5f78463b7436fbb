"""Weekly demand per plant and product, from a stream of orders that may be corrected or cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.days import DAYS_PER_WEEK, period_of, week_of
from lotline.operators.current import latest_row_aggregate, nan_as_null
from lotline.sources.master import MasterData
from lotline.sources.storage import Partition, StoredTable
from lotline.sources.tables import PLANTS, PRODUCTS, RAW_ORDERS, Table
from lotline.streaming.inbox import arrivals
from lotline.streaming.upsert import MergeSpec, start_upsert_stream

# Both tables are partitioned by four-week period, because a week may span two months.
_PERIOD_DAYS = 4 * DAYS_PER_WEEK

CURRENT_ORDERS = Table(
    "current_orders",
    {**RAW_ORDERS.fields, "period": "int"},
    partition="period",
    sorted_by="order_id",
)
WEEKLY_DEMAND = Table(
    "weekly_demand",
    {
        "plant_id": "string",
        "product_id": "string",
        "week_index": "int",
        "n_orders": "bigint",
        "qty_ordered": "bigint",
        "period": "int",
    },
    partition="period",
    key_width=3,
)


def with_period(folded: DataFrame) -> DataFrame:
    """Flatten each order's ``latest`` struct and derive the ``period`` partition column from its order day."""
    return folded.select("*", "latest.*").withColumn(
        "period", period_of("order_date_day", _PERIOD_DAYS)
    )


def weekly_totals(orders_df: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate valid current orders by plant, product and week, excluding cancelled orders (quantity 0)."""
    valid_df = master.keep_known(orders_df, PLANTS, PRODUCTS).filter(
        "order_date_day IS NOT NULL AND qty_ordered > 0"
    )
    return valid_df.groupBy(
        "period",
        "plant_id",
        "product_id",
        week_of("order_date_day").alias("week_index"),
    ).agg(count("*").alias("n_orders"), F.sum("qty_ordered").alias("qty_ordered"))


def read_weekly_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return demand per plant, product and week as of the last micro-batch."""
    return (
        StoredTable(spark, WEEKLY_DEMAND, output_dir)
        .read_or_empty()
        .drop(WEEKLY_DEMAND.partition)
    )


def follow_weekly_demand(
    spark: SparkSession,
    inbox_dir: str,
    master_dir: str,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that maintains weekly demand, applying order corrections and cancellations.

    An order's old and new periods are both recomputed in full, so a replay cannot double-count it.
    """
    master = MasterData(spark, master_dir)
    orders_table = StoredTable(spark, CURRENT_ORDERS, output_dir)

    def update_totals(_: DataFrame, periods: set[Partition]) -> None:
        totals_df = weekly_totals(orders_table.read_partitions(periods), master)
        StoredTable(spark, WEEKLY_DEMAND, output_dir).replace_partitions(
            totals_df, periods
        )

    merge_spec = MergeSpec(
        [latest_row_aggregate(RAW_ORDERS).alias("latest")], with_period
    )
    orders_df = nan_as_null(arrivals(spark, inbox_dir, RAW_ORDERS), RAW_ORDERS)
    return start_upsert_stream(
        orders_df, orders_table, merge_spec, every, update_totals
    )
