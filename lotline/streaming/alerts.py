"""Raise one alert per order that misses its first promised date without a confirmed delivery.

Alerts use event time: the clock is the latest extract day in either stream. Orders are partitioned by
due month, so advancing the clock only requires reading the months between its old and new values.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.days import DAYS_PER_MONTH, month_of
from lotline.operators.current import nan_as_null
from lotline.operators.reshape import union_all
from lotline.sources.locations import Location
from lotline.sources.storage import Partition, StoredTable
from lotline.sources.tables import RAW_ORDERS, RAW_SHIPMENTS, Table
from lotline.streaming.inbox import arrivals, progress_folder
from lotline.streaming.upsert import MergeSpec, start_upsert_stream

GRACE_DAYS = 3

ALERTS = Table(
    "overdue_alerts",
    {"order_id": "string", "due_day": "int", "cleared_day": "int", "due_month": "int"},
    partition="due_month",
)
WATCHED_ORDERS = Table(
    "watched_orders",
    {**ALERTS.fields, "promise": "struct<seen_day: int, day: double>"},
    partition="due_month",
    sorted_by="order_id",
)


def build_order_events(orders_df: DataFrame, shipments_df: DataFrame) -> DataFrame:
    """Union orders and shipments into events. Rows with no promise or delivery are kept to advance the clock."""
    promises_df = nan_as_null(orders_df, RAW_ORDERS).selectExpr(
        "order_id",
        "extract_day",
        "nvl2(promised_date_day, struct(extract_day AS seen_day, promised_date_day AS day), NULL) AS promise",
    )
    deliveries_df = nan_as_null(shipments_df, RAW_SHIPMENTS).selectExpr(
        "order_id",
        "extract_day",
        "if(qty_shipped > 0 AND delivery_date_day IS NOT NULL, extract_day, NULL) AS cleared_day",
    )
    return union_all([promises_df, deliveries_df])


def with_due_day(firsts: DataFrame, grace_days: int) -> DataFrame:
    """Add the due day and month: the first promised date plus ``grace_days``, or the day it was seen if later."""
    due_day_expr = f"try_cast(greatest(promise.seen_day, double(ceil(promise.day)) + {grace_days:d}) AS int)"
    return firsts.selectExpr("*", f"{due_day_expr} AS due_day").withColumn(
        "due_month", month_of("due_day")
    )


def raise_alerts(
    watched: StoredTable, events: DataFrame, changed_months: set[Partition]
) -> None:
    """Advance the event-time clock from ``events`` and recompute alerts for changed or elapsed months.

    Clock values are stored as marker files. The new marker is written last, so a replay covers the same months.
    """
    clock_dir = Location(watched.spark, progress_folder(watched.parent, "clock"))
    prev_day = max(map(int, clock_dir.names()), default=None)
    current_day = events.agg(greatest(F.max("extract_day"), lit(prev_day))).first()[0]
    if current_day is None:
        return
    elapsed_months = (
        ()
        if prev_day is None
        else range(prev_day // DAYS_PER_MONTH, current_day // DAYS_PER_MONTH + 1)
    )
    months = {
        month
        for month in watched.partitions() - {None}
        if month in changed_months or month in elapsed_months
    }
    due_df = watched.read_partitions(months).filter(f"due_day < {current_day:d}")
    overdue_df = due_df.filter("cleared_day IS NULL OR cleared_day > due_day")
    StoredTable(
        watched.spark, ALERTS, watched.parent, rebalance=False
    ).replace_partitions(overdue_df, months)
    (clock_dir / str(current_day)).touch()


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all alerts raised so far; ``cleared_day`` is null while the order is still undelivered."""
    return StoredTable(spark, ALERTS, output_dir).read_or_empty().drop(ALERTS.partition)


def follow_overdue_orders(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    grace_days: int = GRACE_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that records an alert for each overdue order and the day it clears.

    Only the first promised date and first delivery confirmation are used, so later corrections change neither.
    """
    orders_df, shipments_df = (
        arrivals(spark, inbox_dir, table) for table in (RAW_ORDERS, RAW_SHIPMENTS)
    )
    events_df = build_order_events(orders_df, shipments_df)
    watched = StoredTable(spark, WATCHED_ORDERS, output_dir)
    first_seen_aggs = [F.min(name).alias(name) for name in ("promise", "cleared_day")]
    merge_spec = MergeSpec(
        first_seen_aggs, partial(with_due_day, grace_days=grace_days)
    )
    return start_upsert_stream(
        events_df, watched, merge_spec, every, partial(raise_alerts, watched)
    )
