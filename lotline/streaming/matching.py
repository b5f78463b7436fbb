"""Match the order and shipment streams by order id and track unmatched ids.

A stream-stream join would have to evict old state and would emit a match for every duplicate. Storing each
side's first-seen day per id gives the same information, regardless of arrival order or lateness.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.days import month_of
from lotline.operators.reshape import union_all
from lotline.sources.storage import StoredTable
from lotline.sources.tables import RAW_ORDERS, RAW_SHIPMENTS, Table
from lotline.streaming.inbox import arrivals
from lotline.streaming.upsert import MergeSpec, start_upsert_stream

MAX_WAIT_DAYS = 60

MATCHES = Table(
    "order_shipment_matches",
    {
        "order_id": "string",
        "order_seen_day": "int",
        "shipment_seen_day": "int",
        "wait_days": "int",
        "status": "string",
        "seen_month": "int",
    },
    partition="seen_month",
    sorted_by="order_id",
)

_SEEN_DAYS = {RAW_ORDERS: "order_seen_day", RAW_SHIPMENTS: "shipment_seen_day"}


def with_match_status(first_seen: DataFrame, max_wait_days: int) -> DataFrame:
    """Classify each id by whether both sides have arrived and are within ``max_wait_days`` of each other."""
    return first_seen.withColumn(
        "seen_month", month_of("least(order_seen_day, shipment_seen_day)")
    ).selectExpr(
        "*",
        "shipment_seen_day - order_seen_day AS wait_days",
        f"""CASE WHEN shipment_seen_day IS NULL THEN 'no_shipment'
                 WHEN order_seen_day IS NULL THEN 'no_order'
                 WHEN abs(wait_days) <= {max_wait_days:d} THEN 'matched' ELSE 'matched_late' END AS status""",
    )


def read_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the match status of every order id seen so far in either stream."""
    return (
        StoredTable(spark, MATCHES, output_dir).read_or_empty().drop(MATCHES.partition)
    )


def follow_matches(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    max_wait_days: int = MAX_WAIT_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that tracks each id as matched, matched late, or missing its order or shipment."""
    events_df = union_all(
        arrivals(spark, inbox_dir, table).selectExpr(
            "order_id", f"extract_day AS {seen_day_col}"
        )
        for table, seen_day_col in _SEEN_DAYS.items()
    )
    first_seen_aggs = [
        F.min(seen_day_col).alias(seen_day_col) for seen_day_col in _SEEN_DAYS.values()
    ]
    merge_spec = MergeSpec(
        first_seen_aggs, partial(with_match_status, max_wait_days=max_wait_days)
    )
    return start_upsert_stream(
        events_df, StoredTable(spark, MATCHES, output_dir), merge_spec, every
    )
