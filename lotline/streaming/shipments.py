"""The latest shipping state of every order line, from a stream of shipment reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from lotline.functions.days import month_of
from lotline.operators.current import latest_row_aggregate, nan_as_null
from lotline.sources.storage import StoredTable
from lotline.sources.tables import RAW_SHIPMENTS, Table
from lotline.streaming.inbox import arrivals
from lotline.streaming.upsert import MergeSpec, start_upsert_stream

SHIPMENT_STATES = Table(
    "shipment_states",
    {**RAW_SHIPMENTS.fields, "status": "string", "report_month": "int"},
    partition="report_month",
    sorted_by="order_id",
)

_STATUS = """
    CASE WHEN qty_shipped IS NULL OR qty_shipped < 0 THEN 'invalid'
         WHEN qty_shipped = 0 THEN 'backorder'
         WHEN delivery_date_day IS NULL THEN 'in_transit'
         ELSE 'delivered' END
"""


def with_status(folded: DataFrame) -> DataFrame:
    """Flatten each order's ``latest`` struct and add its shipping status and report month."""
    latest_df = folded.select("*", "latest.*")
    return latest_df.withColumns(
        {"status": expr(_STATUS), "report_month": month_of("extract_day")}
    )


def read_shipment_states(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each order line's shipping state as of the last micro-batch."""
    return (
        StoredTable(spark, SHIPMENT_STATES, output_dir)
        .read_or_empty()
        .drop(SHIPMENT_STATES.partition)
    )


def follow_shipments(
    spark: SparkSession, inbox_dir: str, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts each order line's latest shipping state.

    The latest report, by extract day rather than processing time, replaces the entire row.
    """
    merge_spec = MergeSpec(
        [latest_row_aggregate(RAW_SHIPMENTS).alias("latest")], with_status
    )
    reports_df = nan_as_null(arrivals(spark, inbox_dir, RAW_SHIPMENTS), RAW_SHIPMENTS)
    return start_upsert_stream(
        reports_df, StoredTable(spark, SHIPMENT_STATES, output_dir), merge_spec, every
    )
