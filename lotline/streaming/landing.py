"""Ingest extract files into the bronze layer as they arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotline.layers.bronze import FIRST_RUN, to_bronze_rows, get_bronze_table
from lotline.sources.tables import RAW_TABLES, Table
from lotline.streaming.inbox import arrivals, progress_folder, start


def follow_landing(
    spark: SparkSession,
    inbox_dir: str,
    bronze_dir: str,
    run: int = FIRST_RUN,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append incoming rows from all five extracts to bronze, with exactly-once semantics across restarts.

    Spark's file sink keeps a log of committed files, and readers see only those files, so
    ``bronze_dir`` must not be shared with batch writers.
    """

    def start_ingestion(table: Table) -> StreamingQuery:
        target = get_bronze_table(spark, table, bronze_dir)
        writer = to_bronze_rows(
            arrivals(spark, inbox_dir, table), table, run
        ).writeStream.format("parquet")
        if target.table.partition:
            writer = writer.partitionBy(target.table.partition)
        return start(
            writer.option("path", target.path),
            progress_folder(bronze_dir, table.name),
            every,
        )

    return [start_ingestion(table) for table in RAW_TABLES]
