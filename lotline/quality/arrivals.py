"""Volume, completeness and late-arrival checks for the source extracts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    isnotnull,
    lit,
    percentile,
    when,
    zeroifnull,
)

from lotline.errors import CheckFailed
from lotline.functions.days import month_of
from lotline.layers.lake import open_extracts
from lotline.operators.reshape import count_rows, union_all
from lotline.quality.verdicts import save_report_with_verdict
from lotline.sources.extracts import Extracts
from lotline.sources.layout import source_path
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import stage
from lotline.sources.tables import (
    ORDER_KEYED_TABLES,
    RAW_BATCHES,
    RAW_ORDERS,
    RAW_TABLES,
    SOURCE_MANIFEST,
    Table,
    raw_table,
)

HISTORY_DAYS = 28

# A daily row count is anomalous if it is off by this factor and exceeds the random noise expected at that volume.
_ANOMALY_FACTOR = 2
_NOISE_STDDEVS = 4


def daily_volumes(extracts: Extracts, history_days: int) -> DataFrame:
    """Compare each extract's daily row count with the rolling median of the previous ``history_days`` days.

    Every extract is zero-filled from the first to the last arrival day across all extracts, so a source that has
    stopped delivering still appears. Using the median prevents a single bulk load from inflating the baseline.
    """
    if history_days < 1:
        raise ValueError("history_days must be at least 1")
    daily_counts = stage(
        extracts.arrivals()
        .groupBy("table_name", "extract_day")
        .agg(count("*").alias("n_rows"))
    )
    days = daily_counts.selectExpr(
        "explode(sequence(min(extract_day), max(extract_day))) AS extract_day"
    )
    date_spine = days.withColumn(
        "table_name", explode(lit([table.name for table in RAW_TABLES]))
    )
    history_window = (
        Window.partitionBy("table_name")
        .orderBy("extract_day")
        .rowsBetween(-history_days, -1)
    )
    rolling_median = when(
        count("*").over(history_window) == history_days,
        percentile("n_rows", 0.5).over(history_window),
    )
    status_expr = f"""
        CASE WHEN expected_rows IS NULL THEN 'no_history'
             WHEN abs(n_rows - expected_rows) <= {_NOISE_STDDEVS} * sqrt(expected_rows + 1) THEN 'usual'
             WHEN n_rows = 0 THEN 'missing'
             WHEN n_rows * {_ANOMALY_FACTOR} < expected_rows THEN 'short'
             WHEN n_rows > {_ANOMALY_FACTOR} * expected_rows THEN 'surge'
             ELSE 'usual' END
    """
    return (
        union_all([daily_counts, date_spine])
        .groupBy("table_name", "extract_day")
        .agg(zeroifnull(F.sum("n_rows")).alias("n_rows"))
        .withColumn("expected_rows", rolling_median)
        .withColumn("status", expr(status_expr))
    )


def arrival_lags(extracts: Extracts) -> DataFrame:
    """Count raw rows by the lag in months between their fact month and their arrival.

    The fact month comes from the current version of the row's order or batch; rows without one are excluded.
    ``covered_pct`` is the percentage of rows that a refresh with a lookback of ``months_late`` months would include.
    """
    lags = union_all(
        [
            _arrival_lag_months(
                extracts, ORDER_KEYED_TABLES, RAW_ORDERS, "order_date_day"
            ),
            _arrival_lag_months(
                extracts, (RAW_BATCHES,), RAW_BATCHES, "batch_start_day"
            ),
        ]
    )
    table_window = Window.partitionBy("table_name")
    cumulative_share = F.sum("n_rows").over(
        table_window.orderBy("months_late")
    ) / F.sum("n_rows").over(table_window)
    return lags.withColumn("covered_pct", 100 * cumulative_share)


def _arrival_lag_months(
    extracts: Extracts, tables: tuple[Table, ...], event_table: Table, day_column: str
) -> DataFrame:
    """Count rows per table and lag, pre-aggregating by key and arrival month so hot keys do not skew the join."""
    table_names = [table.name for table in tables]
    arrivals = union_all(
        extracts[table].selectExpr(*table.key, "extract_day", f"1 AS {table.name}")
        for table in tables
    )
    count_exprs = [F.sum(name).alias(name) for name in table_names]
    fact_months = (
        extracts.current(event_table)
        .filter(isnotnull(day_column))
        .select(*event_table.key, month_of(day_column).alias("month_index"))
    )
    return (
        arrivals.groupBy(
            *event_table.key, month_of("extract_day").alias("arrival_month")
        )
        .agg(*count_exprs)
        .join(fact_months, event_table.key)
        .groupBy(expr("greatest(arrival_month - month_index, 0) AS months_late"))
        .agg(*count_exprs)
        .unpivot("months_late", table_names, "table_name", "n_rows")
        .filter("n_rows > 0")
        .select("table_name", "months_late", "n_rows")
    )


def compare_with_manifest(extracts: Extracts, manifest: DataFrame) -> DataFrame:
    """Compare received row counts per extract and day with the manifest, ignoring duplicate manifest entries."""
    received_counts = (
        extracts.arrivals()
        .groupBy("table_name", "extract_day")
        .agg(count("*").alias("n_rows"))
    )
    daily_groups = union_all([received_counts, manifest.distinct()]).groupBy(
        "table_name", "extract_day"
    )
    comparison = daily_groups.agg(
        count("delivery_id").alias("n_deliveries"),
        expr(
            "if(count(stated_rows) = count(delivery_id), sum(stated_rows), NULL) AS n_stated"
        ),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
    )
    status_expr = """
        CASE WHEN n_deliveries = 0 THEN 'unlisted'
             WHEN n_stated IS NULL THEN 'unstated'
             WHEN difference = 0 THEN 'match'
             WHEN n_rows = 0 THEN 'missing'
             WHEN difference < 0 THEN 'short'
             ELSE 'excess' END AS status
    """
    return comparison.selectExpr("*", "n_rows - n_stated AS difference", status_expr)


def extract_manifest_check(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Check row counts per extract and day against the manifest in ``raw_dir``, and save the report and verdict.

    If ``root`` is given, rows are counted in that lake's bronze layer instead of in ``raw_dir``.
    """
    manifest = spark.read.schema(SOURCE_MANIFEST.ddl).parquet(
        source_path(raw_dir, SOURCE_MANIFEST)
    )
    comparison = compare_with_manifest(open_extracts(spark, root or raw_dir), manifest)
    verdict_exprs = [
        "count_if(status != 'match') = 0 AS passed",
        "count_if(status != 'match') AS n_differences",
    ]
    return save_report_with_verdict(
        comparison, "manifest_check", output_dir, verdict_exprs
    ).rows


def extract_volume_check(
    spark: SparkSession, source_dir: str, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Flag days on which an extract was missing or its volume was far below or above the recent baseline."""
    return daily_volumes(open_extracts(spark, source_dir), history_days)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each extract's arrival lag in months, to help choose the lookback window for a month refresh."""
    return arrival_lags(open_extracts(spark, source_dir))


def check_manifest(
    spark: SparkSession, source_dir: str, expected_rows: Mapping[str, int]
) -> DataFrame:
    """Fail unless the extracts match the row counts declared by the source, e.g. {"raw_orders": 1200}."""
    if not expected_rows:
        raise ValueError("the manifest names no extract")
    extracts = open_extracts(spark, source_dir)
    counts = count_rows({name: extracts[raw_table(name)] for name in expected_rows})
    mismatches = [name for name in counts if counts[name] != expected_rows[name]]
    if mismatches:
        raise CheckFailed(
            "; ".join(
                f"{name} has {counts[name]} rows, not {expected_rows[name]}"
                for name in mismatches
            )
        )
    return literal_rows(spark, counts.items(), "table_name string, n_rows bigint")
