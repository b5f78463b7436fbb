"""Backfill the gold layer month by month, so that a long run can resume without reprocessing completed months."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.concurrency import run_concurrently
from lotline.layers.gold import copy_dimensions, promote, build_unit_lookup
from lotline.layers.silver import read_silver
from lotline.layers.star import BATCHES, FACTS, LINES, Star
from lotline.measures.definitions import total_aggregates
from lotline.operators.bloom import Lookup
from lotline.operators.joins import join_null_safe
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location
from lotline.sources.scratch import staging
from lotline.sources.storage import Partition, StoredTable

MONTHS_AT_ONCE = 6

_MARKER = re.compile(r"month-(?P<month>null|-?\d+)\.run-(?P<run>\d+)")
_REPORTED_TOTALS = {LINES: ("n_order_lines", "n_otif"), BATCHES: ("n_batches",)}


def completed_months(spark: SparkSession, gold_dir: str) -> dict[Partition, int]:
    """Map each completed month to its run ID, using the marker file created after both fact tables are written."""
    markers = filter(None, map(_MARKER.fullmatch, _marker_dir(spark, gold_dir).names()))
    return {
        None if marker["month"] == "null" else int(marker["month"]): int(marker["run"])
        for marker in markers
    }


def pending_months(silver: Star, gold_dir: str) -> list[Partition]:
    """Return the months in either fact table that still need backfilling, oldest first and null last."""
    months = (
        silver.lines.select("month_index")
        .union(silver.batches.select("month_index"))
        .distinct()
    )
    pending = {month for (month,) in months.collect()} - completed_months(
        silver.spark, gold_dir
    ).keys()
    return sorted(pending, key=lambda month: (month is None, month))


def backfill_report(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Return the gold totals for each completed month, along with the run that completed it."""
    report = literal_rows(
        spark,
        completed_months(spark, gold_dir).items(),
        "month_index int, finished_in_run int",
    )
    for fact, total_cols in _REPORTED_TOTALS.items():
        gold_df = StoredTable(spark, fact.gold, gold_dir).read_or_empty()
        counts = gold_df.groupBy("month_index").agg(
            *total_aggregates(fact, *total_cols)
        )
        report = join_null_safe(report, counts, ["month_index"], "left").fillna(
            0, list(total_cols)
        )
    return report.selectExpr("* EXCEPT (finished_in_run)", "finished_in_run")


def _marker_dir(spark: SparkSession, gold_dir: str) -> Location:
    return Location(spark, f"{gold_dir}/_backfill")


def backfill_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    max_months: int | None = None,
    months_at_once: int = MONTHS_AT_ONCE,
) -> DataFrame:
    """Write the dimensions and up to ``max_months`` pending months of both fact tables to gold.

    Month partitions are overwritten rather than appended to, so a partially written month is safe to retry.
    """
    run_id = max(completed_months(spark, gold_dir).values(), default=0) + 1

    def backfill_month(month: Partition, unit_lookup: Lookup | None) -> None:
        for fact in FACTS:
            promote(spark, fact, silver_dir, gold_dir, [month], unit_lookup)
        (
            _marker_dir(spark, gold_dir)
            / f"month-{'null' if month is None else month}.run-{run_id}"
        ).touch()

    silver = read_silver(spark, silver_dir)
    months = pending_months(silver, gold_dir)[:max_months]
    copy_dimensions(spark, silver_dir, gold_dir)
    with staging() as stager:
        lines_df = StoredTable(spark, LINES.silver, silver_dir).read_partitions(months)
        unit_lookup = build_unit_lookup(silver, lines_df, stager) if months else None
        run_concurrently(
            spark,
            [partial(backfill_month, month, unit_lookup) for month in months],
            months_at_once,
        )
    return backfill_report(spark, gold_dir)
