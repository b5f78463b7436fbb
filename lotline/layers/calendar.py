"""Date dimension with one row per day."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from lotline.errors import CheckFailed
from lotline.functions.days import DAYS_PER_MONTH, month_of

STANDARD_HORIZON_MONTHS = 24

# One task is enough for any realistic calendar, but a single mistyped day can expand it to millions of rows.
_DAYS_PER_TASK = 10_000_000
# Days at or above this limit overflow the month_index column.
_DAY_LIMIT = DAYS_PER_MONTH * 2**31
_LINE_DAY_COLUMNS = (
    "order_date_day, promised_date_day, ship_date_day, delivery_date_day"
)
_BATCH_DAY_COLUMNS = "batch_start_day, batch_mfg_end_day, batch_release_day"


class MonthSpan(NamedTuple):
    """An inclusive range of calendar months."""

    first: int
    last: int

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in the span."""
        start = self.first * DAYS_PER_MONTH
        end = (self.last + 1) * DAYS_PER_MONTH
        days_df = spark.range(
            start, end, numPartitions=1 + (end - start) // _DAYS_PER_TASK
        )
        return days_df.select(
            col("id").alias("day_index"), month_of("id").alias("month_index")
        )

    def after(self, removed: MonthSpan, added: MonthSpan) -> MonthSpan | None:
        """Return the span after removing and adding rows, or None if it must be recomputed from the remaining rows."""
        may_shrink = (
            removed.first == self.first < added.first
            or removed.last == self.last > added.last
        )
        return (
            None
            if may_shrink
            else MonthSpan(min(self.first, added.first), max(self.last, added.last))
        )


def compute_month_span(lines_df: DataFrame, batches_df: DataFrame) -> MonthSpan:
    """Return the standard horizon, extended by whole months to cover both fact tables.

    Promised and delivery dates can fall after the last order month, so a fixed horizon would leave them without a
    calendar row. An out-of-range day raises ``CheckFailed`` with the row's ID so it can be corrected at the source.
    """
    bounds_df = _select_day_bounds(lines_df, "order", _LINE_DAY_COLUMNS).union(
        _select_day_bounds(batches_df, "batch", _BATCH_DAY_COLUMNS)
    )
    earliest, latest = bounds_df.agg(
        zeroifnull(F.min("earliest")), zeroifnull(F.max("latest"))
    ).first()
    if earliest < -_DAY_LIMIT or latest >= _DAY_LIMIT:
        invalid_day = latest if latest >= _DAY_LIMIT else earliest
        row_label = (
            bounds_df.filter(
                (col("earliest") == invalid_day) | (col("latest") == invalid_day)
            )
            .agg(F.min("row"))
            .first()[0]
        )
        raise CheckFailed(
            f"{row_label} mentions day {invalid_day:.0f}, which lies beyond any calendar"
        )
    first_month, last_month = (
        math.floor(day / DAYS_PER_MONTH) for day in (earliest, latest)
    )
    return MonthSpan(min(first_month, 0), max(last_month, STANDARD_HORIZON_MONTHS - 1))


def build_calendar(lines_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Build the date dimension for the range that ``compute_month_span`` returns for both fact tables."""
    return compute_month_span(lines_df, batches_df).days(lines_df.sparkSession)


def _select_day_bounds(df: DataFrame, entity: str, day_columns: str) -> DataFrame:
    label_expr = f"'{entity} ' || {entity}_id AS row"
    return df.selectExpr(
        label_expr,
        f"least({day_columns}) AS earliest",
        f"greatest({day_columns}) AS latest",
    )
