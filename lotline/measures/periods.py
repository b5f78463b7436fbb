"""Compare monthly measures with the year to date and the same month of the prior year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotline.functions.days import MONTHS_PER_YEAR
from lotline.layers.lake import open_star
from lotline.layers.star import Star
from lotline.measures.definitions import ALL_MEASURES, measures_from_totals
from lotline.measures.request import MeasureRequest, request_totals
from lotline.operators.reshape import unpivot_measures

# Per period, the offsets from a source month to the first and last reporting months that include its totals.
_PERIOD_OFFSETS = {
    "month_value": (0, 0),
    "year_to_date_value": (
        0,
        f"{MONTHS_PER_YEAR - 1} - pmod(month_index, {MONTHS_PER_YEAR})",
    ),
    "last_year_value": (MONTHS_PER_YEAR, MONTHS_PER_YEAR),
}


def compare_periods(
    star: Star, measure_names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group, non-empty month and measure. Years are twelve-month periods starting at month 0.

    The fact tables are scanned once to compute monthly totals. Like every other value, the year to date
    is therefore a ratio of totals rather than an average of monthly percentages.
    """
    group_cols = [*by, "month_index"]
    monthly_totals = request_totals(
        star, MeasureRequest(measure_names, group_cols)
    ).filter("month_index IS NOT NULL")
    stack_args = ", ".join(
        f"'{period}', {first}, {last}"
        for period, (first, last) in _PERIOD_OFFSETS.items()
    )
    per_period = (
        monthly_totals.selectExpr(
            "*",
            f"stack({len(_PERIOD_OFFSETS)}, {stack_args}) AS (period, first_lag, last_lag)",
        )
        .withColumn(
            "month_index",
            expr("explode(sequence(month_index + first_lag, month_index + last_lag))"),
        )
        .groupBy(*group_cols, "period")
        .agg(*measures_from_totals(*measure_names))
    )
    pivot_exprs = (
        expr(f"max(value) FILTER (WHERE period = '{period}') AS {period}")
        for period in _PERIOD_OFFSETS
    )
    return (
        unpivot_measures(per_period, [*group_cols, "period"])
        .groupBy(*group_cols, "measure")
        .agg(*pivot_exprs, expr("bool_or(period = 'month_value') AS has_rows"))
        .filter("has_rows")
        .drop("has_rows")
    )


def kpi_period_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report all measures per plant and month, with the year to date and the same month of the prior year."""
    return compare_periods(open_star(spark, source_dir), ALL_MEASURES, ["plant_id"])
