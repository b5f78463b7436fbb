"""Report pages. Each page selects shared measures and a grouping rather than defining its own measures.

Jobs apply row-level security to order lines when given a ``principal``, or when ``secured`` for the signed-in user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from lotline.access.roles import (
    resolve_principal,
    expand_by_principal,
    open_star_for_principal,
)
from lotline.functions.qc import CONDITIONAL_PASS, FAIL, PASS
from lotline.layers.lake import open_master, open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import (
    LINE_MEASURES,
    TOLERANCE,
    measures,
    total_aggregates,
)
from lotline.measures.kpis import kpis_with_subtotals
from lotline.measures.request import MeasureRequest, evaluate_request
from lotline.sources.tables import ROLE_UNITS

_SCORECARD_MEASURES = (
    "otif_pct",
    "order_fill_rate_pct",
    "on_time_delivery_pct",
    "in_full_delivery_pct",
    "n_order_lines",
)
_QC_COUNTS = {"n_pass": PASS, "n_conditional_pass": CONDITIONAL_PASS, "n_fail": FAIL}


def scorecard_page(star: Star) -> DataFrame:
    """Return overall and monthly KPIs. The ``level`` column distinguishes the grand total from the null month."""
    return kpis_with_subtotals(
        star, _SCORECARD_MEASURES, {"total": [], "month": ["month_index"]}
    )


def quality_page(star: Star) -> DataFrame:
    """Aggregate quality by plant and family. Missing, misspelt and annotated QC results count as ``n_other``."""
    grouped = star.batches_with("family").groupBy("plant_id", "family")
    aggregated = grouped.agg(
        *measures("n_batches", "rft_pct", "deviation_rate_per_100_batches"),
        *(
            count_if(col("qc_result") == result).alias(name)
            for name, result in _QC_COUNTS.items()
        ),
    )
    return aggregated.selectExpr(
        "*", f"n_batches - ({' + '.join(_QC_COUNTS)}) AS n_other"
    )


def cycle_time_page(star: Star) -> DataFrame:
    """Return mean manufacturing and release days per plant and month, ignoring null cycle times."""
    request = MeasureRequest(
        ["n_batches", "batch_mfg_cycle_days", "batch_release_cycle_days"],
        ["plant_id", "month_index"],
    )
    bottleneck_expr = (
        f"(batch_release_cycle_days - batch_mfg_cycle_days > {TOLERANCE}) IS TRUE"
    )
    return evaluate_request(star, request).selectExpr(
        "*", f"{bottleneck_expr} AS release_is_bottleneck"
    )


def fill_rate_page(star: Star) -> DataFrame:
    """Return fill and backorder rates per plant and product. Grouping by product gives each row a single unit."""
    grouped = star.lines_with("base_unit").groupBy(
        "plant_id", "product_id", "base_unit"
    )
    return grouped.agg(
        *total_aggregates(LINES, "n_order_lines", "qty_ordered", "qty_shipped"),
        *measures("order_fill_rate_pct", "backorder_rate_pct"),
    )


def drill_through_lines(star: Star) -> DataFrame:
    """Select order line details for the fill rate drill-through, including the shortfall quantity."""
    return star.lines.selectExpr(
        "order_id",
        "plant_id",
        "product_id",
        "customer_id",
        "business_unit",
        "batch_id",
        "month_index",
        "qty_ordered",
        "qty_shipped",
        "qty_ordered - qty_shipped AS qty_short",
        "backorder",
        "otif",
    )


def most_backordered_cell(lines: DataFrame) -> tuple[str | None, str | None]:
    """Return the plant and product with the most backorders, or ``(None, None)`` if there are no lines."""
    backorder_counts = lines.groupBy("plant_id", "product_id").agg(
        *total_aggregates(LINES, "n_backorder")
    )
    top_row = backorder_counts.orderBy(
        desc("n_backorder"), "plant_id", "product_id"
    ).first()
    return (top_row.plant_id, top_row.product_id) if top_row else (None, None)


def business_unit_page(
    star: Star, role_units: DataFrame, measure_names: tuple[str, ...] = LINE_MEASURES
) -> DataFrame:
    """Aggregate by business unit before expanding by principal, so shared units are not double-counted."""
    by_unit = evaluate_request(star, MeasureRequest(measure_names, ["business_unit"]))
    return expand_by_principal(by_unit, role_units).select(
        "principal", *by_unit.columns
    )


def report_otif_scorecard(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Build the executive scorecard: OTIF and its components, overall and by month."""
    return scorecard_page(
        open_star_for_principal(spark, source_dir, principal, secured)
    )


def report_quality_by_plant_family(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Report right-first-time, deviation rate and QC results per plant and product family."""
    return quality_page(open_star_for_principal(spark, source_dir, principal, secured))


def qc_result_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report batch counts and quality measures per raw QC result, exposing inconsistent spellings."""
    measure_names = [
        "n_batches",
        "rft_pct",
        "deviation_rate_per_100_batches",
        "batch_release_cycle_days",
    ]
    return evaluate_request(
        open_star(spark, source_dir), MeasureRequest(measure_names, ["qc_result"])
    )


def report_cycle_time_trend(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Report monthly cycle times per plant, flagging where release takes longer than manufacturing."""
    return cycle_time_page(
        open_star_for_principal(spark, source_dir, principal, secured)
    )


def report_fill_and_backorders(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Report fill rate and backorder rate per plant and product."""
    return fill_rate_page(
        open_star_for_principal(spark, source_dir, principal, secured)
    )


def report_drill_through(
    spark: SparkSession,
    source_dir: str,
    plant_id: str | None = None,
    product_id: str | None = None,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Return the order lines for one plant and product, defaulting to the pair with the most backorders."""
    if (plant_id is None) != (product_id is None):
        raise ValueError("name a cell by both plant_id and product_id, or by neither")
    star = open_star_for_principal(spark, source_dir, principal, secured)
    lines = drill_through_lines(star)
    if plant_id is None:
        lines = star.for_several_passes(lines)
        plant_id, product_id = most_backordered_cell(lines)
    return lines.filter(
        (col("plant_id") == plant_id) & (col("product_id") == product_id)
    )


def report_business_unit_secured(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Report service measures by business unit for the effective principal, or for all principals if there is none."""
    role_units = open_master(spark, source_dir)[ROLE_UNITS]
    effective_principal = resolve_principal(spark, principal, secured)
    grants = (
        role_units
        if effective_principal is None
        else role_units.filter(col("principal") == effective_principal)
    )
    return business_unit_page(
        open_star_for_principal(spark, source_dir, effective_principal, secured), grants
    )
