"""Adjust for product and customer mix so that plants and months are comparable.

Both jobs use iterative proportional fitting (raking). It needs only per-cell totals, so Spark scans
the fact table once regardless of the number of iterations.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotline.layers.lake import open_extracts, open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import measures_from_totals, total_aggregates
from lotline.operators.joins import lookup_small
from lotline.operators.raking import Margin, fit_margins
from lotline.sources.tables import REGION_UNITS

ITERATIONS = 20

_CYCLE_TIME_MARGINS = (
    Margin("base", ["product_id"], "product_days"),
    Margin("factor", ["plant_id", "month_index"], "plant_month_days"),
)
_NETWORK_MARGINS = (
    Margin("family_weight", ["family"], "family_lines"),
    Margin("region_weight", ["region"], "region_lines"),
)


def fit_cycle_time_factors(batches: DataFrame, iterations: int) -> DataFrame:
    """Fit manufacturing time as a per-product base time multiplied by a plant-month factor."""
    cell_totals = (
        batches.filter("batch_mfg_cycle_days > 0")
        .groupBy("plant_id", "month_index", "product_id")
        .agg(count("*").alias("n"), F.sum("batch_mfg_cycle_days").alias("days"))
    )
    fitted = fit_margins(
        _with_targets(cell_totals, "days", _CYCLE_TIME_MARGINS),
        "n",
        _CYCLE_TIME_MARGINS,
        iterations,
    )
    return fitted.groupBy("plant_id", "month_index").agg(
        expr("sum(n) AS n_batches"),
        expr("sum(days) / sum(n) AS mean_cycle_days"),
        expr("sum(n * base) / sum(n) AS expected_cycle_days"),
        expr("max(factor) AS strain_factor"),
    )


def raked_otif(star: Star, region_units: DataFrame, iterations: int) -> DataFrame:
    """Reweight each plant's order lines to the network-wide family and region mix. Unknown regions form one group.

    Targets are left as counts: normalising by the total line count would only scale every weight by a constant.
    """
    regions = region_units.selectExpr("region AS customer_region", "region")
    lines = lookup_small(
        star.lines_with("family", "customer_region"), regions, "customer_region", "left"
    )
    cell_totals = lines.groupBy("plant_id", "family", "region").agg(
        *total_aggregates(LINES, "n_order_lines", "n_otif")
    )
    cells_with_targets = _with_targets(cell_totals, "n_order_lines", _NETWORK_MARGINS)
    fitted = fit_margins(
        cells_with_targets,
        "n_order_lines",
        _NETWORK_MARGINS,
        iterations,
        within=["plant_id"],
    )
    weighted = fitted.selectExpr("*", "family_weight * region_weight AS weight")
    return weighted.groupBy("plant_id").agg(
        *measures_from_totals("n_order_lines", "otif_pct"),
        expr(
            "100 * sum(weight * n_otif) / sum(weight * n_order_lines) AS adjusted_otif_pct"
        ),
        expr(
            "pow(sum(weight * n_order_lines), 2) / sum(weight * weight * n_order_lines) AS effective_lines"
        ),
    )


def _with_targets(
    cell_totals: DataFrame, observed_col: str, margins: tuple[Margin, ...]
) -> DataFrame:
    """Add a target column for each margin: the sum of ``observed_col`` partitioned by the margin's keys."""
    return cell_totals.withColumns(
        {
            margin.target: F.sum(observed_col).over(Window.partitionBy(*margin.keys))
            for margin in margins
        }
    )


def cycle_time_effects(
    spark: SparkSession, source_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate each plant-month's multiplicative effect on manufacturing time, adjusted for product mix."""
    return fit_cycle_time_factors(open_star(spark, source_dir).batches, iterations)


def mix_adjusted_otif(
    spark: SparkSession, source_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each plant's OTIF, adjusted to the network-wide mix of product families and customer regions."""
    return raked_otif(
        open_star(spark, source_dir),
        open_extracts(spark, source_dir)[REGION_UNITS],
        iterations,
    )
