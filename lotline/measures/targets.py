"""Report page comparing plant KPIs with their targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from lotline.access.roles import open_star_for_principal
from lotline.layers.lake import open_master
from lotline.layers.star import Star
from lotline.measures.definitions import MEASURES, TOLERANCE
from lotline.measures.request import MeasureRequest, evaluate_request
from lotline.operators.reshape import unpivot_measures
from lotline.sources.tables import DIM_PLANT, KPI_TARGETS

LOWER_IS_BETTER = (
    "backorder_rate_pct",
    "deviation_rate_per_100_batches",
    "batch_mfg_cycle_days",
    "batch_release_cycle_days",
)


def target_page(star: Star, targets: DataFrame) -> DataFrame:
    """Return one row per plant for each of the nine ratio measures, even if the actual or target is missing."""
    ratio_measures = [name for name, measure in MEASURES.items() if measure.denominator]
    plants = star[DIM_PLANT].selectExpr("plant_id", "name AS plant_name")
    by_plant = plants.join(
        evaluate_request(star, MeasureRequest(ratio_measures, ["plant_id"])),
        "plant_id",
        "left",
    )
    actuals = unpivot_measures(by_plant, plants.columns)
    joined = actuals.join(
        targets.filter("NOT isnan(target_value)"), ["plant_id", "measure"], "left"
    )
    difference = col("value") - col("target_value")
    gap = when(F.abs(difference) < TOLERANCE, 0.0).otherwise(difference)
    status = (
        when(isnull("target_value"), "no_target")
        .when(isnull("value"), "no_data")
        .when(
            when(col("measure").isin(*LOWER_IS_BETTER), -gap).otherwise(gap) >= 0, "met"
        )
        .otherwise("missed")
    )
    actual = col("value").alias("actual_value")
    return joined.select(
        *plants.columns,
        "measure",
        actual,
        "target_value",
        gap.alias("gap"),
        status.alias("status"),
    )


def kpi_against_target(
    spark: SparkSession,
    source_dir: str,
    principal: str | None = None,
    secured: bool = False,
) -> DataFrame:
    """Compare each plant's nine ratio measures with their targets, reporting the gap and status."""
    targets = open_master(spark, source_dir)[KPI_TARGETS]
    return target_page(
        open_star_for_principal(spark, source_dir, principal, secured), targets
    )
