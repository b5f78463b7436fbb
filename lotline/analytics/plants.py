"""Plant workload: monthly strain indicators and work in progress at the start of each batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from lotline.layers.lake import open_star
from lotline.layers.star import BATCHES
from lotline.measures.definitions import (
    TOLERANCE,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.joins import lookup

_STRAIN_SIGNS = {
    "deviation_ratio": "deviation_rate_per_100_batches",
    "mfg_ratio": "batch_mfg_cycle_days",
    "release_ratio": "batch_release_cycle_days",
}


def compute_monthly_strain(batches: DataFrame) -> DataFrame:
    """Compare each plant's monthly measures with its baseline over all its batches, including those with no month."""
    totals = batches.groupBy("plant_id", "month_index").agg(*total_aggregates(BATCHES))
    strain_measures = measures_from_totals(*_STRAIN_SIGNS.values())
    monthly = totals.groupBy("plant_id", "month_index").agg(
        *measures_from_totals("n_batches"), *strain_measures
    )
    baselines = totals.groupBy("plant_id").agg(struct(*strain_measures).alias("norm"))
    return (
        monthly.filter("month_index IS NOT NULL")
        .join(baselines, "plant_id")
        .selectExpr(
            "plant_id",
            "month_index",
            "n_batches",
            *(
                f"if(norm.{measure} > 0, {measure} / norm.{measure}, NULL) AS {ratio}"
                for ratio, measure in _STRAIN_SIGNS.items()
            ),
            f"({' AND '.join(f'{ratio} - 1 > {TOLERANCE}' for ratio in _STRAIN_SIGNS)}) IS TRUE AS strained",
        )
    )


def compute_load_at_batch_start(batches: DataFrame) -> DataFrame:
    """Compute the plant's load at the start of each batch, excluding the batch itself.

    A running total per plant and day avoids a self-join. Batches start on whole days, so each stage
    covers the half-open interval ``[ceil(start), ceil(end))``.
    """
    stages = batches.selectExpr(
        "batch_id",
        "plant_id",
        "bigint(batch_start_day) AS day",
        "ceil(batch_mfg_end_day) AS made",
        "ceil(batch_release_day) AS released",
        "int((day < made) IS TRUE) AS making",
        "int((made < released) IS TRUE) AS waiting",
    )
    deltas = stages.selectExpr(
        "plant_id",
        """stack(3, day, making, 0,
                    made, -making, waiting,
                    released, 0, -waiting) AS (day, making_step, waiting_step)""",
    )
    running_window = Window.partitionBy("plant_id").orderBy("day")
    daily_load = deltas.groupBy("plant_id", "day").agg(
        F.sum(F.sum("making_step")).over(running_window).alias("n_making"),
        F.sum(F.sum("waiting_step")).over(running_window).alias("n_waiting"),
    )
    return lookup(stages, daily_load, ["plant_id", "day"]).selectExpr(
        "batch_id",
        "plant_id",
        "int(day) AS batch_start_day",
        "n_making - making AS n_in_manufacture",
        "n_waiting - int((made <= day AND day < released) IS TRUE) AS n_awaiting_release",
    )


def strained_plant_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag plant-months in which deviations, manufacturing time and release time all exceeded the plant's baseline."""
    return compute_monthly_strain(open_star(spark, source_dir).batches)


def batch_load_at_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the plant's other batches that were in manufacture or awaiting release when each batch started."""
    return compute_load_at_batch_start(open_star(spark, source_dir).batches)
