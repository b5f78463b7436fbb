"""Predict quality release time as a base time per plant plus investigation days per deviation.

The model is a table with one row of coefficients per plant, which planners can read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from lotline.layers.lake import open_star
from lotline.models.evaluation import SPLIT_DAY, report_errors
from lotline.operators.joins import lookup_small
from lotline.sources.scratch import output_folder, stage
from lotline.sources.storage import save_result
from lotline.sources.tables import DIM_PLANT

# Weight, in batches, of the network-wide fit in each plant's fit. This shrinkage stabilises estimates for small plants.
NETWORK_WEIGHT = 5


def release_features(batches: DataFrame) -> DataFrame:
    """Select the features and label. Negative counts and durations are recording errors and are set to null."""
    return batches.selectExpr(
        "batch_id",
        "plant_id",
        "batch_start_day",
        "if(deviation_count >= 0, double(deviation_count), NULL) AS deviations",
        "if(batch_release_cycle_days >= 0, batch_release_cycle_days, NULL) AS actual_days",
    )


def fit_release_model(train_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Fit least squares per plant in a single pass. Plants with no released batches use the network-wide fit."""
    moments = stage(
        train_df.rollup("plant_id").agg(
            expr("regr_count(actual_days, deviations) AS n"),
            expr("regr_avgx(actual_days, deviations) AS mean_x"),
            expr("regr_avgy(actual_days, deviations) AS mean_y"),
            expr("regr_sxx(actual_days, deviations) AS sxx"),
            expr("regr_sxy(actual_days, deviations) AS sxy"),
            expr("avg(actual_days) AS mean_days"),
        )
    )
    network_fit = moments.filter("plant_id IS NULL").selectExpr(
        "zeroifnull(max(try_divide(sxy, sxx))) AS slope",
        "zeroifnull(max(mean_x)) AS mean_x",
        "coalesce(max(mean_y), max(mean_days), 0) AS mean_y",
        "zeroifnull(max(mean_days)) AS mean_days",
    )
    plant_moments = (
        plants.select("plant_id").join(moments, "plant_id", "left").fillna(0)
    )

    def apply_shrinkage(plant_total: str, plant_weight: str, network_field: str) -> str:
        return f"({plant_total} + {NETWORK_WEIGHT} * network.{network_field}) / ({plant_weight} + {NETWORK_WEIGHT})"

    return plant_moments.withColumn(
        "network", network_fit.select(struct("*")).scalar()
    ).selectExpr(
        "plant_id",
        f"{apply_shrinkage('sxy', 'sxx', 'slope')} AS days_per_deviation",
        f"{apply_shrinkage('n * mean_x', 'n', 'mean_x')} AS usual_deviations",
        f"{apply_shrinkage('n * mean_y', 'n', 'mean_y')} - days_per_deviation * usual_deviations AS base_days",
        "network.mean_days AS baseline_days",
    )


def predict_release(model: DataFrame, features: DataFrame) -> DataFrame:
    """Predict release days per batch, imputing missing deviation counts with the plant's smoothed mean."""
    return lookup_small(features, model, "plant_id").selectExpr(
        "batch_id",
        "actual_days",
        "greatest(base_days + days_per_deviation * coalesce(deviations, usual_deviations), 0) AS predicted_days",
        "baseline_days",
    )


def release_lag_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    split_day: int = SPLIT_DAY,
) -> DataFrame:
    """Train the release time model on batches started before ``split_day``, save it and score the holdout batches."""
    output_path = output_folder(spark, output_dir)
    star = open_star(spark, source_dir)
    features = release_features(star.batches)
    coefficients = fit_release_model(
        features.filter(col("batch_start_day") < split_day), star[DIM_PLANT]
    )
    model = save_result(coefficients, "release_lag_model", output_path)
    predictions = predict_release(
        model, features.filter(col("batch_start_day") >= split_day)
    )
    saved_predictions = save_result(predictions, "release_lag_predictions", output_path)
    metrics = saved_predictions.selectExpr(
        "avg(abs(predicted_days - actual_days)) AS model_mean_absolute_error",
        "avg(abs(baseline_days - actual_days)) AS baseline_mean_absolute_error",
    )
    report_errors(metrics, "release_lag_errors", output_path)
    return saved_predictions.drop("baseline_days")
