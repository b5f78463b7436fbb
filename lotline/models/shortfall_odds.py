"""Estimate how much each deviation in a batch increases the odds that its order lines ship short."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lotline.layers.lake import open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import total_aggregates

_MAX_NEWTON_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-12
_FIT_SCHEMA = "plant_id string, n_order_lines bigint, n_short bigint, base_odds double, odds_ratio double"


def fit_shortfall_odds(star: Star) -> DataFrame:
    """Fit an unpenalised logistic regression per plant.

    Total and short-shipped line counts per deviation count are sufficient statistics, so Spark aggregates
    each plant to a few rows and the exact fit runs on those.
    """
    per_batch = star.lines.groupBy("plant_id", "batch_id").agg(
        *total_aggregates(LINES, "n_order_lines", "n_in_full")
    )
    batch_deviations = star.batches.where("deviation_count >= 0").select(
        "batch_id", "deviation_count"
    )
    line_counts = (
        per_batch.join(batch_deviations, "batch_id")
        .groupBy("plant_id", "deviation_count")
        .agg(
            F.sum("n_order_lines").alias("n_lines"),
            expr("sum(n_order_lines - n_in_full) AS n_short"),
        )
    )
    return line_counts.groupBy("plant_id").applyInPandas(_fit_plant, _FIT_SCHEMA)


def _fit_plant(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("deviation_count")
    deviations, n_lines, n_short = (
        counts[name].to_numpy(float)
        for name in ("deviation_count", "n_lines", "n_short")
    )
    x_short = deviations[n_short > 0]
    x_full = deviations[n_short < n_lines]
    # If a threshold separates short lines from full ones, there is no finite maximum likelihood estimate.
    has_overlap = (
        x_short.size
        and x_full.size
        and x_short[-1] > x_full[0]
        and x_short[0] < x_full[-1]
    )
    base_odds, odds_ratio = (
        np.exp(_logistic_fit(deviations, n_lines, n_short))
        if has_overlap
        else (None, None)
    )
    return pd.DataFrame(
        [
            (
                counts["plant_id"].iloc[0],
                counts["n_lines"].sum(),
                counts["n_short"].sum(),
                base_odds,
                odds_ratio,
            )
        ]
    )


def _logistic_fit(x: np.ndarray, trials: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Fit the intercept and slope using Newton's method with step halving on standardised ``x``."""
    mean = np.average(x, weights=trials)
    std = np.sqrt(np.average((x - mean) ** 2, weights=trials))
    design = np.column_stack([np.ones_like(x), (x - mean) / std])

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return events @ np.logaddexp(0, -logits) + (trials - events) @ np.logaddexp(
            0, logits
        )

    beta = np.array([np.log(events.sum() / (trials - events).sum()), 0.0])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = np.exp(-np.logaddexp(0, -design @ beta))
        fisher_information = design.T @ (
            design * (trials * probability * (1 - probability))[:, None]
        )
        step = np.linalg.lstsq(
            fisher_information, design.T @ (events - trials * probability)
        )[0]
        while loss(beta + step) > loss(beta) * (1 + _CONVERGENCE_TOLERANCE):
            step /= 2
        beta += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    slope = beta[1] / std
    return np.array([beta[0] - slope * mean, slope])


def shortfall_odds_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each plant's odds of a short shipment at zero deviations, and the odds ratio per deviation."""
    return fit_shortfall_odds(open_star(spark, source_dir))
