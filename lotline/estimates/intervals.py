"""Confidence intervals for OTIF using a cluster bootstrap.

Outcomes are correlated within a batch, so whole batches are resampled; treating lines as independent
would make the interval far too narrow. Each batch gets a Poisson(1) weight per resample, a form of
sampling with replacement that needs no coordination between tasks (Hanley and MacGibbon, "Creating
non-parametric bootstrap samples using Poisson frequencies", 2006).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lotline.layers.lake import open_star
from lotline.layers.star import LINES
from lotline.measures.definitions import measures_from_totals, total_aggregates

RESAMPLES = 2000

_RESAMPLE_TOTALS_SCHEMA = "plant_id string, resample int, n_clusters bigint, n_order_lines bigint, n_otif bigint"


def bootstrap_otif_intervals(lines: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each plant's OTIF.

    Batches with identical counts are interchangeable, so they are grouped and each group is sampled once
    with its own seed. Resampling cost barely grows with the data, and the bounds do not depend on partitioning.
    """
    cluster_groups = (
        lines.groupBy("plant_id", "batch_id")
        .agg(*total_aggregates(LINES, "n_order_lines", "n_otif"))
        .groupBy("plant_id", "n_order_lines", "n_otif")
        .agg(count("*").alias("n_clusters"))
        .selectExpr(
            "*",
            f"shiftrightunsigned(xxhash64({seed:d}L, plant_id, n_order_lines, n_otif), 1) AS seed",
        )
    )
    resampled = (
        cluster_groups.mapInPandas(
            partial(_compute_resample_totals, resamples=resamples),
            _RESAMPLE_TOTALS_SCHEMA,
        )
        .groupBy("plant_id", "resample")
        .agg(F.sum("n_clusters").alias("n_clusters"), *measures_from_totals("otif_pct"))
    )
    return resampled.groupBy("plant_id").agg(
        expr("max(n_clusters) FILTER (WHERE resample = 0) AS n_clusters"),
        expr("max(otif_pct) FILTER (WHERE resample = 0) AS otif_pct"),
        expr("percentile(otif_pct, 0.025) FILTER (WHERE resample > 0) AS low_pct"),
        expr("percentile(otif_pct, 0.975) FILTER (WHERE resample > 0) AS high_pct"),
    )


def _compute_resample_totals(
    chunks: Iterator[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield each chunk's partial totals per plant and resample. Resample 0 is the observed data."""
    for chunk in chunks:
        for plant_id, cluster_groups in chunk.groupby("plant_id"):
            sums = np.zeros((resamples + 1, 3), dtype=np.int64)
            for group in cluster_groups.itertuples():
                weights = np.random.default_rng(group.seed).poisson(
                    group.n_clusters, resamples + 1
                )
                weights[0] = group.n_clusters
                sums += np.outer(weights, [1, group.n_order_lines, group.n_otif])
            partial_totals = pd.DataFrame(
                sums, columns=["n_clusters", "n_order_lines", "n_otif"]
            )
            yield partial_totals.assign(
                plant_id=plant_id, resample=partial_totals.index
            )


def otif_confidence_intervals(
    spark: SparkSession, source_dir: str, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Report each plant's OTIF with a 95% confidence interval, to separate real differences from noise."""
    return bootstrap_otif_intervals(open_star(spark, source_dir).lines, resamples, seed)
