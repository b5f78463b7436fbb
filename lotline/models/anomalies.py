"""Detect anomalous batches relative to peers with the same plant and product.

Baselines use quartiles rather than mean and variance, so outliers do not inflate the spread
used to score them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotline.layers.lake import open_star
from lotline.operators.joins import lookup_small
from lotline.operators.reshape import subtotals
from lotline.sources.storage import save_result

MIN_PEERS = 20
ANOMALY_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_PEER_GROUPS = {
    "plant_product": ["plant_id", "product_id"],
    "plant": ["plant_id"],
    "product": ["product_id"],
}


@dataclass(frozen=True)
class Signal:
    """A monitored metric, with a minimum spread and a fallback peer group for small plant-product groups."""

    name: str
    value: str
    wider_peers: str
    min_spread: float


# Manufacturing time depends mostly on the product; release time and deviations depend mostly on the plant.
SIGNALS = (
    Signal("mfg", "batch_mfg_cycle_days", "product", min_spread=0.25),
    Signal("release", "batch_release_cycle_days", "plant", min_spread=0.25),
    Signal(
        "deviations",
        "if(deviation_count >= 0, double(deviation_count), NULL)",
        "plant",
        min_spread=1.0,
    ),
)


def compute_peer_baselines(batches: DataFrame) -> DataFrame:
    """Compute the non-null count, median and IQR-based spread for each peer group and signal."""

    def build_baseline_expr(signal: Signal) -> str:
        quartiles = f"percentile_approx({signal.value}, array(0.25, 0.5, 0.75))"
        spread = f"greatest(({quartiles}[2] - {quartiles}[0]) / {_NORMAL_IQR}, {signal.min_spread})"
        return f"struct(count({signal.value}) AS n, {quartiles}[1] AS median, {spread} AS spread) AS {signal.name}"

    return subtotals(
        batches,
        _PEER_GROUPS,
        *(expr(build_baseline_expr(signal)) for signal in SIGNALS),
    )


def score_batches(
    batches: DataFrame, baselines: DataFrame, min_peers: int, threshold: float
) -> DataFrame:
    """Compute a robust z-score per signal (null if missing), with the largest absolute score as ``anomaly_score``."""
    for level, join_keys in _PEER_GROUPS.items():
        level_baselines = baselines.filter(f"level = '{level}'").selectExpr(
            *join_keys, f"struct(*) AS {level}"
        )
        batches = lookup_small(batches, level_baselines, join_keys, "left")

    def build_score_expr(signal: Signal) -> str:
        primary = f"plant_product.{signal.name}"
        fallback = f"{signal.wider_peers}.{signal.name}"
        baseline = f"if({primary}.n >= {min_peers:d}, {primary}, {fallback})"
        return f"({signal.value} - {baseline}.median) / {baseline}.spread AS {signal.name}_score"

    abs_scores = {signal.name: f"abs({signal.name}_score)" for signal in SIGNALS}
    when_clauses = " ".join(
        f"WHEN {abs_score} THEN '{name}'" for name, abs_score in abs_scores.items()
    )
    return batches.selectExpr(
        "batch_id",
        "plant_id",
        "product_id",
        *map(build_score_expr, SIGNALS),
        f"greatest({', '.join(abs_scores.values())}, 0) AS anomaly_score",
        f"CASE nullif(anomaly_score, 0) {when_clauses} END AS main_signal",
        f"anomaly_score > {float(threshold)} AS is_anomalous",
    )


def batch_anomaly_scores(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    min_peers: int = MIN_PEERS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Save the peer baselines and score each batch on its cycle times and deviation count."""
    batches = open_star(spark, source_dir).batches
    return score_batches(
        batches,
        save_result(compute_peer_baselines(batches), "batch_norms", output_dir),
        min_peers,
        threshold,
    )
