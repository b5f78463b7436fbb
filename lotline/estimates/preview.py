"""A weighted sample of the order line fact table, small enough to import into a desktop BI tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotline.layers.lake import open_star
from lotline.layers.star import Star
from lotline.measures.definitions import measures
from lotline.operators.sampling import stratified_sample
from lotline.sources.storage import save_result
from lotline.sources.tables import GOLD_LINES

LINES_PER_STRATUM = 2000

_STRATUM_KEYS = ["plant_id", "family"]


def draw_stratified_sample(star: Star, lines_per_stratum: int, seed: int) -> DataFrame:
    """Sample up to ``lines_per_stratum`` lines per plant and family.

    Equal allocation makes estimates for small plants as precise as those for large ones.
    ``sample_weight`` is the number of lines that each sampled line represents.
    """
    lines = star.for_several_passes(
        star.lines_with("family").select(*GOLD_LINES.columns, "family")
    )
    sample = stratified_sample(
        lines, _STRATUM_KEYS, "order_id", lines_per_stratum, seed
    )
    return sample.selectExpr(
        "*",
        f"stratum_rows / least(stratum_rows, {lines_per_stratum:d}) AS sample_weight",
    )


def estimate_service_measures(sample: DataFrame) -> DataFrame:
    """Return the population size, sample size and estimated service measures for each stratum."""
    strata = sample.groupBy(*_STRATUM_KEYS, "stratum_rows", "sample_weight")
    return strata.agg(
        *measures("n_order_lines", "otif_pct", "backorder_rate_pct")
    ).selectExpr(
        *_STRATUM_KEYS,
        "stratum_rows AS n_order_lines",
        "n_order_lines AS n_sampled",
        "sample_weight",
        "otif_pct AS sample_otif_pct",
        "backorder_rate_pct AS sample_backorder_rate_pct",
    )


def sampled_kpi_preview(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    lines_per_stratum: int = LINES_PER_STRATUM,
    seed: int = 0,
) -> DataFrame:
    """Save a weighted stratified sample of gold lines and estimate service measures from it."""
    sample = draw_stratified_sample(
        open_star(spark, source_dir), lines_per_stratum, seed
    )
    return estimate_service_measures(save_result(sample, "sampled_lines", output_dir))
