"""Range checks for the measures, overall and in every report cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from lotline.errors import CheckFailed
from lotline.layers.lake import open_star
from lotline.layers.star import LINES, Star
from lotline.measures.definitions import ALL_MEASURES, MEASURES, TOLERANCE, Measure
from lotline.measures.kpis import kpis_with_subtotals
from lotline.sources.literals import literal_rows
from lotline.sources.scratch import stage

LEVELS = {
    "total": [],
    "plant": ["plant_id"],
    "cell": ["plant_id", "product_id", "month_index"],
}
_RATIOS = [measure for measure in MEASURES.values() if measure.denominator]


def require_one_row_per_group(breakdown: DataFrame, group_columns: list[str]) -> None:
    """Fail if a breakdown has duplicate groups, e.g. from join fan-out on a dimension with duplicate keys."""
    duplicate = (
        breakdown.groupBy(*group_columns)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .first()
    )
    if duplicate:
        raise CheckFailed(
            f"a breakdown holds a group more than once: {duplicate.asDict()}"
        )


def measure_ranges(star: Star) -> DataFrame:
    """Return the group, null and out-of-range counts and the min and max value for each level and measure."""
    breakdowns = stage(kpis_with_subtotals(star, ALL_MEASURES, LEVELS))
    require_one_row_per_group(breakdowns, ["level", *LEVELS["cell"]])
    observed = (
        breakdowns.selectExpr(
            "level", f"inline(array({', '.join(map(_observation_expr, _RATIOS))}))"
        )
        .filter("level = 'total' OR n_fact_rows > 0")
        .groupBy("level", "measure")
        .agg(
            count("*").alias("n_groups"),
            count_if(isnull("value")).alias("n_missing"),
            count_if("impossible").alias("n_out_of_range"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    level_measure_pairs = [
        (level, measure.name) for level in LEVELS for measure in _RATIOS
    ]
    expected = literal_rows(
        star.spark, level_measure_pairs, "level string, measure string"
    )
    return expected.join(observed, expected.columns, "left").fillna(
        0, ["n_groups", "n_missing", "n_out_of_range"]
    )


def _observation_expr(measure: Measure) -> str:
    out_of_range_expr = (
        f"{measure.name} NOT BETWEEN 0 AND 100"
        if measure.percent
        else f"{measure.name} <= {TOLERANCE}"
    )
    count_column = "n_order_lines" if measure.fact is LINES else "n_batches"
    return (
        f"struct('{measure.name}' AS measure, {measure.name} AS value,"
        f" {out_of_range_expr} AS impossible, {count_column} AS n_fact_rows)"
    )


def dq_measure_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each measure is non-null and within its valid range overall, per plant and per report cell."""
    return measure_ranges(open_star(spark, source_dir))
