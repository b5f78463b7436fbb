"""Reconcile published KPIs with the sources."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import nullifzero

from lotline.errors import CheckFailed
from lotline.exports.bi_files import measures_path, read_published_measures
from lotline.layers.gold import derive_gold
from lotline.layers.lake import is_data_root, open_extracts, open_star
from lotline.layers.star import Star
from lotline.measures.definitions import TOLERANCE
from lotline.measures.kpis import kpis
from lotline.operators.joins import join_null_safe
from lotline.operators.reshape import unpivot_measures
from lotline.quality.verdicts import save_report_with_verdict
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.flat_files import write_json_object
from lotline.sources.layout import source_path
from lotline.sources.locations import Location
from lotline.sources.scratch import output_folder
from lotline.sources.tables import PLANTS, PRODUCTS, RAW_ORDERS, RAW_TABLES

# The last day of the standard 24-month horizon.
PUBLISHED_THROUGH_DAY = 719


def recompute_measures(extracts: Extracts) -> DataFrame:
    """Recompute (measure, value) rows with a single SQL query that is independent of the layers and their code."""
    query = (
        files(__package__)
        .joinpath("independent_measures.sql")
        .read_text(encoding="utf-8")
    )
    return extracts.spark.sql(
        query,
        **{table.name: extracts[table] for table in (*RAW_TABLES, PLANTS, PRODUCTS)},
    )


def compare_measures(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare two sets of (``keys``, measure, value) rows with a full outer join. Missing values count as null."""
    joined_df = join_null_safe(
        left.withColumnRenamed("value", "left_value"),
        right.withColumnRenamed("value", "right_value"),
        [*keys, "measure"],
        "full",
    )
    return joined_df.selectExpr(
        "*",
        "abs(left_value - right_value) AS abs_diff",
        f"coalesce(abs_diff < {TOLERANCE}, left_value <=> right_value) AS matches",
    )


def reconcile_published(
    extracts: Extracts, published_path: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the published JSON with the extracts, save the report, then fail if any measure differs."""
    published = unpivot_measures(
        read_published_measures(extracts.spark, published_path)
    )
    comparison = compare_measures(published, recompute_measures(extracts))
    report = save_report_with_verdict(
        comparison.withColumnsRenamed(
            {"left_value": "gold_value", "right_value": "raw_value"}
        ),
        "reconciliation",
        output_dir,
        ["bool_and(matches) AS all_match", "max(abs_diff) AS max_abs_diff"],
    )
    mismatches = sorted(
        name
        for (name,) in report.rows.filter("NOT matches").select("measure").collect()
    )
    if mismatches:
        raise CheckFailed(
            f"published measures differ from the extracts: {', '.join(mismatches)}"
        )
    return report.rows.withColumn(
        "all_match", report.verdict.select("all_match").scalar()
    )


def cell_differences(published: Star, source: Star) -> DataFrame:
    """Return the measures that differ between two star schemas, by plant and month."""
    group_columns = ["plant_id", "month_index"]

    def compute_measure_values(star: Star) -> DataFrame:
        null_if_zero_exprs = {
            name: nullifzero(name) for name in ("n_order_lines", "n_batches")
        }
        return unpivot_measures(
            kpis(star, *group_columns).withColumns(null_if_zero_exprs), group_columns
        )

    differences = compare_measures(
        compute_measure_values(published), compute_measure_values(source), group_columns
    ).filter("NOT matches")
    return differences.selectExpr(
        *group_columns,
        "measure",
        "left_value AS published_value",
        "right_value AS source_value",
        """CASE WHEN left_value IS NULL THEN 'only_source'
                WHEN right_value IS NULL THEN 'only_published' ELSE 'differs' END AS status""",
    )


def reconcile_measures(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    published_path: str | None = None,
) -> DataFrame:
    """Validate published measures against the raw extracts, deriving them first if ``published_path`` is not given.

    A data root is rejected as ``raw_dir``, because its bronze layer is part of what is being validated.
    """
    if not Location(spark, source_path(raw_dir, RAW_ORDERS)).exists():
        raise ValueError(f"{raw_dir} is not a folder of raw extracts")
    extracts = read_extracts(spark, raw_dir)
    report_dir = output_folder(spark, output_dir)
    if published_path is None:
        published_path = measures_path(report_dir)
        write_json_object(kpis(derive_gold(extracts)), published_path)
    return reconcile_published(extracts, published_path, report_dir)


def reconcile_by_plant_month(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    published_through_day: int = PUBLISHED_THROUGH_DAY,
) -> DataFrame:
    """Find stale published KPIs by plant, month and measure, and save the report and verdict.

    For a data root, the published KPIs come from its stored gold layer. For a raw directory, they are
    derived from the extracts as of ``published_through_day``.
    """
    extracts = open_extracts(spark, source_dir)
    if is_data_root(spark, source_dir):
        published = open_star(spark, source_dir)
    else:
        published = derive_gold(extracts.through(published_through_day))
    differences = cell_differences(published, derive_gold(extracts))
    verdict_exprs = ["count(*) = 0 AS all_match", "count(*) AS n_differences"]
    return save_report_with_verdict(
        differences, "plant_month_differences", output_dir, verdict_exprs
    ).rows
