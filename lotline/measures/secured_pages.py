"""Report pages for all principals, showing what each sees under row-level security.

Pages are aggregated once per business unit and then expanded by principal, so more principals add no fact scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, row_number, when

from lotline.access.roles import expand_by_principal
from lotline.exports.bi_files import SAMPLE_LINES
from lotline.layers.lake import open_master, open_stored_star
from lotline.layers.star import BATCHES, FACTS, LINES, Star
from lotline.measures.definitions import (
    ALL_MEASURES,
    TOTALS,
    measures_from_totals,
    total_aggregates,
)
from lotline.operators.joins import lookup_small
from lotline.operators.reshape import subtotals, union_all
from lotline.sources.tables import ROLE_UNITS

PAGES = {
    "scorecard": [],
    "trend": ["month_index"],
    "plant": ["plant_id"],
    "fill": ["plant_id", "product_id"],
}

_CELL_KEYS = ["month_index", "plant_id", "product_id"]


def pages_per_principal(
    star: Star, role_units: DataFrame, sample_lines: int
) -> DataFrame:
    """Compute ``PAGES`` and line sample totals per principal. The plant page shows all batches to every principal."""
    base_totals = star.lines.groupBy("business_unit", *_CELL_KEYS).agg(
        *total_aggregates(LINES)
    )
    grouping_sets = {
        page: ["business_unit", *columns] for page, columns in PAGES.items()
    }
    page_totals = subtotals(
        base_totals, grouping_sets, *(F.sum(name).alias(name) for name in TOTALS[LINES])
    )

    mapped_lines = lookup_small(
        star.lines, role_units.select("business_unit"), "business_unit", "left_semi"
    )
    row_num = row_number().over(Window.partitionBy("business_unit").orderBy("order_id"))
    sampled = mapped_lines.withColumn("place", row_num).filter(
        col("place") <= sample_lines
    )
    sample_totals = sampled.groupBy("business_unit").agg(
        *total_aggregates(LINES), lit("sample").alias("level")
    )

    by_plant = star.batches.groupBy("plant_id").agg(
        *total_aggregates(BATCHES), lit("plant").alias("level")
    )
    all_principals = role_units.agg(collect_list("principal")).scalar()
    batch_totals = by_plant.withColumn("principals", all_principals).withColumn(
        "principal", explode("principals")
    )
    placeholders = role_units.selectExpr(
        "principal", "explode(array('scorecard', 'sample')) AS level"
    )

    combined = union_all(
        [
            expand_by_principal(union_all([page_totals, sample_totals]), role_units),
            batch_totals,
            placeholders,
        ]
    )
    pages = combined.groupBy("principal", col("level").alias("page"), *_CELL_KEYS).agg(
        *measures_from_totals(*ALL_MEASURES)
    )
    return pages.withColumn("n_batches", when(col("page") == "plant", col("n_batches")))


def report_pages_secured(
    spark: SparkSession, source_dir: str, sample_lines: int = SAMPLE_LINES
) -> DataFrame:
    """Build the scorecard, trend, plant and fill rate pages and the line sample for each mapped principal."""
    role_units = open_master(spark, source_dir)[ROLE_UNITS]
    return pages_per_principal(
        open_stored_star(spark, source_dir, FACTS), role_units, sample_lines
    )
