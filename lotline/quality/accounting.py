"""Reconcile row counts between the raw extracts and the stored bronze and silver layers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lotline.concurrency import run_concurrently
from lotline.errors import CheckFailed
from lotline.layers.bronze import ingest_extracts, read_bronze
from lotline.layers.silver import conform, read_silver, write_silver
from lotline.layers.star import BATCHES, LINES, Member, Star
from lotline.operators.counting import KeyDistribution
from lotline.operators.current import nan_as_null
from lotline.operators.reshape import union_all
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.scratch import output_folder
from lotline.sources.storage import save_result
from lotline.sources.tables import (
    DIM_CUSTOMER,
    ORDER_KEYED_TABLES,
    RAW_BATCHES,
    RAW_CUSTOMERS,
    Table,
)

_SOURCE_TABLES = {
    LINES: ORDER_KEYED_TABLES,
    BATCHES: (RAW_BATCHES,),
    DIM_CUSTOMER: (RAW_CUSTOMERS,),
}


def reconcile_row_counts(source: Extracts, bronze: Extracts, silver: Star) -> DataFrame:
    """Break down each bronze table's row count into exact duplicates, superseded versions, dropped and kept keys.

    ``n_source_rows`` and ``n_silver_rows`` are the source and target control totals.
    """

    def reconcile_member(member: Member) -> DataFrame:
        """Reconcile a member's source tables, partitioned identically to reuse one scan and shuffle of its keys."""
        tables = _SOURCE_TABLES[member]
        distribution = KeyDistribution(
            [source[table] for table in tables], *tables[0].key
        )
        return union_all(
            _reconcile_table(
                table, bronze[table], silver[member], distribution
            ).selectExpr("*", f"{n_source_rows:d}L AS n_source_rows")
            for table, n_source_rows in zip(tables, distribution.n_rows, strict=True)
        )

    return union_all(
        run_concurrently(
            source.spark,
            [partial(reconcile_member, member) for member in _SOURCE_TABLES],
        )
    )


def require_reconciled(row_counts: DataFrame) -> None:
    """Fail if the bronze row count differs from the source, or the silver row count from the number of kept keys."""
    mismatches = row_counts.filter(
        "n_rows != n_source_rows OR n_kept != n_silver_rows"
    ).collect()
    if mismatches:
        raise CheckFailed(
            f"layers do not account for their rows: {[row.asDict() for row in mismatches]}"
        )


def _counts_per_key(
    table: Table, bronze_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    versions = (
        nan_as_null(bronze_df, table)
        .groupBy(*table.columns)
        .agg(count("*").alias("copies"))
    )
    key_dfs = [
        versions.select(*table.key, "copies"),
        silver_df.selectExpr(*table.key, "true AS in_silver"),
    ]
    return (
        union_all(key_dfs)
        .groupBy(*table.key)
        .agg(
            F.sum("copies").alias("copies"),
            count("copies").alias("versions"),
            count("in_silver").alias("silver_rows"),
        )
    )


def _reconcile_table(
    table: Table,
    bronze_df: DataFrame,
    silver_df: DataFrame,
    distribution: KeyDistribution,
) -> DataFrame:
    part_pairs = zip(
        distribution.parts(bronze_df),
        distribution.parts(silver_df.select(*table.key)),
        strict=True,
    )
    key_counts = union_all(_counts_per_key(table, *pair) for pair in part_pairs)
    return key_counts.selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(copies), 0) AS n_rows",
        "coalesce(sum(copies - versions), 0) AS n_exact_repeats",
        "coalesce(sum(greatest(versions - 1, 0)), 0) AS n_superseded",
        "count_if(versions > 0 AND silver_rows = 0) AS n_dropped",
        "count_if(versions > 0 AND silver_rows > 0) AS n_kept",
        "coalesce(sum(silver_rows), 0) AS n_silver_rows",
    )


def account_for_rows(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Reconcile a raw directory's row counts with the layers built from it; save the report and fail on a mismatch."""
    lake = LakeLayout(root)
    source = read_extracts(spark, raw_dir)
    row_counts = reconcile_row_counts(
        source, read_bronze(lake.bronze, source.master), read_silver(spark, lake.silver)
    )
    saved_report = save_result(row_counts, "row_accounts", lake.reports)
    require_reconciled(saved_report)
    return saved_report.drop("n_source_rows", "n_silver_rows")


def layer_row_counts(
    spark: SparkSession, raw_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the extracts into bronze, write silver, and reconcile row counts across the layers."""
    lake = LakeLayout(output_folder(spark, output_dir))
    bronze = ingest_extracts(read_extracts(spark, raw_dir), lake.bronze)
    write_silver(conform(bronze), lake.silver, [LINES, BATCHES, DIM_CUSTOMER])
    return account_for_rows(spark, raw_dir, lake.root)
