"""Compact the small files that repeated ingestion leaves in bronze.

The rows to compact are first written to a staging copy next to the table. The original files are overwritten only
after that copy is complete, so a failure at any point leaves one complete version for the next run to resume from.
"""

from __future__ import annotations

import math
import operator
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, zeroifnull

from lotline.concurrency import run_concurrently
from lotline.layers.bronze import (
    PLANT_PARTITION_COLUMN,
    RUN_ID_COLUMN,
    Rewrite,
    get_bronze_table,
    read_ingested_keys,
)
from lotline.operators.counting import value_counts
from lotline.operators.joins import broadcast_if_small, join_null_safe
from lotline.operators.reshape import union_all
from lotline.sources.layout import LakeLayout
from lotline.sources.scratch import stage, staged, temporary_folder
from lotline.sources.storage import NULL_PARTITION, StoredTable
from lotline.sources.tables import RAW_TABLES, Table

TARGET_FILE_BYTES = 128 * 1024**2
SORT_ROWS = 1_000_000

# Compaction rewrites an entire partition, so it only runs if it would cut the file count by at least this fraction.
_MIN_SAVING_RATIO = 0.25
_LARGE_FOLDERS_FILE = "files_per_large_folder.json"


def compact_table(
    spark: SparkSession, raw: Table, bronze_dir: str, target_bytes: int
) -> None:
    """Compact the partitions of a bronze table that have too many files for their size."""
    stored = get_bronze_table(spark, raw, bronze_dir)
    rewrite = Rewrite.upcoming(spark, raw, bronze_dir)
    if (stored.location / "_spark_metadata").exists():
        raise ValueError(
            f"{stored.path} is landed by a stream, whose log of files a compaction would invalidate"
        )
    is_resumed = rewrite.copied.exists()
    if not is_resumed:
        with staged(_folders_to_compact(stored, target_bytes)) as folders:
            if folders.isEmpty():
                return
            rows = join_null_safe(
                _with_folder(stored.read()),
                broadcast_if_small(folders),
                [PLANT_PARTITION_COLUMN],
                "left_semi",
            )
            rows.select(*stored.table.columns).write.mode("overwrite").parquet(
                rewrite.copy.path
            )
            large_folders = folders.filter(
                f"n_files > 1 OR n_rows > {SORT_ROWS}"
            ).select(PLANT_PARTITION_COLUMN, "n_files")
            (rewrite.folder / _LARGE_FOLDERS_FILE).write_json(large_folders.collect())
        rewrite.copied.touch()
    swap_in(rewrite, stored)
    rewrite.close()
    if not is_resumed:
        StoredTable(spark, raw, rewrite.folder.path).clear()


def swap_in(rewrite: Rewrite, stored: StoredTable) -> None:
    """Overwrite the partitions present in the staging copy, splitting large ones into files by key range."""
    spark = stored.spark
    large_folders = dict((rewrite.folder / _LARGE_FOLDERS_FILE).read_json())
    staging_df = _with_folder(
        spark.read.schema(stored.table.ddl).parquet(rewrite.copy.path)
    )
    folder_filters = {
        folder: col(PLANT_PARTITION_COLUMN).eqNullSafe(folder)
        for folder in large_folders
    }
    jobs = [
        partial(
            _compact_large_folder,
            stored,
            folder,
            staging_df.filter(folder_filters[folder]),
            large_folders[folder],
        )
        for folder in large_folders
    ]
    if stored.table.partition or not large_folders:
        small_folder_rows = staging_df.filter(
            ~reduce(operator.or_, folder_filters.values(), lit(False))
        ).repartition(PLANT_PARTITION_COLUMN)
        jobs.append(
            partial(
                StoredTable(
                    spark, stored.table, stored.parent, rebalance=False
                ).overwrite_touched,
                small_folder_rows,
            )
        )
    run_concurrently(spark, jobs)


def _compact_large_folder(
    stored: StoredTable, folder: str | None, rows: DataFrame, n_files: int
) -> None:
    """Sort a partition in chunks of up to roughly ``SORT_ROWS`` rows, then coalesce them into ``n_files`` files.

    Rows take far more space in memory than on disk, so this avoids sorting a whole file in one task,
    as a partitioned write would.
    """
    spark, table = stored.spark, stored.table
    partition_value = NULL_PARTITION if folder is None else quote(folder, safe="+")
    path = (
        f"{stored.path}/{PLANT_PARTITION_COLUMN}={partition_value}"
        if table.partition
        else stored.path
    )
    rows = rows.drop(PLANT_PARTITION_COLUMN)
    chunks_per_file = max(math.ceil(rows.count() / n_files / SORT_ROWS), 1)
    chunk_dir = temporary_folder(spark)
    try:
        sorted_df = rows.repartitionByRange(
            n_files * chunks_per_file, *rows.columns
        ).sortWithinPartitions(table.sorted_by)
        sorted_df.write.parquet(chunk_dir.path, "append", compression=table.codec)
        # Read each chunk separately to preserve the sort order; a single scan would order the files by size.
        chunk_paths = [
            f"{chunk_dir.path}/{file_name}"
            for file_name in chunk_dir.names()
            if file_name.startswith("part-")
        ]
        combined_df = union_all(
            spark.read.schema(rows.schema).parquet(chunk_path)
            for chunk_path in chunk_paths
        )
        combined_df.coalesce(n_files).write.parquet(
            path, "overwrite", compression=table.codec
        )
    finally:
        chunk_dir.remove()


def _with_folder(rows: DataFrame) -> DataFrame:
    """Add a constant partition column if there is none, so an unpartitioned table acts as a single partition."""
    return (
        rows
        if PLANT_PARTITION_COLUMN in rows.columns
        else rows.withColumn(PLANT_PARTITION_COLUMN, lit(""))
    )


def _folders_to_compact(stored: StoredTable, target_bytes: int) -> DataFrame:
    """Return the partitions to compact with their ``n_rows`` and target ``n_files``, without reading data columns."""
    rows = _with_folder(stored.read()).select(
        PLANT_PARTITION_COLUMN, "_metadata.file_name", "_metadata.file_size"
    )
    target_file_count = greatest(
        F.round(F.sum("file_size") / target_bytes), lit(1)
    ).cast("long")
    files_by_folder = (
        rows.groupBy(*rows.columns).count().groupBy(PLANT_PARTITION_COLUMN)
    )
    folder_stats = files_by_folder.agg(
        target_file_count.alias("n_files"),
        count("*").alias("n_now"),
        F.sum("count").alias("n_rows"),
    )
    return folder_stats.filter(
        col("n_files") <= (1 - _MIN_SAVING_RATIO) * col("n_now")
    ).drop("n_now")


def _files_per_plant(spark: SparkSession, bronze_dir: str, alias: str) -> DataFrame:
    def read_file_names(raw: Table) -> DataFrame:
        plant_expr = (
            "nullif(plant_id, '')" if "plant_id" in raw.fields else "string(NULL)"
        )
        rows = get_bronze_table(spark, raw, bronze_dir).read()
        return rows.selectExpr(
            f"'{raw.name}' AS table_name",
            f"{plant_expr} AS plant_id",
            "_metadata.file_name",
        )

    files_by_plant = union_all(map(read_file_names, RAW_TABLES)).groupBy(
        "table_name", "plant_id"
    )
    return files_by_plant.agg(count_distinct("file_name").alias(alias))


def compact_bronze(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small bronze files to about ``target_bytes`` and report row and file counts per table, plant and run.

    Row values and run IDs are preserved, and partitions that would gain little are skipped. After an interruption,
    other jobs reject the table that was being overwritten until compaction is rerun. The staging copy from the
    interrupted run remains under ``bronze/_rewrites`` and is no longer needed once the rerun completes.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    bronze_dir = LakeLayout(root).bronze
    compactions = {
        raw: partial(compact_table, spark, raw, bronze_dir, target_bytes)
        for raw in RAW_TABLES
    }
    interrupted_tables = [
        raw
        for raw in RAW_TABLES
        if Rewrite.upcoming(spark, raw, bronze_dir).copied.exists()
    ]
    run_concurrently(spark, [compactions[raw] for raw in interrupted_tables])
    file_counts_before = stage(_files_per_plant(spark, bronze_dir, "n_files_before"))
    run_concurrently(spark, compactions.values())

    keys = read_ingested_keys(spark, bronze_dir, "plant_id")
    keys_by_run = value_counts(keys, keys.count()).groupBy(
        "table_name", "plant_id", col(RUN_ID_COLUMN).alias("ingested_run")
    )
    report = keys_by_run.agg(
        zeroifnull(F.sum("n")).alias("n_rows"), count("key").alias("n_keys")
    )
    for file_counts in (
        file_counts_before,
        _files_per_plant(spark, bronze_dir, "n_files_after"),
    ):
        report = join_null_safe(
            report, file_counts, ["table_name", "plant_id"], "inner"
        )
    return report
