"""Bronze layer: unmodified raw extracts, with each row tagged with its ingestion run ID."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    crc32,
    isnull,
    lit,
    nullif,
    substring,
    url_encode,
)

from lotline.concurrency import run_concurrently
from lotline.errors import CheckFailed
from lotline.operators.reshape import union_all
from lotline.operators.slices import can_write_without_shuffle, read_in_slices
from lotline.sources.extracts import Extracts, read_extracts
from lotline.sources.layout import LakeLayout
from lotline.sources.locations import Location
from lotline.sources.master import MasterData
from lotline.sources.scratch import output_folder
from lotline.sources.storage import StoredTable
from lotline.sources.tables import DENSE_CODEC, ORDER_KEYED_TABLES, RAW_TABLES, Table

RUN_ID_COLUMN = "_ingested_at_run"
FIRST_RUN = 1

# Not every plant ID is a valid directory name, so partition by an encoded value and keep the ID in the data files.
PLANT_PARTITION_COLUMN = "plant_folder"


@dataclass(frozen=True)
class Rewrite:
    """An attempt to rewrite a bronze table from ``copy``. Once ``copied`` exists, the table may be partially written."""

    raw: Table
    folder: Location

    @staticmethod
    def upcoming(spark: SparkSession, table: Table, bronze_dir: str) -> Rewrite:
        """Return the unfinished attempt if there is one, otherwise the next attempt."""
        attempts_dir = Location(spark, f"{bronze_dir}/_rewrites/{table.name}")
        latest = max(map(int, attempts_dir.names()), default=1)
        return Rewrite(
            table,
            attempts_dir / str(latest + (attempts_dir / f"{latest}/_CLOSED").exists()),
        )

    @property
    def copy(self) -> Location:
        return self.folder / self.raw.name

    @property
    def copied(self) -> Location:
        return self.folder / "_COPIED"

    def close(self) -> None:
        """Close the attempt, marking the table as consistent again."""
        (self.folder / "_CLOSED").touch()


def get_bronze_table(spark: SparkSession, table: Table, bronze_dir: str) -> StoredTable:
    """Return an extract's bronze table. Files are sorted by key; only orders and batches are partitioned by plant."""
    partition_fields = (
        {PLANT_PARTITION_COLUMN: "string"} if "plant_id" in table.fields else {}
    )
    fields = {**table.fields, RUN_ID_COLUMN: "int", **partition_fields}
    codec = DENSE_CODEC if table in ORDER_KEYED_TABLES else None
    return StoredTable(
        spark,
        Table(
            table.name, fields, *partition_fields, sorted_by=table.key[0], codec=codec
        ),
        bronze_dir,
    )


def _get_intact_table(
    spark: SparkSession, table: Table, bronze_dir: str
) -> StoredTable:
    if Rewrite.upcoming(spark, table, bronze_dir).copied.exists():
        raise CheckFailed(
            f"the compaction of {table.name} in {bronze_dir} was interrupted; run it again first"
        )
    return get_bronze_table(spark, table, bronze_dir)


def plant_partition_value(plant_id: Column) -> Column:
    """Encode a plant ID as a path-safe partition value of bounded length. Empty IDs go to the null partition."""
    non_empty_id = nullif(plant_id, lit(""))
    return concat(
        substring(url_encode(non_empty_id), 1, 40), lit("-"), F.hex(crc32(non_empty_id))
    )


def to_bronze_rows(df: DataFrame, table: Table, run: int) -> DataFrame:
    """Add the run ID and, where applicable, the plant partition column to a batch or streaming extract."""
    tagged_df = df.withColumn(RUN_ID_COLUMN, lit(run))
    return (
        tagged_df.withColumn(
            PLANT_PARTITION_COLUMN, plant_partition_value(col("plant_id"))
        )
        if "plant_id" in table.fields
        else tagged_df
    )


def _prepare_bronze_write(
    target: StoredTable, df: DataFrame, table: Table, run: int
) -> tuple[StoredTable, DataFrame]:
    """Return the target table and the rows to write. Rebalance by plant only when needed to avoid small files."""
    if target.table.partition and not can_write_without_shuffle(df, "plant_id"):
        return target, to_bronze_rows(df, table, run)
    no_shuffle_target = StoredTable(
        target.spark, target.table, target.parent, rebalance=False
    )
    return no_shuffle_target, to_bronze_rows(read_in_slices(df, *table.key), table, run)


def read_bronze_table(
    spark: SparkSession,
    table: Table,
    bronze_dir: str,
    plant_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Read a bronze table's extract columns and run ID. If ``plant_ids`` is given, scan only those partitions."""
    df = _get_intact_table(spark, table, bronze_dir).read()
    if plant_ids is not None:
        partition_filter = col(PLANT_PARTITION_COLUMN).isin(
            [plant_partition_value(lit(plant_id)) for plant_id in plant_ids]
        )
        df = df.filter(
            partition_filter | (isnull(PLANT_PARTITION_COLUMN) & lit("" in plant_ids))
        )
        df = df.filter(col("plant_id").isin(list(plant_ids)))
    return df.selectExpr(*table.columns, RUN_ID_COLUMN)


def read_bronze(
    bronze_dir: str, master: MasterData, run_filter: str = "true"
) -> Extracts:
    """Read the bronze layer as extracts. ``run_filter`` is a predicate on the run ID that allows file skipping."""
    return Extracts(
        master,
        lambda table: read_bronze_table(master.spark, table, bronze_dir)
        .filter(run_filter)
        .drop(RUN_ID_COLUMN),
    )


def ingest_extracts(
    extracts: Extracts,
    bronze_dir: str,
    run: int = FIRST_RUN,
    tables: Sequence[Table] = RAW_TABLES,
) -> Extracts:
    """Overwrite the bronze tables with the extracts and read them back."""

    def ingest_table(table: Table) -> None:
        target, df = _prepare_bronze_write(
            get_bronze_table(extracts.spark, table, bronze_dir),
            extracts[table],
            table,
            run,
        )
        target.overwrite(df)
        stale_rewrite = Rewrite.upcoming(extracts.spark, table, bronze_dir)
        if stale_rewrite.copied.exists():
            stale_rewrite.close()

    run_concurrently(extracts.spark, [partial(ingest_table, table) for table in tables])
    return read_bronze(bronze_dir, extracts.master)


def find_uningested_rows(
    late_extracts: Extracts, table: Table, bronze_dir: str, run: int
) -> DataFrame:
    """Return the rows of ``late_extracts`` not yet ingested for ``run``, preserving duplicates."""
    ingested = read_bronze(
        bronze_dir, late_extracts.master, f"{RUN_ID_COLUMN} = {run:d}"
    )
    return late_extracts[table].select(*table.columns).exceptAll(ingested[table])


def append_run(late_extracts: Extracts, bronze_dir: str, run: int) -> None:
    """Append an incremental run idempotently, even if an earlier attempt wrote some or all of its rows.

    Each attempt creates a marker file before writing, so only retries need to compare against existing rows.
    """
    attempt_marker = Location(
        late_extracts.spark, f"{bronze_dir}/_attempted_runs/{run:d}"
    )
    is_retry = attempt_marker.exists()
    attempt_marker.touch()

    def append_table(table: Table) -> None:
        target = _get_intact_table(late_extracts.spark, table, bronze_dir)
        if is_retry:
            df = to_bronze_rows(
                find_uningested_rows(late_extracts, table, bronze_dir, run), table, run
            )
        else:
            target, df = _prepare_bronze_write(target, late_extracts[table], table, run)
        target.append(df)

    run_concurrently(
        late_extracts.spark, [partial(append_table, table) for table in RAW_TABLES]
    )


def read_ingested_keys(
    spark: SparkSession, bronze_dir: str, group_column: str
) -> DataFrame:
    """Return the ``table_name``, ``group_column`` value, ``key`` and run ID of every bronze row.

    The group value is null for tables without that column and, when grouping by plant, for empty plant IDs.
    """

    def read_table_keys(table: Table) -> DataFrame:
        group_expr = (
            "NULL"
            if group_column not in table.fields
            else "nullif(plant_id, '')" if group_column == "plant_id" else group_column
        )
        return read_bronze_table(spark, table, bronze_dir).selectExpr(
            f"'{table.name}' AS table_name",
            f"{group_expr} AS {group_column}",
            f"{table.key[0]} AS key",
            RUN_ID_COLUMN,
        )

    return union_all(map(read_table_keys, RAW_TABLES))


def summarize_ingestion(
    spark: SparkSession, bronze_dir: str, group_column: str
) -> DataFrame:
    """Return the row count, distinct key count and latest run ID per table and ``group_column`` value."""
    grouped = read_ingested_keys(spark, bronze_dir, group_column).groupBy(
        "table_name", group_column
    )
    return grouped.agg(
        count("*").alias("n_rows"),
        count_distinct("key").alias("n_keys"),
        F.max(RUN_ID_COLUMN).alias("ingested_run"),
    )


def bronze_ingest(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str | None = None,
    run: int = FIRST_RUN,
) -> DataFrame:
    """Ingest the five extracts unchanged and return an ingestion summary per table and plant."""
    lake = LakeLayout(output_folder(spark, output_dir))
    ingest_extracts(read_extracts(spark, raw_dir), lake.bronze, run)
    return summarize_ingestion(spark, lake.bronze, "plant_id")
