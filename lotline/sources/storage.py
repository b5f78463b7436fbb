"""Parquet tables with declared schemas, supporting full and partition-level writes."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property, reduce

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lotline.errors import CheckFailed
from lotline.sources.literals import literal_rows
from lotline.sources.locations import Location
from lotline.sources.scratch import output_folder, staged
from lotline.sources.tables import Table

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_SCANS = 32

# A partition value, such as a month or other period index; None is the null partition.
Partition = int | None


def in_partitions(column: str, partitions: Collection[Partition]) -> Column:
    """Build a predicate that tests whether ``column`` is in ``partitions``. It never evaluates to null."""
    in_list = (
        ", ".join(f"{value:d}" for value in partitions if value is not None) or "NULL"
    )
    return expr(
        f"if({column} IS NULL, {None in partitions}, ({column} IN ({in_list})) IS TRUE)"
    )


class StoredTable:
    """A Parquet table at ``<parent>/<table name>``. Writes never modify anything else in ``parent``.

    Rows are rebalanced by the partition column before writing, which avoids small files while still
    splitting large partitions across tasks. Pass ``rebalance=False`` to skip that shuffle when
    the input comes directly from a table with the same partitioning.
    """

    def __init__(
        self, spark: SparkSession, table: Table, parent: str, rebalance: bool = True
    ):
        self.spark = spark
        self.table = table
        self.parent = parent
        self.path = f"{parent}/{table.name}"
        self._rebalance = rebalance

    @cached_property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the full table with the declared types and column order."""
        return self._in_declared_order(self._reader().parquet(self.path))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read() if self.location.exists() else self._no_rows()

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read only ``partitions``, without listing the other partition directories."""
        paths = [
            directory.path
            for directory in map(self.folder_of, set(partitions))
            if directory.exists()
        ]
        if not paths:
            return self._no_rows()
        return self._in_declared_order(
            self._reader().option("basePath", self.path).parquet(*paths)
        )

    def read_apart(self, partitions: Collection[Partition]) -> DataFrame:
        """Read ``partitions`` in separate scans, for data that will be sorted and rewritten without a shuffle.

        Each partition gets its own scan, or shares one if there are more than ``_MAX_SCANS``. This stops Spark from
        packing files from many partitions into one task, which would have to sort them all at once.
        """
        values = list(set(partitions))
        scans = [
            self.read_partitions(values[i::_MAX_SCANS])
            for i in range(min(len(values), _MAX_SCANS))
        ]
        return (
            reduce(lambda acc, df: acc.union(df), scans) if scans else self._no_rows()
        )

    def partitions(self) -> set[Partition]:
        """Return the partition values that have a directory, including partitions that were emptied."""
        return {
            _partition_of(name)
            for name in self.location.names()
            if name.startswith(f"{self.table.partition}=")
        }

    def overwrite(self, df: DataFrame) -> StoredTable:
        """Overwrite the whole table, regardless of the session's partition overwrite mode."""
        self._writer(df).option("partitionOverwriteMode", "static").mode(
            "overwrite"
        ).parquet(self.path)
        return self

    def overwrite_touched(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode(
            "overwrite"
        ).parquet(self.path)

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(self._no_rows())

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite ``partitions`` with the matching rows of ``df``, leaving all other partitions unchanged.

        ``df`` may be read from this table: Spark commits the new files only after the last task finishes.
        """
        if not partitions:
            return
        old_files = {
            directory: directory.any_entry()
            for directory in map(self.folder_of, set(partitions))
        }
        self.overwrite_touched(
            df.filter(in_partitions(self.table.partition, partitions))
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        for directory, old_file in old_files.items():
            if old_file and old_file.exists():
                self._no_rows().drop(self.table.partition).write.mode(
                    "overwrite"
                ).parquet(directory.path)

    def require_intact(self) -> None:
        """Raise ``CheckFailed`` if a partition overwrite crashed mid-commit, which may have left a partition missing.

        Spark writes ``_SUCCESS`` to its staging directory before swapping partitions in, then deletes the directory.
        """
        for name in self.location.names():
            if (
                name.startswith(".spark-staging-")
                and (self.location / f"{name}/_SUCCESS").exists()
            ):
                raise CheckFailed(
                    f"{self.path} was left half-replaced by the write staged in {name}; rebuild it"
                )

    def require_present(self) -> StoredTable:
        """Raise ``ValueError`` if the table does not exist, so that a wrong path is not mistaken for an empty table."""
        if not self.location.exists():
            raise ValueError(f"there is no {self.table.name} in {self.parent}")
        return self

    def versions(self) -> dict[Partition, str]:
        """Return a fingerprint per partition that changes on every write, without fetching full file listings."""
        fingerprints = self.location.versions(f"{self.table.partition}=")
        return {
            _partition_of(name): fingerprints[name] for name in sorted(fingerprints)
        }

    def folder_of(self, partition: Partition) -> Location:
        """Return the directory of ``partition``."""
        value = NULL_PARTITION if partition is None else format(partition, "d")
        return Location(self.spark, f"{self.path}/{self.table.partition}={value}")

    def _no_rows(self) -> DataFrame:
        return literal_rows(self.spark, [], self.table.ddl)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.table.ddl)

    def _in_declared_order(self, df: DataFrame) -> DataFrame:
        """Restore the declared column order, since Spark moves the partition column to the end on read."""
        return (
            df
            if self.table.partition in (None, self.table.columns[-1])
            else df.selectExpr(*self.table.columns)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in self.table.fields.items())
        )
        partition_cols = [self.table.partition] if self.table.partition else []
        output_df = (
            typed_df.hint("rebalance", *partition_cols)
            if partition_cols and self._rebalance
            else typed_df
        )
        if self.table.sorted_by:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, self.table.sorted_by
            )
        writer = output_df.write.partitionBy(*partition_cols)
        return (
            writer.option("compression", self.table.codec)
            if self.table.codec
            else writer
        )


def _partition_of(dir_name: str) -> Partition:
    value = dir_name.partition("=")[2]
    return None if value == NULL_PARTITION else int(value)


def save_result(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Write a job's result to the table ``name`` and read it back."""
    spark = df.sparkSession
    target = StoredTable(
        spark, Table(name, dict(df.dtypes)), output_folder(spark, output_dir)
    )
    return target.overwrite(df).read()


def save_if_changed(df: DataFrame, name: str, output_dir: str) -> None:
    """Overwrite the table ``name`` with ``df``, unless it already contains exactly the same rows."""
    target = StoredTable(df.sparkSession, Table(name, dict(df.dtypes)), output_dir)
    with staged(df) as staged_df:
        signed_df = staged_df.withColumn("_n", lit(1)).union(
            target.read_or_empty().withColumn("_n", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*df.columns)
            .agg(F.sum("_n").alias("_n"))
            .filter("_n != 0")
        )
        if not target.location.exists() or not diff_df.isEmpty():
            target.overwrite(staged_df)
