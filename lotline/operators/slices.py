"""Avoid disk spills and unnecessary shuffles when sorting and writing large tables.

A Parquet split expands to about twenty times its size during a sort. Large tables are therefore scanned several
times, once per hash slice of their keys. Each row belongs to exactly one slice, and a scan is cheaper than a spill.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from lotline.operators.joins import is_cheap_to_shuffle
from lotline.operators.reshape import union_all

# Target maximum sort input per task, in on-disk bytes and in rows.
SLICE_BYTES = 16 * 1024**2
SLICE_ROWS = 600_000
MIN_FILE_ROWS = 10_000
# Target maximum number of single-column values to deduplicate per task.
DISTINCT_ROWS = 4_000_000

_MAX_SLICES = 8
_MAX_PARTITIONS = 10_000


def slice_count(*tables: DataFrame) -> int:
    """Return the number of slices needed to sort stored tables that share a key, before and after a shuffle."""
    spark = tables[0].sparkSession
    sizes = [_scanned_bytes(df) for df in tables]
    sql_conf = spark._jsparkSession.sessionState().conf()
    cores = spark.sparkContext.defaultParallelism
    split_bytes = min(sql_conf.filesMaxPartitionBytes(), max(sizes) / cores)
    reducers = sql_conf.numShufflePartitions()
    slices_by_size = math.ceil(max(split_bytes, sum(sizes) / reducers) / SLICE_BYTES)
    if slices_by_size <= 1:
        return 1
    # File sizes do not reflect filter selectivity, so check the row counts too.
    slices_by_rows = (
        max(df.count() for df in tables) // (min(cores, reducers) * SLICE_ROWS) + 1
    )
    return min(slices_by_size, slices_by_rows, _MAX_SLICES)


def split_by_key(df: DataFrame, key: str, n_slices: int) -> list[DataFrame]:
    """Split ``df`` into ``n_slices`` by key hash. A key, including null, maps to the same slice in every table."""
    return (
        [df]
        if n_slices == 1
        else [df.filter(pmod(xxhash64(key), n_slices) == i) for i in range(n_slices)]
    )


def read_in_slices(df: DataFrame, key: str) -> DataFrame:
    """Read the materialized ``df`` with enough tasks for each to sort its partition in memory."""
    return union_all(split_by_key(df, key, slice_count(df)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of ``key`` in the materialized ``df``, including null.

    Map-side deduplication saves little when there are more distinct keys than rows per task. For a large table,
    each task therefore reads many input splits for a single slice of the keys, so that it sees more duplicates.
    """
    keys, n_tasks = df.select(key), math.ceil(df.count() / DISTINCT_ROWS)
    if n_tasks <= 1:
        return keys.distinct()
    n_tasks = max(n_tasks, df.sparkSession.sparkContext.defaultParallelism)
    # Use at least two tasks per slice, because Spark runs a union of single-partition inputs as one task.
    count = min(n_tasks // 2, _MAX_SLICES)
    return union_all(
        part.coalesce(math.ceil(n_tasks / count))
        for part in split_by_key(keys, key, count)
    ).distinct()


def can_write_without_shuffle(df: DataFrame, partition: Column | str) -> bool:
    """Return whether the materialized ``df`` has enough rows for every task to write its own files to each partition.

    If not, it must be repartitioned first to avoid small files averaging fewer than ``MIN_FILE_ROWS`` rows.
    """
    if is_cheap_to_shuffle(df):
        return False
    row_counts = [
        n_rows for _, n_rows in df.groupBy(partition).count().take(_MAX_PARTITIONS + 1)
    ]
    n_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism, sum(row_counts) // SLICE_ROWS
    )
    n_files = sum(min(n_rows, n_tasks) for n_rows in row_counts)
    return (
        0 < len(row_counts) <= _MAX_PARTITIONS
        and sum(row_counts) >= n_files * MIN_FILE_ROWS
    )


def _scanned_bytes(df: DataFrame) -> int:
    """Return the size of the plan's largest source table. A join's own estimate would multiply its input sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
