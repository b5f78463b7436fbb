"""Exact counts of high-cardinality values with low memory use per task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from lotline.operators.reshape import union_all

ROWS_PER_TASK = 1_000_000
# Full rows need several times the memory of single values, so use fewer per task as long as the shuffle can stream.
WIDE_ROWS_PER_TASK = 150_000

# Above this partition count, each shuffle map task buffers all of its output in memory.
_MAX_STREAMED_PARTITIONS = 200
_N_BUCKETS = 1024


class KeyDistribution:
    """Partitioning plan for grouping tables by a high-cardinality ``key``, computed in one pass along with ``n_rows``.

    Map-side aggregation barely reduces such data and holds an entire input split in memory. Rows are therefore
    repartitioned without pre-aggregation, with the task count scaled to the row count. Only hot keys large enough to
    fill a task are handled separately. They are detected as oversized hash buckets, so no list of keys is needed.
    """

    def __init__(self, tables: Sequence[DataFrame], key: str):
        self._key = key
        self._bucket = pmod(xxhash64(key), lit(_N_BUCKETS))
        tagged = union_all(
            df.selectExpr(f"{i} AS position", key) for i, df in enumerate(tables)
        )
        histograms = [[0] * _N_BUCKETS for _ in tables]
        for position, bucket, size in (
            tagged.groupBy("position", self._bucket).count().collect()
        ):
            histograms[position][bucket] = size
        self.n_rows = [sum(bucket_sizes) for bucket_sizes in histograms]

        max_rows = max(self.n_rows)
        cores = tables[0].sparkSession.sparkContext.defaultParallelism
        n_streamed_tasks = min(
            max(max_rows // WIDE_ROWS_PER_TASK + 1, cores), _MAX_STREAMED_PARTITIONS
        )
        self._n_tasks = max(n_streamed_tasks, max_rows // ROWS_PER_TASK + 1)
        self._hot_buckets = set()
        for bucket_sizes in histograms:
            skew_threshold = median(bucket_sizes) + WIDE_ROWS_PER_TASK
            self._hot_buckets.update(
                bucket
                for bucket, size in enumerate(bucket_sizes)
                if size > skew_threshold
            )

    def parts(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into parts to aggregate separately. A key, including null, always maps to the same part.

        The first part is partitioned by key. Any hot keys form a second part, left to Spark's partial aggregation.
        If the tables fit in one task, ``df`` is returned unchanged as the only part.
        """
        if max(self.n_rows) <= ROWS_PER_TASK:
            return [df]
        if not self._hot_buckets:
            return [df.repartition(self._n_tasks, self._key)]
        is_hot = self._bucket.isin(sorted(self._hot_buckets))
        return [
            df.filter(~is_hot).repartition(self._n_tasks, self._key),
            df.filter(is_hot),
        ]


def value_counts(df: DataFrame, n_rows: int) -> DataFrame:
    """Return each distinct row with its count ``n``. ``n_rows`` is the approximate input row count.

    A regular aggregation holds all values of an input split or shuffle partition in memory. This pre-aggregates each
    Arrow batch instead, which is enough to reduce skew, and then repartitions with the task count scaled to the row
    count, capped at the larger of 200 and ``spark.sql.shuffle.partitions``.
    """
    spark, columns = df.sparkSession, df.columns

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                columns, use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            ).to_batches()

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [*df.dtypes, ("count_all", "bigint")]
    )
    max_tasks = max(
        _MAX_STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    n_tasks = min(
        max(n_rows // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism),
        max_tasks,
    )
    # Use many more slices than tasks so that they are distributed evenly.
    sliced = df.mapInArrow(count_per_batch, schema).withColumn(
        "_slice", pmod(F.hash(*columns), lit(256 * n_tasks))
    )
    grouped = sliced.repartition(n_tasks, "_slice").groupBy("_slice", *columns)
    return grouped.agg(F.sum("count_all").alias("n")).drop("_slice")
