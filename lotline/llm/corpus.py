"""Shared Spark utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    greatest,
    isnotnull,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.llm.words import chunk_slices
from lotline.operators.joins import broadcast_if_small
from lotline.operators.ordered import running_sum
from lotline.sources.scratch import stage, staged

Model = TypeVar("Model")

# Minimum size counted against a sample's byte budget per text, so the budget also bounds the row count.
_MIN_SAMPLE_BYTES = 128


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for ``crc32(string(doc_id)) % n_folds == fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def map_texts(
    func: Callable[[pa.Array], Sequence], ddl: str, text_col: str | Column = "text"
) -> Column:
    """Compute a struct column with an Arrow UDF. ``func`` maps a chunk of full texts to one array per field."""
    schema = StructType.fromDDL(ddl)
    struct = pa.struct(to_arrow_schema(schema))

    def map_batch(texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], struct)]
        for row_slice in chunk_slices(texts):
            columns = zip(func(texts[row_slice]), struct, strict=True)
            chunks.append(
                pa.StructArray.from_arrays(
                    [pa.array(c, field.type) for c, field in columns], type=struct
                )
            )
        return pa.concat_arrays(chunks)

    return arrow_udf(map_batch, schema)(
        (col(text_col) if isinstance(text_col, str) else text_col).cast("string")
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice]


def column_to_numpy(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. The column must not contain nulls."""
    return rows[name].to_numpy(zero_copy_only=False)


def broadcast_model(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a bounded-size model with its class definition, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


def stage_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Stage the result of a large shuffle and trigger cleanup of its shuffle files before the next shuffle starts."""
    staged_df = stage(rows)
    _drop_finished_shuffles(rows.sparkSession)
    return staged_df


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of ``stage_and_clean_shuffles`` that releases the staged data on exit."""
    with staged(rows) as staged_df:
        _drop_finished_shuffles(rows.sparkSession)
        yield staged_df


def _drop_finished_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC. Spark removes a shuffle once its plan is garbage collected, but only forces GC every 30 min."""
    spark._jvm.System.gc()


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents whose ``doc_id`` is in ``ids``, using a null-safe join.

    Broadcasts the staged ids if they are small enough. Otherwise, the documents are shuffled by id.
    """
    staged_ids = broadcast_if_small(stage(ids.select("doc_id")))
    return docs.join(staged_ids, docs["doc_id"].eqNullSafe(staged_ids["doc_id"]), how)


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> pa.Table:
    """Collect a training sample with ``label``, full ``text`` and the sampling key ``ticket``, sorted by that key.

    ``labels`` has ``doc_id`` and ``label``. ``max_bytes`` is split evenly across labels, and each label's budget is
    filled in ascending ``ticket`` order. ``ticket`` is a hash of the text, so the sample is independent of ids and
    partitioning. Texts are deduplicated per label. Rows with a null id, label or text are excluded, as are texts
    larger than the per-label budget.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1).alias("ticket")
    size = greatest(octet_length("text"), lit(_MIN_SAMPLE_BYTES)).alias("size")
    texts = docs.where(isnotnull("text"))
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    with staged(
        texts.select("doc_id", text_hash, size)
        .join(valid_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    ) as candidates:
        bytes_per_label = max_bytes // max(
            candidates.select("label").distinct().count(), 1
        )
        eligible = candidates.where(col("size") <= bytes_per_label)
        with_cumulative_size = running_sum(
            eligible, ["label"], ["ticket", "size"], "size", "filled"
        )
        sample_keys = with_cumulative_size.where(
            col("filled") <= bytes_per_label
        ).select("label", "ticket")
        sample = (
            texts.select(col("text").cast("string"), text_hash)
            .join(broadcast(sample_keys), "ticket")
            .distinct()
        )
        return sample.toArrow().sort_by(
            [("ticket", "ascending"), ("label", "ascending")]
        )
