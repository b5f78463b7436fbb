"""Upsert a stream into a stored table with one row per key.

Corrections can arrive months late and must never be dropped, so no watermark could bound a state store.
The target table holds the state instead. It is partitioned by time, and only partitions with changed rows
are rewritten. Its files are sorted by key, and only the key ranges in each micro-batch are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, first
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.changes import (
    apply_changes,
    as_change_set,
    change_set_table,
    whole_row,
)
from lotline.operators.key_ranges import keys_of
from lotline.operators.keys import key_hash
from lotline.operators.reshape import union_all
from lotline.sources.locations import run_once
from lotline.sources.storage import Partition, StoredTable
from lotline.streaming.inbox import progress_folder, start


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging a key's existing and incoming rows: ``aggregates`` combine them and ``derive`` adds columns.

    The aggregates must be order-independent and idempotent, like ``min``, so that neither micro-batch
    boundaries nor replays can change the result. Partial aggregation runs before the shuffle,
    so a hot key does not overload a single task.
    """

    aggregates: Sequence[Column]
    derive: Callable[[DataFrame], DataFrame]


def write_change_set(
    target: StoredTable,
    batch_df: DataFrame,
    merge_spec: MergeSpec,
    journal: StoredTable,
) -> None:
    """Compute the change set for merging ``batch_df`` into ``target`` and write it to ``journal``."""
    table = target.table
    with keys_of(batch_df, *table.key) as batch_keys:
        existing_df = batch_keys.pick(target.read_or_empty())
        merged_df = (
            union_all([existing_df.withColumn("before", whole_row(table)), batch_df])
            .groupBy(expr(key_hash(*table.key)), *table.key)
            .agg(
                *merge_spec.aggregates,
                first("before", ignorenulls=True).alias("before"),
            )
        )
        journal.overwrite(
            as_change_set(
                merge_spec.derive(merged_df).withColumn("after", whole_row(table)),
                table,
            )
        )


def start_upsert_stream(
    stream_df: DataFrame,
    target: StoredTable,
    merge_spec: MergeSpec,
    every: str | None,
    after_upsert: Callable[[DataFrame, set[Partition]], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch, then call ``after_upsert`` with the batch and the partitions it changed.

    Each change set is saved with the stream's checkpoint before the table is modified, so a
    replay applies the same changes and can still identify the partitions that rows moved out of.
    """
    checkpoint_dir = progress_folder(target.parent, target.table.name)
    journal = StoredTable(
        target.spark, change_set_table(target.table), f"{checkpoint_dir}/last_changes"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_marker = journal.location / f"_INSTALMENT_{batch_id}"
        run_once(
            batch_marker,
            lambda: write_change_set(target, batch_df, merge_spec, journal),
        )
        changed_partitions = apply_changes(target, journal.read())
        if after_upsert:
            after_upsert(batch_df, changed_partitions)

    return start(
        stream_df.writeStream.foreachBatch(upsert_batch), checkpoint_dir, every
    )
