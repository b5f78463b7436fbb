"""Sum the weights of a text's n-grams using a lookup table of any size.

The most frequent entries, up to a fixed limit, are broadcast and looked up map-side. Every other n-gram is shuffled
to its shard of the table. Frequent n-grams, which would skew the shards, are therefore never shuffled, and the
result does not depend on the broadcast limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, ifnull, lit, log2, nullif

from lotline.llm.arrays import find_sorted, hash_rows, expand_runs
from lotline.llm.corpus import (
    column_to_numpy,
    stage_and_clean_shuffles,
    broadcast_model,
    iter_text_chunks,
)
from lotline.llm.shards import (
    RecordBatches,
    RecordKind,
    Shards,
    shard_records,
    pack_records,
    iter_records,
    compute_shard_bits,
    get_shuffle_partitions,
)

# A DataFrame and the function that converts each of its partitions to table entries.
Source = tuple[DataFrame, Callable[[RecordBatches], Iterable[np.ndarray]]]

_NULL_ID = -(2**63)
_LEVELS_PER_DOUBLING = 4

_REQUEST_KIND = RecordKind(
    "request",
    np.dtype([("key", "u8"), ("doc_id", "i8")]),
    lambda records: records["key"],
)


def entry_kind(**weights: str) -> RecordKind:
    """Define an entry record: a hashed ``key``, its ``frequency_level``, and weights of the given names and dtypes."""
    return RecordKind(
        "entry",
        np.dtype([("key", "u8"), ("level", "u1"), *weights.items()]),
        lambda records: records["key"],
    )


def frequency_level(counts: np.ndarray) -> np.ndarray:
    """Quantize positive counts to a log scale that fits in one byte."""
    return (_LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    level = floor(_LEVELS_PER_DOUBLING * log2("count"))
    return counts.filter(
        level
        >= _min_level_within_limit(
            counts.select(level.alias("level"), lit(1).alias("n")), limit
        )
    )


@dataclass(frozen=True)
class WeightTable:
    """Sharded ``entries`` with distinct keys, and the ``frequent`` subset to broadcast, sorted by key."""

    entries: Shards
    frequent: np.ndarray

    @staticmethod
    def store(
        sources: Iterable[Source], kind: RecordKind, n_entries: int, max_frequent: int
    ) -> WeightTable:
        """Shard and stage the entries of each source in turn. ``n_entries`` is the estimated total count."""
        staged_blocks = []
        for df, make_entries in sources:
            # Even a small table gets enough shards for all tasks, because it may be used to score a large corpus.
            shard_bits = max(
                compute_shard_bits(n_entries),
                (2 * get_shuffle_partitions(df.sparkSession)).bit_length(),
            )
            staged_blocks.append(
                stage_and_clean_shuffles(
                    shard_records(df, make_entries, [kind], shard_bits).blocks
                )
            )
        blocks = reduce(DataFrame.union, staged_blocks)
        return WeightTable(
            Shards(blocks, (kind,), shard_bits),
            _frequent_entries(blocks, kind, max_frequent),
        )

    def sum_over(
        self,
        docs: DataFrame,
        extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Return, per ``doc_id``, the key count ``n_keys``, the match count ``n_found``, and each weight's sum.

        ``extract_keys`` returns the keys for a chunk of texts and each text's offsets into them.
        """
        (kind,), weight_names = self.entries.kinds, self.frequent.dtype.names[2:]
        fields = [
            ("doc_id", "i8"),
            ("n_keys", "i8"),
            ("n_found", "i8"),
            *((name, "f8") for name in weight_names),
        ]
        subtotal_kind = RecordKind(
            "subtotal", np.dtype(fields), lambda records: hash_rows(records["doc_id"])
        )
        frequent = broadcast_model(
            docs.sparkSession,
            {name: self.frequent[name].copy() for name in ("key", *weight_names)},
        )

        def emit_subtotals_and_requests(batches: RecordBatches) -> Iterator[np.ndarray]:
            for chunk in iter_text_chunks(batches):
                (keys, offsets), ids = extract_keys(chunk["text"]), column_to_numpy(
                    chunk, "doc_id"
                )
                (text_idx, _), entry_idx = expand_runs(np.diff(offsets)), find_sorted(
                    frequent.value["key"], keys
                )
                found = entry_idx >= 0
                sums = (
                    np.bincount(
                        text_idx[found],
                        frequent.value[name][entry_idx[found]],
                        len(ids),
                    )
                    for name in weight_names
                )
                yield subtotal_kind.of(
                    ids,
                    np.diff(offsets),
                    np.bincount(text_idx[found], minlength=len(ids)),
                    *sums,
                )
                yield _REQUEST_KIND.of(keys[~found], ids[text_idx[~found]])

        def look_up_in_shard(record_chunks: Iterator[np.ndarray]) -> RecordBatches:
            table = np.empty(0, kind.dtype)
            for records in record_chunks:
                if records.dtype == kind.dtype:
                    table = _sort_by_key(np.concatenate([table, records]))
                    continue
                if records.dtype == _REQUEST_KIND.dtype:
                    entry_idx = find_sorted(table["key"].copy(), records["key"])
                    records = subtotal_kind.of(
                        records["doc_id"][entry_idx >= 0],
                        0,
                        1,
                        *(
                            table[name][entry_idx[entry_idx >= 0]]
                            for name in weight_names
                        ),
                    )
                yield pa.record_batch(
                    {name: records[name].copy() for name in records.dtype.names}
                )

        texts = docs.select(
            ifnull(col("doc_id").cast("long"), lit(_NULL_ID)).alias("doc_id"), "text"
        )
        requests = shard_records(
            texts.selectExpr("doc_id", "string(text)"),
            emit_subtotals_and_requests,
            [_REQUEST_KIND, subtotal_kind],
            self.entries.bits,
        )
        ddl = ", ".join(
            [
                "doc_id long, n_keys long, n_found long",
                *(f"{name} double" for name in weight_names),
            ]
        )
        subtotals = self.entries.union(requests).each(look_up_in_shard, ddl)
        sums = subtotals.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in subtotals.columns[1:])
        )
        return sums.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID)))


def _frequent_entries(blocks: DataFrame, kind: RecordKind, limit: int) -> np.ndarray:
    def count_levels(batches: RecordBatches) -> RecordBatches:
        counts = np.zeros(256, np.int64)
        for records in iter_records(batches, [kind]):
            counts += np.bincount(records["level"], minlength=len(counts))
        yield pa.record_batch(
            {"level": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    min_level = _min_level_within_limit(
        blocks.mapInArrow(count_levels, "level long, n long"), limit
    )

    def filter_frequent(batches: RecordBatches) -> RecordBatches:
        frequent_records = [
            records[records["level"] >= min_level]
            for records in iter_records(batches, [kind])
        ]
        if any(map(len, frequent_records)):
            yield pa.record_batch(
                {"block": [pack_records(np.concatenate(frequent_records))]}
            )

    collected_blocks = (
        blocks.mapInArrow(filter_frequent, "block binary")
        .toArrow()["block"]
        .to_pylist()
    )
    return (
        _sort_by_key(kind.unpack(collected_blocks))
        if collected_blocks
        else np.empty(0, kind.dtype)
    )


def _min_level_within_limit(level_counts: DataFrame, limit: int) -> int:
    """Return the lowest ``level`` for which the sum of ``n`` at that level and above is at most ``limit``."""
    for level, n in sorted(
        level_counts.groupBy("level").sum("n").collect(), reverse=True
    ):
        limit -= n
        if limit < 0:
            return level + 1
    return 0


def _sort_by_key(entries: np.ndarray) -> np.ndarray:
    return entries.take(np.argsort(entries["key"]))
