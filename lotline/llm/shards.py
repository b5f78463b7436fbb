"""Shuffle large numbers of small records, such as one per corpus n-gram, as compressed blocks.

Spark's per-row overhead exceeds the cost of a hashed n-gram in both space and time. Each task therefore sorts its
records by hash, partitions them into shards by hash prefix, and emits one row per shard. The shard count scales with
the input, which bounds task memory, and Spark stores, shuffles and recovers these rows like any others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from lotline.llm.arrays import find_run_offsets, split_by_weight
from lotline.llm.corpus import column_to_numpy

BLOCK_SCHEMA = "shard long, kind string, n_records long, block binary"
SHARD_RECORDS = 2**19

# A shuffle fans out to at most 2**_FAN_OUT_BITS shards. Higher shard counts use several shuffles to keep blocks large.
_FAN_OUT_BITS = 12

RecordBatches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RecordKind:
    """A record type: its schema and the unsigned 64-bit hash function that assigns records to shards."""

    name: str
    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]

    def of(self, *columns: np.ndarray | float) -> np.ndarray:
        """Build records from one array per field. Fields after the first may be scalars."""
        records = np.empty(len(columns[0]), self.dtype)
        for name, column in zip(self.dtype.names, columns, strict=True):
            records[name] = column
        return records

    def unpack(self, blocks: Iterable[bytes]) -> np.ndarray:
        """Decompress blocks created by ``pack_records`` into a single record array."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.dtype.itemsize
        byte_planes = [
            np.frombuffer(decompress(block), np.uint8).reshape(record_size, -1)
            for block in blocks
        ]
        return np.concatenate(byte_planes, axis=1).T.ravel().view(self.dtype)


def pack_records(
    records: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Byte-shuffle and compress records. Bytes at the same offset are similar, so grouping them compresses better."""
    byte_planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return (compressor or zstandard.ZstdCompressor(level=1)).compress(
        byte_planes.copy()
    )


def compute_shard_bits(n_records: float) -> int:
    """Return the hash prefix length that splits roughly ``n_records`` into shards of at most ``SHARD_RECORDS``."""
    return max(1, math.ceil(math.log2(max(n_records / SHARD_RECORDS, 1))))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_word_count(docs: DataFrame) -> float:
    """Estimate the total word count from text byte lengths, for choosing the shard count."""
    return (docs.agg(F.sum(octet_length("text") / 6 + 1)).first()[0] or 0) + 1


@dataclass(frozen=True)
class Shards:
    """Records of the given ``kinds``, stored as ``BLOCK_SCHEMA`` rows and sharded by their leading hash ``bits``."""

    blocks: DataFrame
    kinds: tuple[RecordKind, ...]
    bits: int

    def union(self, other: Shards) -> Shards:
        """Return the union with ``other``, which must use the same number of shard bits."""
        return Shards(
            self.blocks.union(other.blocks), self.kinds + other.kinds, self.bits
        )

    def each(
        self, func: Callable[[Iterator[np.ndarray]], RecordBatches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard, passing its records in bounded-size chunks ordered by kind name.

        Shards are similar in size, so they are assigned to partitions round-robin. Hash partitioning would give some
        partitions twice the load.
        """
        kinds = self.kinds
        n_partitions = min(
            2**self.bits, get_shuffle_partitions(self.blocks.sparkSession)
        )

        def process_partition(batches: RecordBatches) -> RecordBatches:
            for _, shard in groupby(_iter_shard_chunks(batches, kinds), itemgetter(0)):
                yield from func(records for _, records in shard)

        partitioned = self.blocks.repartitionById(
            n_partitions, (col("shard") % n_partitions).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
            process_partition, schema
        )


def shard_records(
    df: DataFrame,
    to_records: Callable[[RecordBatches], Iterable[np.ndarray]],
    kinds: Sequence[RecordKind],
    bits: int,
) -> Shards:
    """Apply ``to_records`` to each partition of ``df`` and shard the resulting records."""
    initial_bits = min(bits, _FAN_OUT_BITS)
    blocks = df.mapInArrow(
        lambda batches: _to_blocks(to_records(batches), kinds, initial_bits),
        BLOCK_SCHEMA,
    )
    for current_bits in range(initial_bits, bits, _FAN_OUT_BITS):
        blocks = _reshard(blocks, kinds, min(current_bits + _FAN_OUT_BITS, bits))
    return Shards(blocks, tuple(kinds), bits)


def iter_records(
    batches: RecordBatches, kinds: Sequence[RecordKind]
) -> Iterator[np.ndarray]:
    """Yield the records from a partition's ``BLOCK_SCHEMA`` rows in bounded-size chunks."""
    return (records for _, records in _iter_shard_chunks(batches, kinds))


def sum_by_hash(
    chunks: Iterable[np.ndarray], kind: RecordKind, fields: Sequence[str]
) -> Iterator[np.ndarray]:
    """Partially aggregate records, summing ``fields`` by hash within bounded-size groups of chunks."""
    return (total([records], kind, fields) for records in _coalesce_chunks(chunks))


def total(
    chunks: Iterable[np.ndarray], kind: RecordKind, fields: Sequence[str]
) -> np.ndarray:
    """Sum ``fields`` into one record per hash, sorted by hash. Only distinct records are retained between chunks."""
    result = np.empty(0, kind.dtype)
    for chunk in _coalesce_chunks(chunks):
        records = np.concatenate([result, chunk])
        hashes = kind.route(records)
        order = np.argsort(hashes)
        group_starts = find_run_offsets(hashes[order])[:-1]
        result = records.take(order[group_starts])
        for name in fields:
            result[name] = np.add.reduceat(records[name][order], group_starts)
    return result


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small chunks of the same kind into chunks of about ``SHARD_RECORDS / 2`` records."""
    buffers: dict[np.dtype, list[np.ndarray]] = {}
    sizes: dict[np.dtype, int] = {}
    for records in filter(len, chunks):
        buffers.setdefault(records.dtype, []).append(records)
        sizes[records.dtype] = sizes.get(records.dtype, 0) + len(records)
        if sizes[records.dtype] >= SHARD_RECORDS // 2:
            del sizes[records.dtype]
            yield np.concatenate(buffers.pop(records.dtype))
    yield from map(np.concatenate, buffers.values())


def _to_blocks(
    chunks: Iterable[np.ndarray], kinds: Sequence[RecordKind], bits: int
) -> RecordBatches:
    kind_by_dtype = {kind.dtype: kind for kind in kinds}
    compressor = zstandard.ZstdCompressor(level=1)
    for records in _coalesce_chunks(chunks):
        kind = kind_by_dtype[records.dtype]
        hashes = kind.route(records)
        order = np.argsort(hashes)
        shard_ids = (hashes[order] >> (64 - bits)).astype(np.int64)
        offsets = find_run_offsets(shard_ids)
        blocks = [
            pack_records(part, compressor)
            for part in np.split(records.take(order), offsets[1:-1])
        ]
        columns = [
            shard_ids[offsets[:-1]],
            pa.repeat(kind.name, len(blocks)),
            np.diff(offsets),
            pa.array(blocks),
        ]
        yield pa.record_batch(columns, ["shard", "kind", "n_records", "block"])


def _reshard(blocks: DataFrame, kinds: Sequence[RecordKind], bits: int) -> DataFrame:
    rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard", "kind")
    return rebalanced.mapInArrow(
        lambda batches: _to_blocks(iter_records(batches, kinds), kinds, bits),
        BLOCK_SCHEMA,
    )


def _iter_shard_chunks(
    batches: RecordBatches, kinds: Sequence[RecordKind]
) -> Iterator[tuple[int, np.ndarray]]:
    kind_by_name = {kind.name: kind for kind in kinds}
    for batch in batches:
        start = 0
        for (shard, name), group in groupby(
            zip(batch["shard"].to_pylist(), batch["kind"].to_pylist(), strict=True)
        ):
            rows = batch.slice(start, sum(1 for _ in group))
            start += len(rows)
            for part in split_by_weight(
                column_to_numpy(rows, "n_records"), SHARD_RECORDS
            ):
                yield shard, kind_by_name[name].unpack(rows["block"][part].to_pylist())
