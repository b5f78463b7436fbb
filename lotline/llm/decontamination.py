"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional word shingles. A passage matching ``k`` of its ``n`` shingles
must match one of any ``n - k + 1``, so only a prefix of that size is indexed, in ascending corpus frequency (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each document shingle found in a prefix gives
a candidate window position. Candidates that pass the length and position filters are verified word by word.

The corpus is never shuffled. The benchmark is broadcast in bounded-size blocks, and each block requires two corpus
scans: one to count shingle frequencies and one to run the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    flatten,
    get,
    lit,
    size,
    sort_array,
    xxhash64,
)

from lotline.llm.arrays import (
    lengths_to_offsets,
    spans_to_mask,
    find_sorted,
    hash_rows,
    split_by_weight,
    sort_into_runs,
    expand_runs,
)
from lotline.llm.corpus import (
    column_to_numpy,
    map_texts,
    broadcast_model,
    iter_text_chunks,
)
from lotline.llm.words import ALPHANUMERIC, Words, split_words
from lotline.operators.ordered import running_sum
from lotline.sources.scratch import stage

SHINGLE_WORDS = 3

_SPANS_DDL = "array<struct<start: long, stop: long>>"
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_CANDIDATE_BATCH_SIZE = 200_000
_UNKNOWN_WORD, _PADDING = -1, -2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    block_bytes: int = 4 * 1024**2,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are alphanumeric runs, compared ignoring ASCII case. A window is ``window_words`` consecutive words of an
    item, or the entire item if it is shorter. A passage of the same length matches if it has at least
    ``min_containment`` of the window's shingles at the same offsets. A value of 1 requires an exact match.

    Returns ``doc_id``, ``n_words``, ``spans`` (merged half-open word ranges), ``n_hit`` (matched word count),
    ``item_ids`` (sorted distinct strings) and ``contaminated``. Null texts have no words. Items with a null id
    still match but are omitted from ``item_ids``. Rows with the same id and word count are merged into one row with
    all their matches. Other columns are ignored. If the benchmark is empty, no document is flagged.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be at least 1, and min_containment above 0 and at most 1"
        )
    block_matches = [
        _match_block(docs, _BenchmarkWindows.of(items, window_words), min_containment)
        for items in _blocks(benchmark, block_bytes)
    ]
    grouped = (
        reduce(DataFrame.union, block_matches).distinct().groupBy("doc_id", "n_words")
    )
    merged = grouped.agg(
        *(
            sort_array(flatten(collect_list(f"spans.{field}"))).alias(f"{field}s")
            for field in ("start", "stop")
        ),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    ).select(
        "doc_id",
        "n_words",
        _merge_spans(col("starts"), col("stops")).alias("spans"),
        "item_ids",
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
    return merged.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark items in blocks that exceed ``block_bytes`` by less than one item. Yields at least one block."""
    items = benchmark.selectExpr(
        "string(item_id)", "string(text)", "octet_length(text) AS size"
    ).filter("size > 0")
    with_cumulative_size = running_sum(
        items, [], [xxhash64("item_id", "text")], "size", "filled"
    )
    with_block_id = stage(
        with_cumulative_size.selectExpr(
            "item_id", "text", f"(filled - size) div {block_bytes} AS block"
        )
    )
    for block_id in sorted(
        row.block for row in with_block_id.select("block").distinct().collect()
    ) or [0]:
        yield with_block_id.filter(col("block") == block_id).toArrow()


def _match_block(
    docs: DataFrame, windows: _BenchmarkWindows, min_containment: float
) -> DataFrame:
    windows_bc = broadcast_model(docs.sparkSession, windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(windows_bc.value.shingle_keys), np.int64)
        for chunk in iter_text_chunks(batches):
            _, _, shingles = windows_bc.value.shingles_in(_tokenize(chunk["text"]))
            counts += np.bincount(shingles, minlength=len(counts))
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.selectExpr("string(text)").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.bincount(
        column_to_numpy(totals, "shingle"),
        column_to_numpy(totals, "n"),
        len(windows.shingle_keys),
    )
    index_bc = broadcast_model(
        docs.sparkSession, _PrefixIndex.of(windows, frequencies, min_containment)
    )
    hits = map_texts(
        lambda texts: _compute_hits(_tokenize(texts), windows_bc.value, index_bc.value),
        f"n_words long, spans {_SPANS_DDL}, item_ids array<string>",
    )
    return stage(docs.select("doc_id", hits.alias("hits")).select("doc_id", "hits.*"))


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Deduplicated windows for one benchmark block. Words are stored as ``vocabulary`` indices for exact comparison."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    shingles: np.ndarray
    """Index into ``shingle_keys`` for each window and offset, or -1 past the window's last shingle."""
    shingle_keys: np.ndarray
    shingle_widths: list[int]
    item_ids: pa.Array
    items: np.ndarray
    item_bounds: np.ndarray
    """``items[item_bounds[i]:item_bounds[i + 1]]`` holds the ``item_ids`` indices of items containing window ``i``."""

    @staticmethod
    def of(items: pa.Table, width: int) -> _BenchmarkWindows:
        words = _tokenize(items["text"].combine_chunks())
        vocabulary, word_ids = words.encoded()
        item_idx, offset = expand_runs(
            np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        )
        starts, lengths = words.bounds[item_idx] + offset, np.minimum(
            words.counts[item_idx], width
        )
        columns = [
            np.where(n < lengths, word_ids.take(starts + n, mode="clip"), _PADDING)
            for n in range(width)
        ]
        unique_windows, window_idx = np.unique(
            np.column_stack(columns), axis=0, return_inverse=True
        )
        window_item_pairs = np.unique(window_idx << 32 | item_idx)
        lengths = (unique_windows != _PADDING).sum(axis=1)

        # Treat a window shorter than SHINGLE_WORDS as a single, narrower shingle.
        widths = np.minimum(lengths, SHINGLE_WORDS)
        keys = np.zeros(
            (len(unique_windows), max(width - SHINGLE_WORDS + 1, 1)), np.uint64
        )
        for shingle_width in np.unique(widths):
            for i in range(keys.shape[1]):
                keys[widths == shingle_width, i] = hash_rows(
                    *unique_windows[widths == shingle_width, i : i + shingle_width].T
                )
        in_bounds = np.arange(keys.shape[1]) <= (lengths - widths)[:, None]
        shingles = np.full(keys.shape, -1, np.int32)
        shingle_keys, shingles[in_bounds] = np.unique(
            keys[in_bounds], return_inverse=True
        )
        return _BenchmarkWindows(
            vocabulary=vocabulary,
            words=unique_windows,
            lengths=lengths,
            shingles=shingles,
            shingle_keys=shingle_keys,
            shingle_widths=np.unique(widths).tolist() or [SHINGLE_WORDS],
            item_ids=items["item_id"].combine_chunks(),
            items=window_item_pairs & 0xFFFFFFFF,
            item_bounds=lengths_to_offsets(np.bincount(window_item_pairs >> 32)),
        )

    def shingles_in(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``words`` encoded with this vocabulary, plus the start positions and indices of matching shingles."""
        vocabulary, local_ids = words.encoded()
        word_ids = (
            pc.index_in(vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()[local_ids]
        )
        n_unknown_before = lengths_to_offsets(word_ids == _UNKNOWN_WORD)
        positions, shingles = [], []
        for width in self.shingle_widths:
            starts, keys = words.ngrams(width, word_ids)
            in_vocabulary = n_unknown_before[starts] == n_unknown_before[starts + width]
            shingle_idx = find_sorted(self.shingle_keys, keys[in_vocabulary])
            positions.append(starts[in_vocabulary][shingle_idx >= 0])
            shingles.append(shingle_idx[shingle_idx >= 0])
        return word_ids, np.concatenate(positions), np.concatenate(shingles)


@dataclass(frozen=True)
class _PrefixIndex:
    """An inverted index: shingle ``s`` is in the prefixes of ``windows[bounds[s]:bounds[s + 1]]``, at ``offsets``."""

    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    required: np.ndarray
    """Minimum number of matching shingles required for each window."""

    @staticmethod
    def of(
        windows: _BenchmarkWindows, frequencies: np.ndarray, min_containment: float
    ) -> _PrefixIndex:
        n_shingles = (windows.shingles >= 0).sum(axis=1)
        min_overlap = (
            np.ceil(np.round(min_containment * n_shingles, 9))
            .astype(np.int64)
            .clip(min=1)
        )
        frequency_order = np.argsort(
            np.append(frequencies, np.inf)[windows.shingles], axis=1, kind="stable"
        )
        window_idx, rank = expand_runs(n_shingles - min_overlap + 1)
        offset = frequency_order[window_idx, rank]
        shingle_idx = windows.shingles[window_idx, offset]
        order, _ = sort_into_runs(shingle_idx)
        bounds = lengths_to_offsets(
            np.bincount(shingle_idx, minlength=len(frequencies))
        )
        return _PrefixIndex(bounds, window_idx[order], offset[order], min_overlap)


def _find_window_matches(
    words: Words, windows: _BenchmarkWindows, index: _PrefixIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and window indices of matches, joining and verifying candidates in bounded batches."""
    word_ids, positions, shingles = windows.shingles_in(words)
    n_candidates = index.bounds[shingles + 1] - index.bounds[shingles]
    for batch in split_by_weight(n_candidates, _CANDIDATE_BATCH_SIZE):
        probe_idx, offset = expand_runs(n_candidates[batch])
        posting_idx = index.bounds[shingles[batch][probe_idx]] + offset
        pos = positions[batch][probe_idx]
        window_idx = index.windows[posting_idx]
        start = pos - index.offsets[posting_idx]
        text_idx = words.text_of[pos]
        # Length and position filters: the aligned window must lie entirely within the document.
        in_bounds = (start >= words.bounds[text_idx]) & (
            start + windows.lengths[window_idx] <= words.bounds[text_idx + 1]
        )
        window_idx = window_idx[in_bounds]
        start = start[in_bounds]

        expected = windows.words[window_idx]
        passage = word_ids.take(
            start[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        word_matches = (passage == expected) | (expected == _PADDING)
        shingle_matches = windows.shingles[window_idx] >= 0
        for shift in range(min(SHINGLE_WORDS, expected.shape[1])):
            shingle_matches &= word_matches[:, shift : shift + shingle_matches.shape[1]]
        is_match = shingle_matches.sum(axis=1) >= index.required[window_idx]
        yield start[is_match], window_idx[is_match]


def _compute_hits(
    words: Words, windows: _BenchmarkWindows, index: _PrefixIndex
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    is_hit = np.zeros(len(words), bool)
    text_item_pairs = np.zeros(0, np.int64)
    for start, window_idx in _find_window_matches(words, windows, index):
        is_hit |= spans_to_mask(start, start + windows.lengths[window_idx], len(is_hit))
        text_idx, window_idx = np.divmod(
            np.unique(words.text_of[start] << 32 | window_idx), 2**32
        )
        first_item = windows.item_bounds[window_idx]
        n_items = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
        for batch in split_by_weight(n_items, _CANDIDATE_BATCH_SIZE):
            hit_idx, offset = expand_runs(n_items[batch])
            text_item_pairs = np.union1d(
                text_item_pairs,
                text_idx[batch][hit_idx] << 32
                | windows.items[first_item[batch][hit_idx] + offset],
            )
    text_idx, item_idx = np.divmod(text_item_pairs, 2**32)
    item_ids = windows.item_ids.take(item_idx)
    has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
    return (
        words.counts,
        _find_hit_spans(words, is_hit),
        _group_by_text(text_idx[has_id], item_ids.drop_null(), len(words.counts)),
    )


def _find_hit_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    """Return the spans of consecutive matched words in each text."""
    flags, bounds = words.ended(is_hit, False)
    edges = np.flatnonzero(np.diff(flags, prepend=False))
    text_idx = np.searchsorted(bounds, edges[::2], "right") - 1
    spans = pa.StructArray.from_arrays(
        [edges[::2] - bounds[text_idx], edges[1::2] - bounds[text_idx]],
        type=_SPAN_ARROW_TYPE,
    )
    return _group_by_text(text_idx, spans, len(words.counts))


def _group_by_text(text_idx: np.ndarray, values: pa.Array, n_texts: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=n_texts)), values
    )


def _merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent spans, which different blocks can produce. Both input arrays must be sorted."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(stops, i - 1))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: (i == size(stops) - 1) | (stop < get(starts, i + 1))
    )
    return arrays_zip(merged_starts, merged_stops).cast(_SPANS_DDL)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.ascii_lower(texts), ALPHANUMERIC)
