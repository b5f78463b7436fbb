"""Document quality rules and host-level filtering based on document failure rates.

Each host's failure rate is shrunk towards the mean across hosts, using a beta prior estimated from all hosts. This
keeps a few bad pages from getting a small host rejected, while a large host's estimate stays near its observed rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, lit, var_samp

from lotline.llm.arrays import spans_to_mask, hash_rows, sum_runs, sort_into_runs
from lotline.llm.corpus import map_texts
from lotline.llm.words import (
    NON_SPACE,
    Words,
    byte_class,
    byte_class_mask,
    split_words,
    text_bytes,
)
from lotline.operators.joins import broadcast_if_small, join_null_safe
from lotline.sources.scratch import stage

SIGNALS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
REPEAT_WINDOW = 3

_SYMBOLS = byte_class(r"[#*$%&|<>]")
_NON_NEWLINE_BYTES = byte_class(r"[^\n]")
_WORD_CHAR_START_BYTES = byte_class(r"[^\x20\x09-\x0D\x80-\xBF]")
# Bounds on the prior strength, in pseudo-documents. The maximum applies when hosts differ only by sampling noise.
_PRIOR_DOCUMENTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Document quality thresholds. Percentages are relative to word count, or non-blank lines for the line rule."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive to keep, regardless of host."""
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | too_repetitive

    def any_failed(self) -> Column:
        """Flag any failure, for host scoring. Symbols and duplicate lines are normal in tables, listings or lyrics."""
        too_many_symbols = 100 * col("n_symbols") > self.max_symbol_percent * col(
            "n_words"
        )
        too_many_dup_lines = 100 * col("n_dup_lines") > self.max_dup_line_percent * col(
            "n_lines"
        )
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_quality_by_host(
    docs: DataFrame,
    host_col: str | Column,
    thresholds: QualityThresholds = QualityThresholds(),
    min_yield: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``SIGNALS_SCHEMA`` fields, failure flags and host-level result.

    ``host_rate`` is the smoothed fraction of the host's documents that fail any rule. A host is rejected if its
    pass rate is strictly below ``min_yield`` times the mean pass rate across hosts. ``kept`` is false if the
    document fails a base rule or its host is rejected.

    Null texts have no words and fail. Documents with a null host are grouped as one host. Duplicate rows are each
    counted and returned, other columns are ignored, and empty input produces an empty result.
    """
    host_col = col(host_col) if isinstance(host_col, str) else host_col
    with_signals = docs.select(
        "doc_id", host_col.alias("host"), text_signals().alias("signals")
    )
    failure_flags = {
        "base_failed": thresholds.base_failed(),
        "any_failed": thresholds.any_failed(),
    }
    evaluated_docs = stage(
        with_signals.select("doc_id", "host", "signals.*")
    ).withColumns(failure_flags)
    host_passed = (1 - col("host_rate") >= min_yield * (1 - col("usual_rate"))).alias(
        "host_passed"
    )
    host_rates = stage(
        estimate_host_failure_rates(evaluated_docs).select(
            "host", "host_rate", host_passed
        )
    )
    with_host_rates = join_null_safe(
        evaluated_docs, broadcast_if_small(host_rates), ["host"], "inner"
    )
    return with_host_rates.withColumn("kept", ~col("base_failed") & col("host_passed"))


def estimate_host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, the prior mean ``usual_rate`` and the posterior mean ``host_rate`` per ``host``.

    The prior is fitted using Kleinman's method of moments. Hosts are weighted equally so that a single large host
    cannot dominate the prior.
    """
    hosts = stage(
        evaluated_docs.groupBy("host").agg(
            count("*").alias("n_docs"), count_if("any_failed").alias("n_failed")
        )
    )
    rate = col("n_failed") / col("n_docs")
    mean, variance, noise = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    ).first()
    min_strength, max_strength = _PRIOR_DOCUMENTS
    # Intraclass correlation of documents within a host, estimated from the rate variance beyond sampling noise.
    correlation = (
        (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        if variance and noise < 1
        else 0
    )
    prior_strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    posterior_mean = (col("n_failed") + prior_strength * col("usual_rate")) / (
        col("n_docs") + prior_strength
    )
    return hosts.withColumn("usual_rate", lit(mean or 0.0)).withColumn(
        "host_rate", posterior_mean
    )


def text_signals(text_col: str | Column = "text") -> Column:
    """Compute a ``SIGNALS_SCHEMA`` struct from the full text. Words are case-sensitive and split on ASCII whitespace.

    ``word_chars`` counts code points in words and ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a trigram that occurs more than once in the text.
    """
    return map_texts(_compute_signals, SIGNALS_SCHEMA, text_col)


def _compute_signals(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(texts)
    n_lines, n_distinct_lines = _count_lines(split_words(texts, _NON_NEWLINE_BYTES))
    word_chars, n_symbols = (
        _count_bytes(texts, byte_set) for byte_set in (_WORD_CHAR_START_BYTES, _SYMBOLS)
    )
    return (
        words.counts,
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
    )


def _count_bytes(texts: pa.Array, byte_set: bytes) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return sum_runs(byte_class_mask(data, byte_set), offsets)


def _count_lines(lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    unique_lines, line_ids = lines.encoded()
    is_non_blank = (_count_bytes(unique_lines, NON_SPACE) > 0)[line_ids]
    text_line_pairs = np.unique((lines.text_of << 32 | line_ids)[is_non_blank])
    return sum_runs(is_non_blank, lines.bounds), np.bincount(
        text_line_pairs >> 32, minlength=len(lines.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, ngram_hashes = words.ngrams(
        REPEAT_WINDOW, hash_rows(words.text_of, words.hashes)
    )
    order, bounds = sort_into_runs(ngram_hashes)
    occurrences = np.diff(bounds)
    repeat_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    return sum_runs(
        spans_to_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)),
        words.bounds,
    )
