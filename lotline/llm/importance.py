"""Select documents that resemble a target corpus using importance resampling.

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The target and raw corpora
are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its likelihood ratio under the two
models. Taking the top log weights after adding Gumbel noise gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    log,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from lotline.llm.corpus import (
    column_to_numpy,
    map_texts,
    broadcast_model,
    iter_text_chunks,
)
from lotline.llm.words import split_words
from lotline.operators.ordered import running_sum
from lotline.sources.scratch import stage


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**14, prior_count: float = 5.0
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in the ``target`` corpus to that in the ``raw`` corpus.

    The target model is smoothed towards the raw model with an average of ``prior_count`` pseudo-counts per bucket,
    so sparse buckets have little effect and an empty target gives log ratios of zero. Case and punctuation are
    preserved because they help distinguish junk from prose. Null texts are ignored; duplicate rows are counted.
    """
    target_counts, raw_counts = (
        _count_features_by_bucket(docs, n_buckets) for docs in (target, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    smoothed_counts = target_counts + prior_count * n_buckets * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def compute_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, nominal_features: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_features`` and ``log_weight`` for each row's full text. Other columns are ignored.

    The weight is the likelihood ratio normalized to a length of ``nominal_features`` features, to avoid length
    bias. Null or blank texts have no features and a null weight.
    """
    log_ratios_bc = broadcast_model(docs.sparkSession, log_ratios)

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_idx, buckets = _extract_hashed_features(texts, len(log_ratios_bc.value))
        return np.bincount(text_idx, minlength=len(texts)), np.bincount(
            text_idx, log_ratios_bc.value[buckets], len(texts)
        )

    scored_docs = docs.select(
        "doc_id",
        map_texts(score_texts, "n_features long, log_ratio double").alias("sums"),
    )
    log_weight = nominal_features * try_divide("sums.log_ratio", "sums.n_features")
    return scored_docs.select(
        "doc_id", "sums.n_features", log_weight.alias("log_weight")
    )


def gumbel_top_k(
    weighted_docs: DataFrame, share_kept: float, seed: int = 0
) -> DataFrame:
    """Sample by ``log_weight`` without replacement, adding ``rank`` and ``selected`` columns to every row.

    Selects the top ``share_kept`` fraction of all rows, rounded to a whole row count. Rows with a null weight rank
    last and are never selected. The noise is deterministic given ``doc_id`` and ``seed``. Ties go to the lower id,
    and duplicate rows get consecutive ranks. Ranking uses a range-partitioned sort, so it scales to any fraction.
    """
    if not 0 <= share_kept <= 1:
        raise ValueError("share_kept must lie between 0 and 1")
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    with_sort_key = stage(
        weighted_docs.withColumns(
            {"_key": col("log_weight") - log(-log(uniform)), "_one": lit(1)}
        )
    )
    ranked_docs = running_sum(
        with_sort_key, [], [desc_nulls_last("_key"), "doc_id"], "_one", "rank"
    )
    is_selected = (
        col("rank") <= round(share_kept * with_sort_key.count())
    ) & isnotnull("log_weight")
    return ranked_docs.withColumn("selected", is_selected).drop("_key", "_one")


def _count_features_by_bucket(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count features per bucket, pre-aggregating each partition so ``n_buckets`` bounds shuffle and collect sizes."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            counts += np.bincount(
                _extract_hashed_features(chunk["text"], n_buckets)[1],
                minlength=n_buckets,
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.selectExpr("string(text)").mapInArrow(
        count_features, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        column_to_numpy(totals, "bucket"), column_to_numpy(totals, "n"), n_buckets
    )


def _extract_hashed_features(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    words = split_words(texts)
    starts, bigram_hashes = words.ngrams(2, words.hashes)
    buckets = (np.concatenate([words.hashes, bigram_hashes]) >> 32) * n_buckets >> 32
    return np.concatenate([words.text_of, words.text_of[starts]]), buckets.view(
        np.int64
    )
