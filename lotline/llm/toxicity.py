"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic text and one for non-toxic text.

A text's margin is the difference between its two per-token log-likelihoods. Independently fitted models would differ
by chance on every rare n-gram, and that noise would outweigh the few informative words. An n-gram therefore uses
class-specific counts only if they differ significantly. All other n-grams back off to counts pooled over both
classes and scaled to each class's size, so they have the same weight in both models. Rare and unseen words share
the counts of their stem when the stem is discriminative.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lotline.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    hash_rows,
    sum_runs,
    sort_into_runs,
    take_or_default,
)
from lotline.llm.calibration import StepCurve, sigmoid
from lotline.llm.corpus import (
    collect_labelled_sample,
    column_to_numpy,
    map_texts,
    broadcast_model,
)
from lotline.llm.words import ALPHANUMERIC, chunk_slices, split_words

STEM_BYTES = 6

_END_TOKEN = 0
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SmoothingConfig:
    """The absolute ``discount`` and the thresholds for using class-specific counts.

    An n-gram uses class-specific counts if it is more than ``min_rate_ratio`` times as frequent in one class, with a
    log-likelihood ratio of at least ``min_evidence``. Smaller differences come from the mix of topics and languages.
    Bigrams need twice the evidence, because there are many more of them that could pass the test by chance.
    """

    discount: float = 0.75
    min_rate_ratio: float = 3.0
    min_evidence: float = 4.0


class KneserNey(NamedTuple):
    """A model in backoff form, as natural logs: per word, per context, for an unknown word, and per seen bigram."""

    continuation: np.ndarray
    backoff: np.ndarray
    unknown: float
    seen_pair: np.ndarray


@dataclass(frozen=True)
class ClassModels:
    """The non-toxic and toxic language models, indexed by the same sorted ``words`` and ``pairs`` hashes."""

    stems: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    models: tuple[KneserNey, KneserNey]

    @staticmethod
    def fit(
        word_stem_hashes: np.ndarray, is_toxic: np.ndarray, smoothing: SmoothingConfig
    ) -> ClassModels:
        """Fit both models to tokens from ``tokenize_with_stems``, each labelled with the class of its text."""
        stems = _find_discriminative_stems(word_stem_hashes, is_toxic, smoothing)
        bigrams = _Bigrams.of(
            _pool_by_stem(word_stem_hashes, stems), is_toxic, smoothing
        )
        non_toxic_model, toxic_model = (
            bigrams.kneser_ney(class_idx, smoothing.discount) for class_idx in range(2)
        )
        return ClassModels(
            stems, bigrams.words, bigrams.pairs, (non_toxic_model, toxic_model)
        )

    def log_likelihoods(
        self, word_stem_hashes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log-likelihood per token (end token included): non-toxic first, then toxic."""
        tokens = _pool_by_stem(word_stem_hashes, self.stems)
        word_idx = find_sorted(self.words, tokens)
        pair_idx = find_sorted(self.pairs, _hash_bigrams(tokens))
        sums = []
        for model in self.models:
            backed_off = take_or_default(
                model.backoff, np.roll(word_idx, 1), 0
            ) + take_or_default(model.continuation, word_idx, model.unknown)
            sums.append(
                sum_runs(
                    np.where(
                        pair_idx >= 0,
                        take_or_default(model.seen_pair, pair_idx, 0),
                        backed_off,
                    ),
                    offsets,
                )
            )
        return np.stack(sums) / np.diff(offsets)


class _Counts(NamedTuple):
    """Per-class and pooled n-gram counts. ``own`` marks the n-grams that use class-specific counts."""

    by_class: np.ndarray
    shared: np.ndarray
    own: np.ndarray

    def discounted(
        self, class_idx: int, discount: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted count for a class, and the mass reserved for the lower-order model."""
        counts = self.by_class[class_idx]
        scale = counts.sum() / max(self.shared.sum(), 1)
        reserved = np.where(self.own, discount * (counts > 0), discount * scale)
        return np.where(self.own, counts, scale * self.shared) - reserved, reserved


@dataclass(frozen=True)
class _Bigrams:
    """Bigram statistics, where bigram ``i`` is ``context_of[i]`` followed by ``word_of[i]``.

    A word's continuation count is its number of distinct contexts.
    """

    words: np.ndarray
    pairs: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray
    continuations: _Counts
    occurrences: _Counts

    @staticmethod
    def of(
        tokens: np.ndarray, is_toxic: np.ndarray, smoothing: SmoothingConfig
    ) -> _Bigrams:
        """Count bigrams. Significance tests use distinct preceding words, so duplicate texts and phrases count once."""
        (words, word_idx), (pairs, pair_idx) = _factorize(tokens), _factorize(
            _hash_bigrams(tokens)
        )
        context_of, word_of = np.empty((2, len(pairs)), np.int32)
        context_of[pair_idx], word_of[pair_idx] = np.roll(word_idx, 1), word_idx
        distinct_idx = _distinct_key_indices(
            hash_rows(np.roll(tokens, 2), pair_idx, is_toxic)
        )
        pair_smoothing = replace(smoothing, min_evidence=2 * smoothing.min_evidence)
        is_significant_pair = _differs_significantly(
            _count_by_class(pair_idx[distinct_idx], is_toxic[distinct_idx], len(pairs)),
            pair_smoothing,
        )

        pair_counts = _count_by_class(pair_idx, is_toxic, len(pairs))
        continuation_counts = np.stack(
            [
                np.bincount(word_of[counts > 0], minlength=len(words))
                for counts in pair_counts
            ]
        )
        continuations = _Counts(
            continuation_counts,
            np.bincount(word_of),
            _differs_significantly(continuation_counts, smoothing),
        )
        occurrences = _Counts(
            pair_counts,
            pair_counts[0] + pair_counts[1],
            is_significant_pair | continuations.own[word_of],
        )
        return _Bigrams(words, pairs, context_of, word_of, continuations, occurrences)

    def kneser_ney(self, class_idx: int, discount: float) -> KneserNey:
        """Build the Kneser-Ney model for one class.

        Mass discounted from bigrams goes to unigrams. Mass discounted from unigrams is spread uniformly over the
        vocabulary plus one unknown word.
        """
        discounted, reserved = self.continuations.discounted(class_idx, discount)
        total = np.sum(discounted + reserved)
        unknown = _safe_divide(reserved.sum(), total, 1) / (len(self.words) + 1)
        continuation = _safe_divide(discounted, total, 0) + unknown

        discounted, reserved = self.occurrences.discounted(class_idx, discount)
        totals, reserved = (
            np.bincount(self.context_of, counts, len(self.words))
            for counts in (discounted + reserved, reserved)
        )
        backoff = _safe_divide(reserved, totals, 1)
        seen_pair = (
            _safe_divide(discounted, totals[self.context_of], 0)
            + backoff[self.context_of] * continuation[self.word_of]
        )
        return KneserNey(
            *(
                np.log(table).astype(np.float32)
                for table in (continuation, backoff, unknown, seen_pair)
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The class models, a calibration curve from margin to sample log odds, and a ``shift`` to the corpus prior."""

    classes: ClassModels
    curve: StepCurve
    shift: float

    def column(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a struct column with the probability ``score`` and the whole text's two per-token log-likelihoods.

        A text that is null or has no words scores 0.
        """
        model_broadcast = broadcast_model(spark, self)
        ddl = (
            "score double, ordinary_log_likelihood double, toxic_log_likelihood double"
        )
        return map_texts(lambda texts: model_broadcast.value.predict(texts), ddl, text)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the fields of ``column`` for a chunk of texts."""
        tokens, offsets = tokenize_with_stems(texts)
        non_toxic_ll, toxic_ll = self.classes.log_likelihoods(tokens, offsets)
        score = sigmoid(self.curve.log_odds(toxic_ll - non_toxic_ll) + self.shift)
        return np.where(np.diff(offsets) > 1, score, 0), non_toxic_ll, toxic_ll


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_bytes: int = 10 * 1024**2,
    smoothing: SmoothingConfig = SmoothingConfig(),
) -> ToxicityModel:
    """Train on at most ``sample_bytes`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The byte budget is split equally between the classes. Scores are calibrated on cross-validated margins, then
    shifted to match the toxic rate among all labelled documents. Null ids, texts and labels are ignored, duplicates
    count once, and a text with both labels counts in both classes. With no toxic examples, every text scores 0.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).selectExpr(
        "doc_id", "boolean(int(toxic)) AS label"
    )
    sample = collect_labelled_sample(docs, valid_labels, sample_bytes)
    is_toxic = column_to_numpy(sample, "label").astype(bool)
    fold_ids = column_to_numpy(sample, "ticket") % _CALIBRATION_FOLDS
    tokens, lengths = _tokenize_in_chunks(sample["text"].combine_chunks())
    token_labels = np.repeat(is_toxic, lengths)

    margins = np.zeros(len(is_toxic))
    for is_held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        is_held_out_token = np.repeat(is_held_out, lengths)
        models = ClassModels.fit(
            tokens[~is_held_out_token], token_labels[~is_held_out_token], smoothing
        )
        non_toxic_ll, toxic_ll = models.log_likelihoods(
            tokens[is_held_out_token], lengths_to_offsets(lengths[is_held_out])
        )
        margins[is_held_out] = toxic_ll - non_toxic_ll

    labelled = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    n_toxic, n_non_toxic = labelled.agg(
        count_if("label"), count_if(~col("label"))
    ).first()
    shift = (
        _log_odds(n_toxic, n_non_toxic) - _log_odds(is_toxic.sum(), (~is_toxic).sum())
        if is_toxic.any()
        else -math.inf
    )
    return ToxicityModel(
        ClassModels.fit(tokens, token_labels, smoothing),
        StepCurve.fit(margins, is_toxic),
        shift,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``ToxicityModel.column`` for every row, including duplicates."""
    return docs.select(
        "doc_id", model.column(docs.sparkSession).alias("toxicity")
    ).select("doc_id", "toxicity.*")


def tokenize_with_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row per lower-cased word and end-of-text token, plus the text offsets."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
    (word_hashes, offsets), (stem_hashes, _) = words.ended(
        words.hashes, _END_TOKEN
    ), words.ended(~stems.hashes, _END_TOKEN)
    return np.column_stack([word_hashes, stem_hashes]), offsets


def _tokenize_in_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Run ``tokenize_with_stems`` chunk by chunk, and return all tokens and the token count of each text."""
    tokens, offsets = zip(
        *(
            tokenize_with_stems(texts[rows])
            for rows in (slice(0), *chunk_slices(texts))
        ),
        strict=True,
    )
    return np.concatenate(tokens), np.concatenate(
        [np.diff(chunk_offsets) for chunk_offsets in offsets]
    )


def _find_discriminative_stems(
    word_stem_hashes: np.ndarray, is_toxic: np.ndarray, smoothing: SmoothingConfig
) -> np.ndarray:
    """Return the sorted stems whose frequency differs significantly between the classes."""
    words, stems = word_stem_hashes.T
    distinct_idx = _distinct_key_indices(hash_rows(np.roll(words, 1), stems, is_toxic))
    distinct_stems, stem_idx = _factorize(stems[distinct_idx])
    return distinct_stems[
        _differs_significantly(
            _count_by_class(stem_idx, is_toxic[distinct_idx], len(distinct_stems)),
            smoothing,
        )
    ]


def _pool_by_stem(
    word_stem_hashes: np.ndarray, discriminative_stems: np.ndarray
) -> np.ndarray:
    words, stems = word_stem_hashes.T
    return np.where(find_sorted(discriminative_stems, stems) >= 0, stems, words)


def _hash_bigrams(tokens: np.ndarray) -> np.ndarray:
    return hash_rows(np.roll(tokens, 1), tokens)


def _distinct_key_indices(keys: np.ndarray) -> np.ndarray:
    order, offsets = sort_into_runs(keys)
    return order[offsets[:-1]]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    (order, offsets), codes = sort_into_runs(keys), np.empty(len(keys), np.int32)
    codes[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return keys[order[offsets[:-1]]], codes


def _count_by_class(
    ngram_idx: np.ndarray, is_toxic: np.ndarray, n_ngrams: int
) -> np.ndarray:
    counts = [
        np.bincount(ngram_idx[is_toxic == label], minlength=n_ngrams)
        for label in (False, True)
    ]
    return np.stack(counts, dtype=np.int32)


def _differs_significantly(
    counts: np.ndarray, smoothing: SmoothingConfig
) -> np.ndarray:
    """Run a one-sided binomial likelihood-ratio test per class, against the largest share ``min_rate_ratio`` allows."""
    is_significant = np.zeros(counts.shape[1], bool)
    totals = counts.sum(axis=0)
    class_sizes = counts.sum(axis=1)
    if class_sizes.all():
        candidates = np.flatnonzero(totals > 1)
        for class_counts, size, other_size in zip(
            counts[:, candidates], class_sizes, class_sizes[::-1], strict=True
        ):
            null_share = (
                smoothing.min_rate_ratio
                * size
                / (smoothing.min_rate_ratio * size + other_size)
            )
            observed = np.clip(class_counts / totals[candidates], null_share, 1 - 1e-12)
            divergence = observed * np.log(observed / null_share) + (
                1 - observed
            ) * np.log((1 - observed) / (1 - null_share))
            is_significant[candidates] |= (
                totals[candidates] * divergence >= smoothing.min_evidence
            )
    return is_significant


def _discount_counts(
    counts: np.ndarray,
    pooled_counts: np.ndarray,
    is_class_specific: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted count per class, and the mass reserved for the lower-order model."""
    shares = _safe_divide(
        counts.sum(axis=1, keepdims=True), pooled_counts.sum(keepdims=True), 0
    )
    reserved = discount * np.where(is_class_specific, counts > 0, shares)
    return (
        np.where(is_class_specific, counts, shares * pooled_counts) - reserved,
        reserved,
    )


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, default: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, float(default)),
        where=denominator > 0,
    )


def _log_odds(n_positive: int, n_negative: int) -> float:
    return math.log((n_positive + 1) / (n_negative + 1))
