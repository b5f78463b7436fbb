"""Language identification using averaged subword embeddings and a linear softmax, with calibrated rejection.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). It has a fixed size, is
trained on a bounded sample, and scores full texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from lotline.llm.arrays import (
    lengths_to_offsets,
    hash_rows,
    sum_runs,
    sort_into_runs,
    expand_runs,
)
from lotline.llm.calibration import fit_softmax_scale, log_softmax
from lotline.llm.corpus import collect_labelled_sample, map_texts, broadcast_model
from lotline.llm.words import LETTERS, split_words

UNDETERMINED = "und"
SUBWORD_LENGTHS = (1, 3, 4)

_WORD_EDGE = ord(" ")
# Text without spaces, such as Chinese or Thai, is split into tokens of roughly this many bytes.
_PIECE_BYTES = 24
_PASSAGE_WORDS = (1, 2, 4, 8, 16)
_BATCH_PASSAGES = 64
_CALIBRATION_PASSAGES = 4000
_CALIBRATION_STRIDE = 5
# Minimum margin for accepting a prediction, as a fraction of the gap between uniform probability and 1.
_MIN_MARGIN = 0.2


@dataclass(frozen=True)
class _Passages:
    """Tokenized passages. Passage ``i`` consists of the ``vocabulary`` indices ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def whole(texts: pa.Array) -> _Passages:
        words = split_words(pc.utf8_lower(texts), LETTERS).in_pieces(_PIECE_BYTES)
        return _Passages(*words.encoded(), words.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one ``embeddings`` row per subword hash bucket. Rows unseen in training are zero."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    min_confidence: float

    def column(self, spark: SparkSession, text: str | Column = "text") -> Column:
        """Return a struct column of the predicted language ``lang_pred``, its probability ``score``, and ``accepted``.

        A prediction is accepted if its score is at least ``min_confidence``. Unseen subwords move the distribution
        towards uniform, so unknown scripts are rejected. Ties resolve to the first language by name. Null texts and
        texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        broadcast = broadcast_model(spark, self)
        ddl = "lang_pred string, score double, accepted boolean"
        return map_texts(lambda texts: broadcast.value.predict(texts), ddl, text)

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Compute the fields of ``column`` for a batch of texts."""
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            log_probs = log_softmax(self.logits(_Passages.whole(texts)))[has_letters]
            predictions[has_letters], scores[has_letters] = log_probs.argmax(
                axis=1
            ), np.exp(log_probs.max(axis=1))
        return names.take(predictions), scores, scores >= self.min_confidence

    def logits(self, words: _Passages) -> np.ndarray:
        """Apply the output layer to the mean embedding of each text. Each distinct word is embedded only once."""
        buckets, offsets = _hash_subwords(words.vocabulary, len(self.embeddings))
        # Both steps are linear, so apply the output layer first when that leaves fewer columns to average.
        project_first = len(self.languages) < len(self.output)
        columns = (
            self.output.T @ self.embeddings.T
            if project_first
            else self.embeddings.T.copy()
        )
        sums = [
            sum_runs(sum_runs(column[buckets], offsets)[words.ids], words.bounds)
            for column in columns
        ]
        means = (
            np.column_stack(sums)
            / sum_runs(np.diff(offsets)[words.ids], words.bounds).clip(min=1)[:, None]
        )
        return means if project_first else means @ self.output


def fit_language_model(
    docs: DataFrame,
    sample_bytes: int = 8 * 1024**2,
    n_buckets: int = 2**17,
    dimensions: int = 16,
    steps: int = 2000,
    learning_rate: float = 0.5,
    precision: float = 0.95,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``sample_bytes`` of ``docs``, balanced by language.

    Training uses stochastic gradient descent on short passages, so the model also handles short texts. Every fifth
    text per language is held out for calibration. The holdout passages determine the softmax temperature, and then
    the lowest confidence threshold, well above chance, at which predictions reach the target ``precision``.

    Rows with a null ``doc_id``, text or language are skipped, duplicates count once, and other columns are ignored.
    """
    sample = collect_labelled_sample(
        docs, docs.selectExpr("doc_id", "string(lang) AS label"), sample_bytes
    )
    sample = sample.filter(pc.match_substring_regex(sample["text"], r"\pL"))
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    output = rng.normal(size=(dimensions, len(languages))).astype(np.float32)
    min_confidence = _MIN_MARGIN + (1 - _MIN_MARGIN) / max(len(languages), 1)
    model = LanguageModel(
        languages.tolist(),
        np.zeros((n_buckets, dimensions), np.float32),
        output,
        min_confidence,
    )
    if not model.languages:
        return model

    words = _Passages.whole(sample["text"].combine_chunks())
    by_language = np.argsort(labels, kind="stable")
    is_holdout = (expand_runs(np.bincount(labels))[1] + 1) % _CALIBRATION_STRIDE == 0
    passages, train_labels = _sample_passages(
        words, labels, by_language[~is_holdout], steps * _BATCH_PASSAGES, rng
    )
    _run_sgd_epoch(model, passages, train_labels, learning_rate)
    if not is_holdout.any():
        return model
    passages, holdout_labels = _sample_passages(
        words, labels, by_language[is_holdout], _CALIBRATION_PASSAGES, rng
    )
    return _calibrate_model(model, passages, holdout_labels, precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``LanguageModel.column`` for every row, including duplicates."""
    return docs.select(
        "doc_id", model.column(docs.sparkSession).alias("language")
    ).select("doc_id", "language.*")


def _sample_passages(
    words: _Passages,
    labels: np.ndarray,
    text_indices: np.ndarray,
    n_passages: int,
    rng: np.random.Generator,
) -> tuple[_Passages, np.ndarray]:
    """Sample passages and their labels, uniformly across classes. ``text_indices`` must be sorted by label."""
    _, class_starts, class_sizes = np.unique(
        labels[text_indices], return_index=True, return_counts=True
    )
    class_idx = rng.integers(len(class_sizes), size=n_passages)
    text_idx = text_indices[
        class_starts[class_idx] + rng.integers(class_sizes[class_idx])
    ]
    text_lengths = np.diff(words.bounds)[text_idx]
    lengths = np.minimum(rng.choice(_PASSAGE_WORDS, n_passages), text_lengths)
    starts = words.bounds[text_idx] + rng.integers(text_lengths - lengths + 1)
    run_idx, pos = expand_runs(lengths)
    return (
        _Passages(
            words.vocabulary,
            words.ids[starts[run_idx] + pos],
            lengths_to_offsets(lengths),
        ),
        labels[text_idx],
    )


def _run_sgd_epoch(
    model: LanguageModel, passages: _Passages, labels: np.ndarray, learning_rate: float
) -> None:
    """Run one epoch of minibatch SGD on cross-entropy loss, in place, with the learning rate decaying to zero."""
    embeddings = model.embeddings
    output = model.output
    buckets, offsets = _hash_subwords(passages.vocabulary, len(embeddings))
    for start in range(0, len(labels), _BATCH_PASSAGES):
        batch_offsets = passages.bounds[start : start + _BATCH_PASSAGES + 1]
        ids = passages.ids[batch_offsets[0] : batch_offsets[-1]]
        word_sizes = offsets[ids + 1] - offsets[ids]
        (word_idx, pos), passage_sizes = expand_runs(word_sizes), sum_runs(
            word_sizes, batch_offsets - batch_offsets[0]
        )
        subwords = buckets[offsets[ids][word_idx] + pos]

        hidden = (
            sum_runs(embeddings[subwords], lengths_to_offsets(passage_sizes))
            / passage_sizes[:, None]
        )
        error = np.exp(log_softmax(hidden @ output))
        error[np.arange(_BATCH_PASSAGES), labels[start : start + _BATCH_PASSAGES]] -= 1
        error *= learning_rate * (1 - start / len(labels))
        # Subword gradients are sparse, so sum them. Every passage updates the output layer, so average its gradient.
        order, run_offsets = sort_into_runs(subwords)
        gradients = (error @ output.T / passage_sizes[:, None])[
            expand_runs(passage_sizes)[0][order]
        ]
        embeddings[subwords[order[run_offsets[:-1]]]] -= sum_runs(
            gradients, run_offsets
        )
        output -= hidden.T @ error / _BATCH_PASSAGES


def _calibrate_model(
    model: LanguageModel, passages: _Passages, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits = model.logits(passages)
    scale = fit_softmax_scale(logits, labels)
    confidence = np.exp(log_softmax(scale * logits).max(axis=1))
    descending_order = np.argsort(-confidence, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[descending_order])
    valid_cutoffs = np.flatnonzero(
        cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    )
    n_accepted = valid_cutoffs.max(initial=-1) + 1
    threshold = np.nextafter(confidence[descending_order[n_accepted:]], 2).max(
        initial=model.min_confidence
    )
    return replace(model, output=scale * model.output, min_confidence=float(threshold))


def _hash_subwords(
    vocabulary: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-grams of each word and their offsets. Words are padded with spaces."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    code_points = np.frombuffer(
        b" ".join([b"", *words]).decode(errors="replace").encode("utf-32-le"), np.uint32
    )
    ngram = [code_points]
    past_word_end = np.zeros(len(code_points), bool)
    hashes = []
    for length in range(1, max(SUBWORD_LENGTHS) + 1):
        if length in SUBWORD_LENGTHS:
            hashes.append(
                ((hash_rows(*ngram) >> 32) * n_buckets >> 32).astype(np.int64)
            )
        next_chars = np.roll(code_points, -length)
        past_word_end |= next_chars == _WORD_EDGE
        ngram.append(np.where(past_word_end, _WORD_EDGE, next_chars))
    # The leading space starts a word's first n-grams but is not a unigram itself, so use the first letter instead.
    word_starts = np.flatnonzero(code_points == _WORD_EDGE)
    hashes[0][word_starts] = hashes[0][word_starts + 1]
    return np.column_stack(hashes).ravel(), len(SUBWORD_LENGTHS) * np.append(
        word_starts, len(code_points)
    )
