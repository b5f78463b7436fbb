"""Calibrate classifier margins into probabilities using held-out examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SCALES = np.geomspace(0.1, 10, 81)
# Weight of sigmoid(margin) in the calibrated probability. Preserves the ranking of margins on each side of the step.
_ORDERING_SHARE = 0.002


@dataclass(frozen=True)
class StepCurve:
    """Calibration curve mapping ascending ``margins`` to positive-class probabilities, for threshold-separable classes.

    Models the positive rate as a step function with one unknown threshold. The curve is the posterior mean over
    all thresholds. Unlike a logistic curve, it is not flattened by label noise or a few extreme margins.
    """

    margins: np.ndarray
    rates: np.ndarray

    @staticmethod
    def fit(margins: np.ndarray, is_positive: np.ndarray) -> StepCurve:
        """Fit with uniform priors on the threshold and both rates. Return a flat curve if there is no upward step."""
        order = np.argsort(margins)
        margins, n_total, n_positive = margins[order], len(margins), is_positive.sum()
        n_below = np.arange(1, n_total)
        n_positive_below = np.cumsum(is_positive[order])[:-1]
        split_counts = (
            (n_below, n_positive_below),
            (n_total - n_below, n_positive - n_positive_below),
        )
        rate_below, rate_above = ((k + 1) / (n + 2) for n, k in split_counts)
        widths = np.diff(margins) * (rate_above > rate_below)
        if not widths.any() or n_positive in (0, n_total):
            return StepCurve(np.zeros(1), np.array([(n_positive + 1) / (n_total + 2)]))
        log_factorial = np.append(0, np.cumsum(np.log(np.arange(1, n_total + 2))))
        log_evidence = sum(
            log_factorial[k] + log_factorial[n - k] - log_factorial[n + 1]
            for n, k in split_counts
        )
        posterior = widths * np.exp(
            np.minimum(log_evidence - log_evidence[widths > 0].max(), 0)
        )
        posterior /= posterior.sum()
        return StepCurve(
            margins,
            posterior @ rate_below
            + np.append(0, np.cumsum(posterior * (rate_above - rate_below))),
        )

    def log_odds(self, margins: np.ndarray) -> np.ndarray:
        """Return the calibrated log odds of the positive class."""
        rate = (1 - _ORDERING_SHARE) * np.interp(
            margins, self.margins, self.rates
        ) + _ORDERING_SHARE * sigmoid(margins)
        return np.log(rate / (1 - rate))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_softmax_scale(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the logit scale (inverse temperature) that maximizes the likelihood of the true labels.

    Uses Platt's label smoothing so the scale stays finite when every example is classified correctly.
    """
    n_examples, n_classes = logits.shape
    targets = (n_examples * (labels[:, None] == np.arange(n_classes)) + 1) / (
        n_examples + n_classes
    )
    return float(
        max(_SCALES, key=lambda scale: np.sum(targets * log_softmax(scale * logits)))
    )
