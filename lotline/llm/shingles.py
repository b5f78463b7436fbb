"""Hashed word-shingle sets and the partitioning scheme used to find similar sets."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.llm.arrays import lengths_to_offsets, hash_rows, sum_runs, expand_runs
from lotline.llm.words import split_words, text_bytes

# Multiplier on the per-band segment count required by the pigeonhole principle, so that some segments can be skipped.
_SEGMENT_SLACK_FACTOR = 1.25
_MIN_BAND_GROWTH = Fraction(3, 2)
_MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class ShingleSets:
    """Flattened shingle sets. Set ``i`` is the sorted unsigned 64-bit hashes ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of_texts(texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build the distinct shingles of each ASCII-lowercased text.

        A text with at least one word but fewer than ``shingle_words`` becomes a single shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        _, tokens = words.ngrams(shingle_words, words.hashes)
        counts = np.maximum(words.counts - shingle_words + 1, 0)
        short_idx = np.flatnonzero((counts == 0) & (words.counts > 0))
        text_idx, positions = expand_runs(words.counts[short_idx])
        positional_hashes = hash_rows(
            words.hashes[words.bounds[short_idx][text_idx] + positions], positions
        )
        text_hashes = sum_runs(
            positional_hashes, lengths_to_offsets(words.counts[short_idx])
        )
        tokens = np.insert(
            tokens, lengths_to_offsets(counts)[short_idx], hash_rows(text_hashes)
        )
        counts[short_idx] = 1
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            tokens[start:stop].sort()
        is_first = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
        is_first[offsets[offsets < len(tokens)]] = True
        return ShingleSets(
            tokens[is_first], lengths_to_offsets(sum_runs(is_first, offsets))
        )

    @staticmethod
    def of_binary(serialized: pa.Array) -> ShingleSets:
        """Deserialize sets produced by ``to_binary``."""
        data, offsets = text_bytes(serialized)
        return ShingleSets(np.frombuffer(data, "<u8"), offsets // 8)

    def to_binary(self) -> pa.Array:
        """Serialize each set as one binary value."""
        buffers = [
            None,
            pa.py_buffer(8 * self.bounds),
            pa.py_buffer(self.tokens.astype("<u8")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers).cast(
            pa.binary()
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def fingerprints(self, salt: int) -> np.ndarray:
        """Return a signed 64-bit hash of each set. Different salts give independent hashes."""
        return sum_runs(hash_rows(self.tokens + np.uint64(salt)), self.bounds).view(
            np.int64
        )

    def take(self, mask: np.ndarray) -> ShingleSets:
        """Return the sets selected by a boolean mask."""
        return ShingleSets(
            self.tokens[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )


@dataclass(frozen=True)
class Segments:
    """Flattened segments of multiple sets. ``set_of`` maps each segment to the index of its set."""

    set_of: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray
    """Hash of (band, segment number) plus the sum of the tokens, so a token can be removed by subtracting it."""


@dataclass(frozen=True)
class PartitionScheme:
    """Set-size bands for a Jaccard ``threshold``, each with its own partitioning of the token space into segments.

    A pair of sets is matched in the larger set's band. Each set is therefore assigned to its own band, and is
    replicated to the next band as a ``guest`` if that band could contain a similar set.
    """

    threshold: Fraction

    @cached_property
    def _tops(self) -> np.ndarray:
        growth = max(1 / self.threshold, _MIN_BAND_GROWTH)
        upper_bounds = [1]
        while len(upper_bounds) < 2 or upper_bounds[-2] < _MAX_SET_SIZE:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth))
        return np.array(upper_bounds)

    def is_guest(self, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the sets that must be replicated to the next band."""
        return self._largest_partner(sizes) > self._tops[self._band(sizes, guest=False)]

    def max_distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size at which sets of these sizes still meet the threshold."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (denominator - numerator)
            * (sizes + other_sizes)
            // (denominator + numerator)
        )

    def reach(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        """Return each set's maximum distance to a similar set in its own band, or in the next band if ``guest``."""
        return self.max_distance(
            sizes,
            np.minimum(
                self._tops[self._band(sizes, guest)], self._largest_partner(sizes)
            ),
        )

    def n_segments(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        """Return each set's segment count, which exceeds the maximum distance between similar sets in the band."""
        max_size = self._tops[self._band(sizes, guest)]
        return np.ceil(
            _SEGMENT_SLACK_FACTOR * (self.max_distance(max_size, max_size) + 1)
        ).astype(np.int64)

    def segments(self, sets: ShingleSets, guest: bool) -> Segments:
        """Partition each set into segments by equal-width token hash ranges. Empty segments are included."""
        counts = self.n_segments(sets.sizes, guest)
        segment_idx = (
            (sets.tokens >> 32) * np.repeat(counts.view(np.uint64), sets.sizes) >> 32
        ).view(np.int64)
        sizes = np.bincount(
            np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes) + segment_idx,
            minlength=counts.sum(),
        )
        set_idx, segment_idx = expand_runs(counts)
        prefix_sums = np.append(np.uint64(0), np.cumsum(sets.tokens))[
            lengths_to_offsets(sizes)
        ]
        signatures = hash_rows(
            self._band(sets.sizes, guest)[set_idx], segment_idx
        ) + np.diff(prefix_sums)
        return Segments(set_idx, segment_idx, sizes, signatures)

    def _band(self, sizes: np.ndarray, guest: bool) -> np.ndarray:
        return np.searchsorted(self._tops, sizes) + guest

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator
