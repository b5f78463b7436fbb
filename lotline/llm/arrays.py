"""NumPy steps on hashed keys and on flat arrays that hold many runs end to end, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A well-mixed unsigned 64-bit hash of each row of equally long integer columns."""
    hashed = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashed *= _GOLDEN_RATIO
        hashed += column.astype(np.uint64, copy=False)
    hashed ^= hashed >> 30
    hashed *= _MIX_FIRST
    hashed ^= hashed >> 27
    hashed *= _MIX_SECOND
    hashed ^= hashed >> 31
    return hashed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths: the number of its run, and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run, which is zero for an empty one. Unsigned sums wrap around."""
    dtype = {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64)
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_bound = np.ones(len(ordered) + 1, bool)
    is_bound[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_bound)


def sort_into_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and the bounds of the runs of equal keys in that order."""
    order = np.argsort(keys)
    return order, find_run_offsets(keys[order])


def find_sorted(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted key in ``sorted_keys``, or -1."""
    positions = np.full(len(wanted), -1)
    if len(sorted_keys):
        # Searching in ascending order keeps a large table in the processor's cache.
        order = np.argsort(wanted)
        ascending = wanted[order]
        at = np.searchsorted(sorted_keys, ascending).clip(max=len(sorted_keys) - 1)
        positions[order] = np.where(sorted_keys[at] == ascending, at, -1)
    return positions


def take_or_default(
    values: np.ndarray, positions: np.ndarray, missing: float
) -> np.ndarray:
    """``values`` at the positions that ``find`` gave, and ``missing`` for keys that it did not find."""
    if not len(values):
        return np.full(len(positions), missing, values.dtype)
    return np.where(positions >= 0, values[positions], missing)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``. A heavier element gets a slice to itself."""
    reached = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(reached, reached[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the half-open spans."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0
