"""Compute sequence packing patterns and their window counts from a histogram of sequence lengths.

The cost depends only on the window size, not on the corpus size. The method follows Krell et al.,
"Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

MAX_COMBINATIONS = 8_000_000
_PRICINGS = 40
_STEPS_PER_PRICING = 150
_TOLERANCE = 1e-7


class PackingPattern(NamedTuple):
    """A number of ``windows`` packed with the same ``contents``, given as (sequence length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    windows: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.contents)


def enumerate_exact_packings(length_mask: np.ndarray, depth: int) -> np.ndarray:
    """Return every combination of at most ``depth`` available lengths, longest first, that fills a window exactly.

    ``length_mask`` flags which lengths occur, from 0 to the capacity. Shorter combinations are zero-padded.
    """
    capacity = len(length_mask) - 1
    if (
        math.comb(capacity + depth - 1, depth - 1) // math.factorial(depth)
        > MAX_COMBINATIONS
    ):
        raise ValueError(
            f"A window of {capacity} has too many combinations of {depth} lengths. Lower the depth."
        )
    lengths = np.union1d([0], np.flatnonzero(length_mask))
    combinations = np.empty((1, 0), np.int64)
    max_length = np.array([capacity])
    remaining = np.array([capacity])
    for slots in range(depth, 0, -1):
        # The next length is at most the previous one, and long enough for the remaining slots to fill the window.
        start = np.searchsorted(lengths, -(-remaining // slots))
        n_choices = np.maximum(
            np.searchsorted(lengths, np.minimum(max_length, remaining), "right")
            - start,
            0,
        )
        parent = np.repeat(np.arange(len(combinations)), n_choices)
        max_length = lengths[
            (start - np.cumsum(n_choices) + n_choices)[parent] + np.arange(len(parent))
        ]
        combinations = np.column_stack([combinations[parent], max_length])
        remaining = remaining[parent] - max_length
    return combinations


def fit_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram using non-negative least squares.

    Squared errors are weighted by sequence length, since short sequences are easy to pack elsewhere. The fit uses an
    active set: each iteration adds the combination with the steepest gradient for each length and drops those whose
    count reaches zero. This keeps the solution sparse, which limits rounding loss.
    """
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    columns = np.ascontiguousarray(combinations.T)
    repeats = np.zeros(len(combinations))
    for _ in range(_PRICINGS):
        nonzero = np.flatnonzero(repeats)
        residual = weights * (
            histogram
            - _count_pieces_used(columns[:, nonzero], repeats[nonzero], len(histogram))
        )
        slopes = residual[columns].sum(axis=0)
        if (
            max(slopes.max(initial=0), np.abs(slopes[nonzero]).max(initial=0))
            <= _TOLERANCE
        ):
            break
        active_set = np.union1d(
            nonzero, _steepest_per_length(columns, slopes, len(histogram))
        )
        repeats[active_set] = _projected_gradient_descent(
            columns[:, active_set], repeats[active_set], histogram, weights
        )
    return repeats


def _count_pieces_used(
    columns: np.ndarray, repeats: np.ndarray, size: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, size) for lengths in columns)


def _steepest_per_length(
    columns: np.ndarray, slopes: np.ndarray, size: int
) -> np.ndarray:
    max_slopes = np.zeros(size)
    best_indices = np.full(size, -1)
    for lengths in columns:
        np.maximum.at(max_slopes, lengths, slopes)
    for lengths in columns:
        indices = np.flatnonzero((slopes == max_slopes[lengths]) & (slopes > 0))
        best_indices[lengths[indices]] = indices
    return best_indices[best_indices >= 0]


def _projected_gradient_descent(
    columns: np.ndarray, initial: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient steps, scaled by the Hessian's row sums to prevent overshooting."""
    curvature = (
        weights * _count_pieces_used(columns, np.ones(len(initial)), len(target))
    )[columns].sum(axis=0)
    current = lookahead = initial
    for step in range(_STEPS_PER_PRICING):
        residual = weights * (
            target - _count_pieces_used(columns, lookahead, len(target))
        )
        previous = current
        current = np.maximum(lookahead + residual[columns].sum(axis=0) / curvature, 0)
        lookahead = current + step / (step + 3) * (current - previous)
    return current


def round_repeat_counts(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return packing patterns with feasible integer window counts, and the histogram of the unpacked sequences.

    All counts are rounded down, then rounded up in descending order of fractional part while enough sequences remain.
    """
    remaining = histogram.tolist()
    window_counts = Counter()
    nonzero = np.flatnonzero(repeats)
    fractional_parts, integer_parts = np.modf(repeats[nonzero])
    contents = [
        tuple(Counter(filter(None, lengths)).items())
        for lengths in combinations[nonzero].tolist()
    ]
    requests = [
        (i, int(integer_parts[i])) for i in np.argsort(-integer_parts, kind="stable")
    ]
    requests += [(i, 1) for i in np.argsort(-fractional_parts, kind="stable")]
    for i, requested in requests:
        allocated = min(
            requested, *(remaining[length] // count for length, count in contents[i])
        )
        window_counts[contents[i]] += allocated
        for length, count in contents[i]:
            remaining[length] -= allocated * count
    return [PackingPattern(*pattern) for pattern in (+window_counts).items()], np.array(
        remaining
    )


def pack_best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack sequences, longest first, into the fullest window they fit in. Identical windows are processed together."""
    capacity = len(histogram) - 1
    by_free_space = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining, free_space = int(histogram[length]), length
        while remaining:
            while free_space < capacity and not by_free_space[free_space]:
                free_space += 1
            contents, n_windows = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            count = min(free_space // length, remaining)
            n_filled = min(n_windows, remaining // count)
            if contents and n_filled < n_windows:
                by_free_space[free_space].append(
                    PackingPattern(contents, n_windows - n_filled)
                )
            by_free_space[free_space - count * length].append(
                PackingPattern((*contents, (length, count)), n_filled)
            )
            remaining -= n_filled * count
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
    ]
