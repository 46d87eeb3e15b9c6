"""Bin-packing plan for sequences, computed from the histogram of piece lengths.

The histogram has one entry per length, so planning cost is independent of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# Maximum number of pieces in a subset-sum lookup that fills a sequence's remaining capacity.
MAX_COMPLEMENT_PIECES = 3

# The piece lengths in a sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[tuple[int, ...], int]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack every piece exactly once. Lengths must be from 1 to `capacity`.

    Each sequence starts with the longest remaining piece and is completed with the fewest pieces
    that fill the gap exactly. If three pieces cannot fill it, the longest pieces that fit are added
    first. Residual lengths with no exact complement are packed last, using best-fit decreasing.
    """
    index = SubsetSumIndex(histogram, capacity)
    patterns, residuals = [], Counter()
    while longest := index.longest(capacity):
        lengths, gap = [longest], capacity - longest
        index.add(longest, -1)
        while (complement := index.complement(gap)) is None and (
            next_length := index.longest(gap)
        ):
            lengths.append(next_length)
            index.add(next_length, -1)
            gap -= next_length
        for length in lengths:
            index.add(length, 1)

        if complement is None:
            residuals[longest] = int(index.available[longest])
            index.add(longest, -residuals[longest])
            continue
        required = Counter([*lengths, *complement])
        n_sequences = int(
            min(index.available[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            index.add(length, -count * n_sequences)
        patterns.append(((*lengths, *complement), n_sequences))
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces in decreasing length order, placing each in the smallest gap that fits it."""
    bins: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            gap, lengths, n_bins = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(gap // length, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            insort(
                bins, (gap - per_bin * length, lengths + (length,) * per_bin, n_filled)
            )
            if lengths and n_filled < n_bins:
                insort(bins, (gap, lengths, n_bins - n_filled))
            remaining -= per_bin * n_filled
    return [(lengths, n_bins) for _, lengths, n_bins in bins]


class SubsetSumIndex:
    """Counts the combinations of one, two or three `available` pieces that add up to each sum."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add `count` pieces of the given length, or remove pieces if `count` is negative."""
        old_copies = min(self.available[length], MAX_COMPLEMENT_PIECES)
        self.available[length] += count
        new_copies = min(self.available[length], MAX_COMPLEMENT_PIECES)
        if old_copies != new_copies:
            sizes = range(1, MAX_COMPLEMENT_PIECES + 1)
            self._count_uses(length, old_copies, sizes, -1)
            self._count_uses(length, new_copies, sizes[::-1], 1)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.available[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available pieces (at most three) that sum to `gap`, or None."""
        sizes = np.flatnonzero(self._ways[:, gap])
        return self._combination(gap, sizes[0], ()) if len(sizes) else None

    def _count_uses(
        self, length: int, max_copies: int, sizes: range, sign: int
    ) -> None:
        """Add or subtract the combinations that use `length` up to `max_copies` times."""
        for size in sizes:
            for copies in range(1, min(max_copies, size) + 1):
                total = copies * length
                self._ways[size, total:] += sign * self._ways[size - copies, :-total]

    def _combination(
        self, gap: int, size: int, selected: tuple[int, ...]
    ) -> tuple[int, ...] | None:
        """Extend `selected` by `size` pieces of near-equal length, saving short ones for small gaps."""
        if size == 0:
            return selected
        lengths = np.arange(gap // size, max(selected, default=1) - 1, -1)
        is_feasible = (self.available[lengths] > 0) & (
            self._ways[size - 1, gap - lengths] > 0
        )
        for length in lengths[is_feasible].tolist():
            if self.available[length] > selected.count(length) and (
                combination := self._combination(
                    gap - length, size - 1, (*selected, length)
                )
            ):
                return combination
        return None
