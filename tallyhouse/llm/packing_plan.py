"""Build a sequence packing plan from a histogram of chunk lengths.

The histogram has one entry per possible length, and each step consumes as many chunks of a length as it can, so
neither the runtime nor the plan size grows with the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT = 3


class PackingPattern(NamedTuple):
    """An ordered combination of chunk `lengths`, used for `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class _ComplementIndex:
    """Subset-sum index over combinations of up to three available chunks.

    `_sums[k][s]` counts the ways to choose k lengths that sum to s without exceeding any length's available
    count. The tables are indexed directly by sum and updated incrementally as lengths are exhausted.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self._sums = np.zeros((_MAX_COMPLEMENT + 1, capacity + 1), np.int64)
        self._sums[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        """Adjust the available count for `length` by `delta`, which may be negative."""
        old_max_uses = min(self.available[length], _MAX_COMPLEMENT)
        self.available[length] += delta
        new_max_uses = min(self.available[length], _MAX_COMPLEMENT)
        if old_max_uses != new_max_uses:
            for size in range(1, _MAX_COMPLEMENT + 1):
                self._count_choices(size, length, old_max_uses, -1)
            for size in range(_MAX_COMPLEMENT, 0, -1):
                self._count_choices(size, length, new_max_uses, +1)

    def _count_choices(self, size: int, length: int, max_uses: int, sign: int) -> None:
        for uses in range(1, min(size, max_uses) + 1):
            self._sums[size, uses * length :] += (
                sign * self._sums[size - uses, : -uses * length]
            )

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available lengths that sum to `gap`, or None if no combination of up to three does."""
        sizes = np.flatnonzero(self._sums[:, gap])
        return self._choose(sizes[0], gap) if len(sizes) else None

    def _choose(self, size: int, total: int) -> tuple[int, ...] | None:
        """Return `size` available lengths that sum to `total`, or None if there is no such combination.

        Prefers similar lengths, which reserves short chunks for the gaps that only they can fill.
        """
        if not self._sums[size, total]:
            return None
        if not size:
            return ()
        candidates = np.flatnonzero(
            self._sums[1, : total + 1] * self._sums[size - 1, total::-1]
        )
        for length in candidates[
            np.argsort(np.abs(candidates * size - total), kind="stable")
        ].tolist():
            self.add(length, -1)
            other_lengths = self._choose(size - 1, total - length)
            self.add(length, +1)
            if other_lengths is not None:
                return (length, *other_lengths)
        return None


def _consume_exact_fits(
    index: _ComplementIndex, capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that fill a sequence exactly, longest chunk first, removing their chunks from `index`."""
    for longest in range(capacity, 0, -1):
        while index.available[longest]:
            index.add(longest, -1)
            complement = index.complement(capacity - longest)
            index.add(longest, +1)
            if complement is None:
                break
            pattern_counts = Counter((longest, *complement))
            repeats = min(
                int(index.available[length]) // count
                for length, count in pattern_counts.items()
            )
            for length, count in pattern_counts.items():
                index.add(length, -count * repeats)
            yield PackingPattern(
                tuple(sorted(pattern_counts.elements(), reverse=True)), repeats
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, filling sequences with the same pattern in a single step."""
    patterns_by_gap: list[list[PackingPattern]] = [[] for _ in range(capacity)] + [
        [PackingPattern((), sum(counts.values()))]
    ]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap[gap]
            )
            lengths, repeats = patterns_by_gap[gap].pop()
            chunks_per_sequence = min(gap // length, n_remaining)
            n_filled = min(repeats, n_remaining // chunks_per_sequence)
            if n_filled < repeats:
                patterns_by_gap[gap].append(PackingPattern(lengths, repeats - n_filled))
            patterns_by_gap[gap - chunks_per_sequence * length].append(
                PackingPattern(lengths + (length,) * chunks_per_sequence, n_filled)
            )
            n_remaining -= chunks_per_sequence * n_filled
    return [pattern for patterns in patterns_by_gap[:capacity] for pattern in patterns]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack `counts[length]` chunks of each length, using exact fits first, then best fit."""
    index = _ComplementIndex(counts, capacity)
    exact_fits = list(_consume_exact_fits(index, capacity))
    return exact_fits + best_fit_decreasing(
        dict(enumerate(index.available.tolist())), capacity
    )
