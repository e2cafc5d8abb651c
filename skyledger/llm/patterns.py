"""Plan bin packing from a length histogram, whose size depends on sequence capacity rather than corpus size."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np

MAX_PARTNERS = 3


class PackingPattern(NamedTuple):
    """A sequence layout: the number of pieces of each length (`copies`) and how many `sequences` use it."""

    copies: Counter[int]
    sequences: int


class SumIndex:
    """A subset-sum index of the available lengths, counting the singles, pairs and triples that reach each sum."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.available = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((MAX_PARTNERS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.available[length] = count
            for size in range(1, MAX_PARTNERS + 1):
                self._ways[size, length:] += self._ways[size - 1, :-length]

    def complete(self, length: int, gap: int, max_partners: int) -> Counter[int] | None:
        """Combine a piece of `length` with the fewest available pieces that fill `gap` exactly, or return None."""
        combinations = (
            self._fill(Counter([length]), gap, size) for size in range(max_partners + 1)
        )
        return next(filter(None, combinations), None)

    def consume(self, copies: Counter[int]) -> int:
        """Remove a combination from the available pieces as many times as possible, and return that count."""
        n_sequences = min(
            int(self.available[length]) // count for length, count in copies.items()
        )
        for length, count in copies.items():
            self.available[length] -= n_sequences * count
            if not self.available[length]:
                for size in range(MAX_PARTNERS, 0, -1):
                    self._ways[size, length:] -= self._ways[size - 1, :-length]
        return n_sequences

    def _fill(self, selected: Counter[int], gap: int, size: int) -> Counter[int] | None:
        """Add `size` lengths that sum to `gap`, trying the most frequent first to preserve options for later gaps."""
        if not self._ways[size, gap]:
            return None
        if not size:
            return selected
        lengths = np.flatnonzero(
            (self.available[: gap + 1] > 0) & (self._ways[size - 1, gap::-1] > 0)
        )
        available_counts = np.minimum(
            self.available[lengths],
            self.available[gap - lengths if size == 2 else lengths],
        )
        for length in lengths[np.argsort(-available_counts, kind="stable")].tolist():
            if self.available[length] > selected[length]:
                if combination := self._fill(
                    selected + Counter([length]), gap - length, size - 1
                ):
                    return combination
        return None


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece once: exact fits in descending length order, then best fit for the rest.

    In a sparse histogram, pairs and triples can exhaust the short pieces needed later. Plans are therefore
    also built without triples, and without pairs or triples, and the one with the fewest sequences is returned.
    """
    plans = (
        _build_plan(histogram, capacity, max_partners)
        for max_partners in range(MAX_PARTNERS, 0, -1)
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, batching identical sequences."""
    bins: list[tuple[int, Counter[int], int]] = []
    space_key = itemgetter(0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, length, key=space_key)
            free_space, copies, n_sequences = (
                bins.pop(idx) if idx < len(bins) else (capacity, Counter(), remaining)
            )
            per_bin = min(free_space // length, remaining)
            n_used = min(n_sequences, remaining // per_bin)
            remaining -= n_used * per_bin
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    copies + Counter({length: per_bin}),
                    n_used,
                ),
                key=space_key,
            )
            if copies and n_used < n_sequences:
                insort(bins, (free_space, copies, n_sequences - n_used), key=space_key)
    return (PackingPattern(copies, n_sequences) for _, copies, n_sequences in bins)


def _build_plan(
    histogram: Mapping[int, int], capacity: int, max_partners: int
) -> list[PackingPattern]:
    index = SumIndex(histogram, capacity)
    exact_fits = []
    for length in sorted(histogram, reverse=True):
        while index.available[length] and (
            copies := index.complete(length, capacity - length, max_partners)
        ):
            exact_fits.append(PackingPattern(copies, index.consume(copies)))
    return [
        *exact_fits,
        *best_fit_decreasing(
            {length: int(index.available[length]) for length in histogram}, capacity
        ),
    ]
