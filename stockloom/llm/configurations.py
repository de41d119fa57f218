"""Sequence packing plans computed from a histogram of piece lengths.

The configuration linear program (Gilmore and Gomory 1961) chooses how often to use each packing
configuration so that all pieces fit in the fewest sequences. It is solved by multiplicative
weights, with a knapsack as the pricing step, and then rounded. The cost depends on the sequence
capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 64
_STEP = 1 / 8  # maximum fraction of a class's demand covered in one iteration
_LEARNING_RATES = (
    0.1,
    1.0,
)  # the low rate suits lengths that pack exactly, the high rate the rest


class PackingPattern(NamedTuple):
    """An ordered layout of piece ``lengths`` shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns packing exactly ``histogram[length]`` pieces per length (1 to capacity)."""
    if not histogram:
        return []
    lengths, counts = np.array(sorted(histogram.items())).T
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")

    # Bucket lengths into the narrowest classes allowed. Each is one LP row, sized by its mean.
    for width in range(1, capacity + 1):
        class_starts = np.flatnonzero(np.diff((lengths - 1) // width, prepend=-1))
        if len(class_starts) <= LENGTH_CLASSES:
            break
    demand = np.add.reduceat(counts, class_starts)
    sizes = -(-np.add.reduceat(lengths * counts, class_starts) // demand)
    max_lengths = np.maximum.reduceat(lengths, class_starts)

    plans = []
    for rate in _LEARNING_RATES:
        usage = solve_covering(sizes, demand, capacity, rate)
        templates = {
            tuple(np.repeat(max_lengths, c)[::-1].tolist()): x for c, x in usage.items()
        }
        plans.append(_round_solution(templates, _PiecePool(histogram), capacity))
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def solve_covering(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, rate: float
) -> dict[tuple[int, ...], float]:
    """Return the fractional usage of each configuration (per-class counts) that covers all demand.

    Each class's weight starts at its size and decays exponentially as its demand is covered. Each
    iteration increases the usage of the maximum-weight configuration.
    """
    weights = sizes.astype(float)
    unmet_demand = demand.astype(float)
    usage = Counter()
    while (
        limits := np.ceil(unmet_demand - 1e-9 * demand).astype(np.int64).clip(0)
    ).any():
        counts = solve_bounded_knapsack(sizes, weights, limits, capacity)
        used = counts > 0
        step = np.minimum(unmet_demand, np.maximum(_STEP * demand, counts))
        copies = (step[used] / counts[used]).min()
        usage[tuple(counts.tolist())] += copies
        unmet_demand -= copies * counts
        weights *= np.exp(-rate * copies * counts / demand)
    return usage


def solve_bounded_knapsack(
    sizes: np.ndarray, values: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts that maximize total value within the capacity and per-item limits."""
    best, choices = np.zeros(capacity + 1), []
    for item, (size, remaining) in enumerate(zip(sizes.tolist(), limits.tolist())):
        remaining = min(remaining, capacity // size)
        quantity = 1
        while quantity := min(quantity, remaining):
            total_size = quantity * size
            candidate_values = best[:-total_size] + quantity * values[item]
            choices.append(
                (item, quantity, total_size, candidate_values > best[total_size:])
            )
            np.maximum(best[total_size:], candidate_values, out=best[total_size:])
            remaining = remaining - quantity
            quantity = quantity * 2
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for item, quantity, total_size, taken in reversed(choices):
        if total_size <= free_space and taken[free_space - total_size]:
            counts[item] += quantity
            free_space -= total_size
    return counts


class _PiecePool:
    """Tracks the pieces not yet assigned to a pattern."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def longest_with_complement(self, limit: int, free_space: int) -> int:
        """Return the longest length up to ``limit`` that fills ``free_space`` with a second piece.

        Fall back to ``limit`` if no pair fits exactly.
        """
        candidates = reversed(self.lengths[: bisect_right(self.lengths, limit)])
        return next(
            (
                n
                for n in candidates
                if self.counts.get(free_space - n, 0) > (2 * n == free_space)
            ),
            limit,
        )

    def take_longest(self, limit: int) -> int:
        """Remove the longest piece up to ``limit`` and return its length, or 0 if none fits."""
        idx = bisect_right(self.lengths, limit)
        length = self.lengths[idx - 1] if idx else 0
        self.take(length, int(idx > 0))
        return length

    def take(self, length: int, count: int) -> None:
        if count:
            self.counts[length] -= count
            if not self.counts[length]:
                del self.lengths[bisect_left(self.lengths, length)]


def _round_solution(
    templates: Mapping[tuple[int, ...], float], pool: _PiecePool, capacity: int
) -> list[PackingPattern]:
    """Round each configuration's usage down and assign pieces, then best-fit the remainder."""
    patterns = []
    for template, copies in sorted(templates.items(), reverse=True):
        patterns += _instantiate_template(template, int(copies + 1e-6), pool, capacity)

    bins = sorted((capacity - sum(pattern.lengths), pattern) for pattern in patterns)
    while pool.lengths:
        length = pool.lengths[-1]
        count = pool.counts[length]
        idx = bisect_left(bins, (length,))
        empty_bin = (capacity, PackingPattern((), count))
        free_space, (packed, available) = (
            bins.pop(idx) if idx < len(bins) else empty_bin
        )
        per_copy = min(free_space // length, count)
        copies = min(available, count // per_copy)
        pool.take(length, per_copy * copies)
        insort(
            bins,
            (
                free_space - per_copy * length,
                PackingPattern(packed + (length,) * per_copy, copies),
            ),
        )
        if packed and copies < available:
            insort(bins, (free_space, PackingPattern(packed, available - copies)))
    return [pattern for _, pattern in bins]


def _instantiate_template(
    template: Sequence[int], copies: int, pool: _PiecePool, capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns for a configuration, given as the maximum length of each slot's class.

    Actual lengths differ from the class mean, so the last two slots are chosen to fill the gap.
    """
    while copies:
        lengths, free_space = [], capacity
        for slot, limit in enumerate(template):
            if slot and slot == len(template) - 1:
                limit = free_space
            elif slot and slot == len(template) - 2:
                limit = pool.longest_with_complement(limit, free_space)
            if length := pool.take_longest(min(limit, free_space)):
                lengths.append(length)
                free_space -= length
        if not lengths:
            return
        while length := pool.take_longest(free_space):
            lengths.append(length)
            free_space -= length
        required = Counter(lengths)
        extra_copies = min(
            copies - 1, *(pool.counts[length] // n for length, n in required.items())
        )
        for length, n in required.items():
            pool.take(length, n * extra_copies)
        yield PackingPattern(tuple(sorted(lengths, reverse=True)), 1 + extra_copies)
        copies -= 1 + extra_copies
