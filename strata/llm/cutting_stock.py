"""Cutting-stock solver based on column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of piece lengths that fit in one sequence. A linear program (LP) covers the length
histogram with the fewest patterns. It has one row per length, and columns are generated on demand: a knapsack
subproblem over the dual prices finds patterns with negative reduced cost. The running time depends only on
the capacity, not on the number of pieces.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]

# The LP is considered solved once it is provably within this relative gap, or half a sequence, of its optimum.
GAP = 1e-6

# Capping iterations is safe: each one leaves a feasible solution, and later ones improve it very little.
_TOLERANCE, _MAX_ROUNDS = 1e-7, 100


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack, returning each capacity's optimal value and the longest piece in its solution."""
    best_values = np.zeros(len(prices))
    longest_piece = [0] * len(prices)
    for capacity in range(1, len(prices)):
        candidates = best_values[:capacity] + prices[capacity:0:-1]
        remaining_capacity = int(
            np.argmax(candidates >= candidates.max() - _TOLERANCE / len(prices))
        )
        best_values[capacity], longest_piece[capacity] = (
            candidates[remaining_capacity],
            capacity - remaining_capacity,
        )
    return best_values, longest_piece


class _MasterProblem:
    """Master LP over the observed lengths, solved by the revised simplex method. Every piece is used exactly once."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.lengths = np.flatnonzero(histogram)
        self._histogram = histogram.tolist()
        self._row = np.cumsum(histogram > 0) - 1
        self.patterns: list[Pattern] = [(length,) for length in self.lengths.tolist()]
        self.uses = histogram[self.lengths].astype(float)
        self.prices = (histogram > 0).astype(float)
        # Stored transposed: row r holds column r of the basis inverse.
        self._inverse = np.eye(len(self.lengths))

    def offer(self, pattern: Pattern) -> None:
        """Pivot a pattern into the basis if its reduced cost is negative."""
        pieces = np.array(pattern)
        gain = self.prices[pieces].sum() - 1
        if gain <= _TOLERANCE:
            return
        direction = self._inverse[self._row[pieces]].sum(axis=0)
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        # Break near-ties in the ratio test in favor of the largest pivot, for numerical stability.
        leaving = candidate_rows[
            np.argmin(
                (self.uses[candidate_rows] + _TOLERANCE) / direction[candidate_rows]
            )
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[:, leaving] / direction[leaving]
        direction[leaving] -= 1
        self.uses = np.maximum(self.uses - step * direction, 0)
        nonzero_indices = np.flatnonzero(np.abs(pivot_row) > 1e-13)
        self._inverse[nonzero_indices] -= np.outer(
            pivot_row[nonzero_indices], direction
        )
        self.prices[self.lengths] -= gain * pivot_row
        self.patterns[leaving] = pattern

    def start_greedily(self) -> None:
        """Warm-start the basis by greedily combining singleton patterns, longest first, while any two pieces fit."""
        for _ in self.lengths:
            singletons = sorted(
                pattern[0] for pattern in self.patterns if len(pattern) == 1
            )
            if not singletons or 2 * singletons[0] > self.capacity:
                return
            pieces = [singletons[bisect(singletons, self.capacity - singletons[0]) - 1]]
            remaining_capacity = self.capacity - pieces[0]
            while num_candidates := bisect(singletons, remaining_capacity):
                pieces.append(singletons[num_candidates - 1])
                remaining_capacity -= pieces[-1]
            self.offer(tuple(pieces))

    def price(self) -> tuple[float, Iterator[Pattern]]:
        """Return the maximum pattern value and, longest first, each length's best improving pattern, if any."""
        best_values, longest_piece = _knapsack(np.maximum(self.prices, 0))
        pattern_values = (
            self.prices[self.lengths] + best_values[self.capacity - self.lengths]
        )
        has_positive_price = (self.prices > 0).tolist()

        def build_pattern(length: int) -> Pattern:
            pieces = [length]
            remaining_capacity = self.capacity - length
            while remaining_capacity:
                pieces += [longest_piece[remaining_capacity]] * has_positive_price[
                    longest_piece[remaining_capacity]
                ]
                remaining_capacity -= longest_piece[remaining_capacity]
            return tuple(sorted(pieces, reverse=True))

        return best_values[-1], map(
            build_pattern, self.lengths[pattern_values > 1 + _TOLERANCE][::-1].tolist()
        )


def solve_relaxation(histogram: np.ndarray, gap: float = GAP) -> dict[Pattern, float]:
    """Solve the LP relaxation and return fractional pattern counts.

    `histogram[n]` is the number of pieces of length n, for each n up to the capacity.
    """
    master = _MasterProblem(histogram)
    master.start_greedily()
    lower_bound = histogram @ np.arange(len(histogram)) / master.capacity
    for _ in range(_MAX_ROUNDS):
        max_value, patterns = master.price()
        # Farley's bound: dividing the prices by the maximum pattern value makes them dual feasible.
        lower_bound = max(lower_bound, master.uses.sum() / max(max_value, 1))
        if master.uses.sum() <= lower_bound + max(gap * lower_bound, 0.5):
            break
        for pattern in patterns:
            master.offer(pattern)
    return {
        pattern: count
        for pattern, count in zip(master.patterns, master.uses, strict=True)
        if count > _TOLERANCE
    }


def plan_patterns(
    histogram: np.ndarray, max_padding: int, gap: float = GAP
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return integer counts of patterns with at most `max_padding` padding, and the histogram of unassigned pieces.

    Counts are rounded down, then rounded up in descending order of fractional part while enough pieces remain.
    """
    remaining = histogram.copy()
    pattern_counts = Counter()
    lp_solution = solve_relaxation(histogram, gap).items()
    eligible = [
        (pattern, count)
        for pattern, count in lp_solution
        if sum(pattern) + max_padding >= len(histogram) - 1
    ]
    rounded_down = [(pattern, int(count + _TOLERANCE)) for pattern, count in eligible]
    rounded_up = [
        (pattern, 1)
        for pattern, _ in sorted(eligible, key=lambda entry: -(entry[1] % 1))
    ]
    for pattern, target_count in rounded_down + rounded_up:
        lengths, multiplicities = np.unique(pattern, return_counts=True)
        count = min(target_count, int((remaining[lengths] // multiplicities).min()))
        remaining[lengths] -= count * multiplicities
        pattern_counts[pattern] += count
    return +pattern_counts, remaining
