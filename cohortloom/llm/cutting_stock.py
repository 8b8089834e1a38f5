"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fits into one sequence. A linear program chooses how often to use each pattern.
Its dual values price the lengths, and a knapsack subproblem finds patterns whose value exceeds their cost of one
sequence. The problem size depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

EPSILON = 1e-7
PIVOTS_PER_PRICING = 32


class CuttingPlan(NamedTuple):
    """The number of sequences per pattern, and a lower bound on the total number of sequences in any plan."""

    uses: dict[Pattern, int]
    lower_bound: float


def solve(
    histogram: dict[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    max_pricings: int = 100,
) -> CuttingPlan:
    """Find patterns that cover exactly the pieces in ``histogram``. Lengths must be between 1 and ``capacity``.

    The search stops when the linear program is provably within ``tolerance`` of its optimum, or after ``max_pricings``
    pricing rounds. The plan is complete in both cases; only the amount of padding differs.
    """
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    if not demand.any():
        return CuttingPlan({}, 0.0)
    solver = _SimplexSolver(demand)
    lower_bound = float(demand @ np.arange(capacity + 1.0)) / capacity
    for _ in range(max_pricings):
        prices = solver.prices()
        patterns, best_value = _solve_pricing_problem(prices, solver.lengths)
        # Prices are dual feasible once scaled so that no pattern's value exceeds the cost of one sequence.
        lower_bound = max(lower_bound, float(demand @ prices) / best_value)
        target_objective = max(
            lower_bound * (1 + tolerance), math.ceil(lower_bound - EPSILON)
        )
        if solver.uses.sum() <= target_objective or not solver.improve(patterns):
            break
    return CuttingPlan(_round_solution(solver, demand), lower_bound)


class _SimplexSolver:
    """Revised simplex solver that minimises the number of sequences while meeting the demand for every length."""

    def __init__(self, demand: np.ndarray):
        self.capacity = len(demand) - 1
        self.lengths = np.flatnonzero(demand)
        # Perturb the demand slightly to avoid stalling on degenerate pivots.
        remaining = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demand))
        # Use each greedy pattern until one of its lengths is exhausted, which gives a triangular initial basis.
        self.basis: list[Pattern] = []
        uses = []
        exhausted_lengths = []
        active_lengths = self.lengths.tolist()
        while active_lengths:
            piece_counts = Counter(_greedy_pattern(active_lengths, self.capacity))
            limiting_length = min(
                piece_counts,
                key=lambda length: remaining[length] / piece_counts[length],
            )
            uses.append(remaining[limiting_length] / piece_counts[limiting_length])
            remaining[list(piece_counts)] -= uses[-1] * np.array(
                list(piece_counts.values())
            )
            self.basis.append(tuple(piece_counts.elements()))
            active_lengths.remove(limiting_length)
            exhausted_lengths.append(limiting_length)
        self.uses = np.array(uses)
        self._inverse = _invert_triangular(
            self._columns(self.basis).T,
            np.searchsorted(self.lengths, exhausted_lengths),
        )

    def prices(self) -> np.ndarray:
        """Return the dual value of each length, or 0 if it is negative or the length has no demand."""
        prices = np.zeros(self.capacity + 1)
        prices[self.lengths] = np.maximum(self._inverse.sum(axis=0), 0)
        return prices

    def improve(self, patterns: list[Pattern]) -> bool:
        """Pivot the most profitable patterns into the basis one at a time. Return False if none is profitable."""
        columns = self._columns(patterns)
        duals = self._inverse.sum(axis=0)
        pattern_indices, length_indices = np.nonzero(columns)
        piece_counts = columns[pattern_indices, length_indices]
        for num_pivots in range(PIVOTS_PER_PRICING):
            profits = (
                np.bincount(pattern_indices, piece_counts * duals[length_indices]) - 1
            )
            entering = profits.argmax()
            if profits[entering] <= EPSILON:
                return num_pivots > 0
            leaving = self._pivot(columns[entering])
            self.basis[leaving] = patterns[entering]
            duals -= profits[entering] * self._inverse[leaving]
        return True

    def _pivot(self, column: np.ndarray) -> int:
        nonzero = np.flatnonzero(column)
        direction = (self._inverse[:, nonzero] * column[nonzero]).sum(axis=1)
        candidates = np.flatnonzero(direction > EPSILON)
        leaving = candidates[(self.uses[candidates] / direction[candidates]).argmin()]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        update_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        update_columns = np.flatnonzero(np.abs(pivot_row) > 1e-12)
        self._inverse[np.ix_(update_rows, update_columns)] -= np.outer(
            direction[update_rows], pivot_row[update_columns]
        )
        self.uses = np.maximum(self.uses - step * direction, 0)
        self._inverse[leaving], self.uses[leaving] = pivot_row, step
        return leaving

    def _columns(self, patterns: list[Pattern]) -> np.ndarray:
        """Return one row per pattern with its piece count for each length in ``self.lengths``."""
        columns = np.zeros((len(patterns), len(self.lengths)))
        pattern_indices = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        length_indices = np.searchsorted(
            self.lengths, [length for pattern in patterns for length in pattern]
        )
        np.add.at(columns, (pattern_indices, length_indices), 1)
        return columns


def _invert_triangular(matrix: np.ndarray, row_order: np.ndarray) -> np.ndarray:
    """Invert a sparse matrix that is lower triangular when its rows are permuted by ``row_order``.

    Forward substitution is single-threaded, whereas NumPy's general inverse can stall under CPU contention.
    """
    inverse = np.zeros(matrix.shape)
    for step, row in enumerate(row_order):
        nonzero = np.flatnonzero(matrix[row, :step])
        inverse[step, row] = 1
        inverse[step] -= (matrix[row, nonzero, None] * inverse[nonzero]).sum(axis=0)
        inverse[step] /= matrix[row, step]
    return inverse


def _solve_pricing_problem(
    prices: np.ndarray, lengths: np.ndarray
) -> tuple[list[Pattern], float]:
    """Solve an unbounded knapsack and return the best pattern containing each length, plus the best overall value."""
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    best_patterns: list[Pattern] = [()]
    for size in range(1, capacity + 1):
        candidate_values = prices[1 : size + 1] + best_values[size - 1 :: -1]
        best_length = int(candidate_values.argmax()) + 1
        best_values[size] = candidate_values[best_length - 1]
        best_patterns.append(
            best_patterns[size - best_length]
            + ((best_length,) if prices[best_length] > 0 else ())
        )
    patterns = {
        tuple(sorted((length, *best_patterns[capacity - length]), reverse=True))
        for length in lengths.tolist()
    }
    return sorted(patterns), float(best_values[capacity])


def _greedy_pattern(
    sorted_lengths: list[int], capacity: int, remaining: np.ndarray | None = None
) -> Pattern:
    """Fill a sequence with the longest pieces that fit, using no more of each length than ``remaining`` allows."""
    pattern: list[int] = []
    end = len(sorted_lengths)
    while end := bisect_right(sorted_lengths, capacity, hi=end):
        end -= 1
        length = sorted_lengths[end]
        count = (
            capacity // length
            if remaining is None
            else min(capacity // length, int(remaining[length]))
        )
        pattern += [length] * count
        capacity -= length * count
    return tuple(pattern)


def _round_solution(solver: _SimplexSolver, demand: np.ndarray) -> dict[Pattern, int]:
    """Round the pattern counts down and pack the few remaining pieces using first-fit decreasing."""
    remaining, uses = demand.copy(), Counter()

    def apply_pattern(pattern: Pattern, max_uses: int) -> None:
        piece_counts = Counter(pattern)
        num_uses = min(
            max_uses,
            *(
                int(remaining[length]) // count
                for length, count in piece_counts.items()
            ),
        )
        remaining[list(piece_counts)] -= num_uses * np.array(
            list(piece_counts.values())
        )
        uses[pattern] += num_uses

    for pattern, fractional_uses in zip(solver.basis, solver.uses, strict=True):
        apply_pattern(pattern, int(fractional_uses + 0.01))
    while remaining.any():
        apply_pattern(
            _greedy_pattern(
                np.flatnonzero(remaining).tolist(), solver.capacity, remaining
            ),
            int(remaining.max()),
        )
    return dict(sorted((+uses).items(), reverse=True))
