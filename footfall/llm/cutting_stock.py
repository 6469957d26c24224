"""Solve the cutting-stock problem on a histogram of lengths using column generation.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). The
problem has one row per distinct length, so its size does not depend on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-9
_COLUMNS_PER_PRICING = 64
_PRICINGS_PER_ROW = 2


def plan_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-4
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that satisfy ``demand`` exactly.

    ``lengths`` must be distinct and ascending. A pattern gives the item count for each length.
    The LP solution is rounded down, then up where the remaining demand allows whole patterns.
    The few remaining items are packed using first-fit decreasing.
    """
    patterns, usage = solve_relaxation(lengths, demand, capacity, tolerance)
    remaining = demand.copy()
    bin_counts = np.zeros(len(patterns), np.int64)
    for target in (np.floor(usage + 1e-6), np.round(usage)):
        for row in np.argsort(bin_counts - usage, kind="stable"):
            extra_bins = max(
                0,
                min(
                    int(target[row]) - bin_counts[row],
                    _max_pattern_uses(patterns[row], remaining),
                ),
            )
            bin_counts[row] += extra_bins
            remaining -= extra_bins * patterns[row]
    plan = [
        (pattern, int(count)) for pattern, count in zip(patterns, bin_counts) if count
    ]
    while remaining.any():
        pattern = _build_greedy_pattern(lengths, remaining, capacity)
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within relative ``tolerance`` plus half a bin of the optimum.

    Returns one pattern per row and its fractional usage. Uses the revised simplex method, pricing
    entering columns with a knapsack subproblem. Every basis is feasible, so reaching the iteration
    limit may add padding but never drops an item.
    """
    patterns, usage, basis_inverse = _build_initial_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    for _ in range(_PRICINGS_PER_ROW * len(lengths) + 10):
        if usage.sum() <= lower_bound * (1 + tolerance) + 0.5:
            break
        prices = basis_inverse.sum(axis=0)
        # Smoothing dual prices towards the lengths finds zero-waste patterns, saving most pivots.
        for smoothed in (0.05 * prices + 0.95 * lengths / capacity, prices):
            columns = find_best_patterns(lengths, smoothed, capacity)
            # Farley's bound: any prices are dual feasible once scaled so no pattern exceeds 1.
            lower_bound = max(
                lower_bound, smoothed @ demand / (columns @ smoothed).max()
            )
            gains = columns @ prices - 1
            if gains.max() > _EPSILON:
                break
        for _ in range(_COLUMNS_PER_PRICING):
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            row = _pivot(basis_inverse, usage, columns[entering])
            patterns[row] = columns[entering]
            gains -= gains[entering] * (columns @ basis_inverse[row])
    return patterns, usage


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each length."""
    item_values = np.zeros(capacity + 1)
    item_values[lengths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    best_length = np.zeros(capacity + 1, np.intp)
    for size in range(1, capacity + 1):
        candidates = item_values[1 : size + 1] + best_value[size - 1 :: -1]
        length = candidates.argmax() + 1
        best_value[size] = candidates[length - 1]
        best_length[size] = (
            length if item_values[length] > 0 else best_length[size - length]
        )

    patterns = np.eye(len(lengths))
    rows = np.arange(len(lengths))
    free_space = capacity - lengths
    while len(rows := rows[best_length[free_space[rows]] > 0]):
        selected_lengths = best_length[free_space[rows]]
        patterns[rows, np.searchsorted(lengths, selected_lengths)] += 1
        free_space[rows] -= selected_lengths
    return patterns


def _pivot(basis_inverse: np.ndarray, usage: np.ndarray, column: np.ndarray) -> int:
    """Pivot ``column`` into the basis in place and return the pivot row index."""
    nonzero_idx = np.flatnonzero(column)
    direction = basis_inverse[:, nonzero_idx] @ column[nonzero_idx]
    candidate_rows = np.flatnonzero(direction > 1e-7)
    row = candidate_rows[(usage[candidate_rows] / direction[candidate_rows]).argmin()]
    step_size = usage[row] / direction[row]
    np.maximum(usage - step_size * direction, 0, out=usage)
    usage[row] = step_size
    _eliminate(basis_inverse, direction, row)
    return row


def _eliminate(basis_inverse: np.ndarray, direction: np.ndarray, row: int) -> None:
    """Apply, in place, the row operations that turn ``direction`` into a unit vector at ``row``."""
    pivot_row = basis_inverse[row] / direction[row]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    basis_inverse[row] = pivot_row


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Build a greedy initial basis and return its patterns, their usage and the basis inverse.

    Each pattern exhausts the demand for one length, which later patterns then exclude, so each
    needs only one elimination step. Avoid ``np.linalg.inv``: it can deadlock after a fork, such as
    the one that starts Spark.
    """
    remaining = demand.astype(float)
    supply = capacity // lengths
    basis_inverse = np.eye(len(lengths))
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    usage = np.zeros(len(lengths))
    for _ in lengths:
        pattern = _build_greedy_pattern(lengths, supply, capacity)
        nonzero_idx = np.flatnonzero(pattern)
        row = nonzero_idx[(remaining[nonzero_idx] / pattern[nonzero_idx]).argmin()]
        patterns[row], usage[row], supply[row] = (
            pattern,
            remaining[row] / pattern[row],
            0,
        )
        remaining = np.maximum(remaining - usage[row] * pattern, 0)
        _eliminate(basis_inverse, pattern, row)
    return patterns, usage, basis_inverse


def _build_greedy_pattern(
    lengths: np.ndarray, supply: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero((supply > pattern) & (lengths <= free_space))
    ):
        longest = candidates[-1]
        pattern[longest] = min(supply[longest], free_space // lengths[longest])
        free_space -= pattern[longest] * lengths[longest]
    return pattern


def _max_pattern_uses(pattern: np.ndarray, supply: np.ndarray) -> int:
    in_pattern = pattern > 0
    return int((supply[in_pattern] // pattern[in_pattern]).min())
