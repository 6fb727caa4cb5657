"""Solve the cutting stock problem for a histogram of item sizes (Gilmore and Gomory, 1961).

Runtime depends only on the bin capacity, not on the number of items. A pattern is an array giving
the number of items of each size, from 1 to the capacity, packed into one bin.
"""

import numpy as np

PackingPlan = list[tuple[np.ndarray, int]]

# Stop once no plan can reduce the bin count by more than this fraction.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


def plan_bins(demand: np.ndarray) -> PackingPlan:
    """Return (pattern, bin count) pairs that pack exactly ``demand[size - 1]`` items of each size.

    The LP solution is rounded down. The residual demand, less than one bin per pattern, is packed
    greedily.
    """
    plan, remaining = [], demand.astype(np.int64)
    for pattern, n_bins in zip(*solve_relaxation(demand)):
        if n_bins := min(int(n_bins + _EPSILON), _max_pattern_uses(pattern, remaining)):
            plan.append((pattern, n_bins))
            remaining -= n_bins * pattern
    return plan + _first_fit_decreasing(remaining)


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional bin counts that meet the demand with the fewest bins.

    Uses the revised simplex method with column generation: the duals give a price for each size,
    and a knapsack subproblem finds the highest-value pattern at those prices.
    """
    capacity = len(demand)
    rows = np.flatnonzero(demand)
    sizes = rows + 1
    patterns = np.zeros((len(rows), capacity), np.int64)
    patterns[np.arange(len(rows)), rows] = capacity // sizes
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand to break ties that could make the simplex method cycle.
    bin_counts = basis_inv @ (
        demand[rows] + np.random.default_rng(0).uniform(0, 1e-4, len(rows))
    )
    lower_bound = demand[rows] @ sizes / capacity

    prices = np.zeros(capacity)
    while bin_counts.sum() > lower_bound * (1 + _OPTIMALITY_GAP):
        prices[rows] = basis_inv.sum(axis=0)
        pattern = find_best_pattern(prices)
        if pattern @ prices <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inv @ pattern[rows]
        candidates = np.flatnonzero(direction > _EPSILON)
        leaving = candidates[np.argmin(bin_counts[candidates] / direction[candidates])]
        pivot_row = basis_inv[leaving] / direction[leaving]
        step = bin_counts[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        bin_counts -= direction * step
        basis_inv[leaving], bin_counts[leaving], patterns[leaving] = (
            pivot_row,
            step,
            pattern,
        )
    return patterns, np.maximum(basis_inv @ demand[rows], 0)


def find_best_pattern(prices: np.ndarray) -> np.ndarray:
    """Find the highest-value pattern by solving an unbounded knapsack with dynamic programming."""
    capacity = len(prices)
    # Sizes with zero value represent unused capacity.
    values = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, np.int64)
    for free_space in range(1, capacity + 1):
        candidates = values[:free_space] + best_value[free_space - 1 :: -1]
        last_item[free_space] = candidates.argmax()
        best_value[free_space] = candidates[last_item[free_space]]
    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        pattern[last_item[free_space]] += values[last_item[free_space]] > 0
        free_space -= last_item[free_space] + 1
    return pattern


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int(np.min(remaining[pattern > 0] // pattern[pattern > 0]))


def _first_fit_decreasing(remaining: np.ndarray) -> PackingPlan:
    plan = []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining)
        for row in np.flatnonzero(remaining)[::-1]:
            pattern[row] = min(remaining[row], free_space // (row + 1))
            free_space -= pattern[row] * (row + 1)
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining = remaining - plan[-1][1] * pattern
    return plan
