"""Cutting-stock column generation (Gilmore and Gomory, 1961) on a histogram of lengths.

A pattern specifies how many items of each length class are packed into one sequence. The linear
program chooses how often to use each pattern so that all items fit in the fewest sequences. Its
size depends only on the number of classes and the capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9
# Stop once the sequence count is within this relative gap of its lower bound, or at the pricing
# round limit. Every basis is feasible, so stopping early can only add padding.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 500
_PIVOTS_PER_PRICING = 32


class PackingPlan(NamedTuple):
    """The maximum length of each class in ascending order, and ``(pattern, count)`` pairs."""

    sizes: np.ndarray
    patterns: list[tuple[np.ndarray, int]]


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, n_classes: int
) -> PackingPlan:
    """Build a packing plan with exactly one slot for each item counted in ``histogram``."""
    sizes, demand = _build_length_classes(histogram, n_classes)
    if not len(sizes):
        return PackingPlan(sizes, [])
    basis, pattern_counts = solve_relaxation(sizes, demand, capacity)
    return PackingPlan(
        sizes, list(_round_solution(basis, pattern_counts, sizes, demand, capacity))
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the basis patterns (one per row) and fractional counts.

    Uses the revised simplex method, starting from a greedy basis. A knapsack pricing subproblem
    finds patterns with negative reduced cost: their value at the dual prices exceeds their cost of
    one sequence.
    """
    basis, pattern_counts = _build_greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(basis.T)
    lower_bound = demand @ (sizes / capacity)
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = basis_inverse.sum(axis=0)
        columns = _price_columns(sizes, dual_prices, capacity)
        pattern_indices, class_indices = np.nonzero(columns)
        item_counts = columns[pattern_indices, class_indices]
        pattern_values = np.bincount(
            pattern_indices, item_counts * dual_prices[class_indices]
        )
        lower_bound = max(lower_bound, pattern_counts.sum() / pattern_values.max())
        if pattern_counts.sum() - lower_bound <= max(
            _OPTIMALITY_GAP * lower_bound, 0.25
        ):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gain = pattern_values.max() - 1
            pattern = columns[pattern_values.argmax()]
            if gain <= _EPSILON:
                break
            leaving_index = _pivot(basis_inverse, pattern_counts, pattern)
            basis[leaving_index] = pattern
            dual_prices -= gain * basis_inverse[leaving_index]
            pattern_values = np.bincount(
                pattern_indices, item_counts * dual_prices[class_indices]
            )
    return basis, pattern_counts


def _build_length_classes(
    histogram: Mapping[int, int], n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket lengths by greedily merging each into the next longer one where padding is lowest."""
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes.tolist()], np.int64)
    while len(sizes) > n_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes, demand = np.delete(sizes, merge_index), np.delete(demand, merge_index)
    return sizes, demand


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a triangular basis by using each pattern until one of its classes is exhausted."""
    remaining_demand = demand.astype(float)
    available = demand.copy()
    basis, pattern_counts = [], []
    for _ in sizes:
        pattern = _fill_longest_first(sizes, available, capacity)
        class_indices = np.flatnonzero(pattern)
        ratios = remaining_demand[class_indices] / pattern[class_indices]
        available[class_indices[ratios.argmin()]] = 0
        remaining_demand = np.maximum(remaining_demand - ratios.min() * pattern, 0)
        basis.append(pattern)
        pattern_counts.append(ratios.min())
    return np.array(basis), np.array(pattern_counts)


def _price_columns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve one unbounded knapsack to find the highest-value pattern containing each class."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for class_index, (size, price) in enumerate(
        zip(sizes.tolist(), dual_prices.tolist())
    ):
        if price <= best_values[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            last_added[size:][candidate_values > best_values[size:]] = class_index
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, price = 2 * size, 2 * price

    columns = np.eye(len(sizes), dtype=np.int64)
    remaining_capacity = capacity - sizes
    while len(active_indices := np.flatnonzero(last_added[remaining_capacity] >= 0)):
        added_classes = last_added[remaining_capacity[active_indices]]
        columns[active_indices, added_classes] += 1
        remaining_capacity[active_indices] -= sizes[added_classes]
    return columns


def _pivot(
    basis_inverse: np.ndarray, pattern_counts: np.ndarray, pattern: np.ndarray
) -> int:
    """Pivot a pattern into the basis in place and return the index of the leaving row."""
    class_indices = np.flatnonzero(pattern)
    direction = (basis_inverse[:, class_indices] * pattern[class_indices]).sum(axis=1)
    candidate_rows = np.flatnonzero(direction > 1e-7)
    leaving_index = candidate_rows[
        np.argmin(
            (pattern_counts[candidate_rows] + _EPSILON) / direction[candidate_rows]
        )
    ]
    step = pattern_counts[leaving_index] / direction[leaving_index]
    pivot_row = basis_inverse[leaving_index] / direction[leaving_index]
    affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(pattern_counts - step * direction, 0, out=pattern_counts)
    basis_inverse[leaving_index], pattern_counts[leaving_index] = pivot_row, step
    return leaving_index


def _round_solution(
    basis: np.ndarray,
    pattern_counts: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round pattern counts down and greedily pack the remainder (under one sequence per class)."""
    remaining_demand = demand.copy()

    def allocate_pattern(pattern: np.ndarray, max_count: float) -> int:
        count = int(
            min(
                max_count, (remaining_demand[pattern > 0] // pattern[pattern > 0]).min()
            )
        )
        remaining_demand[:] -= count * pattern
        return count

    for pattern, fractional_count in zip(basis, pattern_counts):
        if count := allocate_pattern(pattern, fractional_count + 1e-6):
            yield pattern, count
    while remaining_demand.any():
        pattern = _fill_longest_first(sizes, remaining_demand, capacity)
        yield pattern, allocate_pattern(pattern, np.inf)


def _fill_longest_first(
    sizes: np.ndarray, remaining_demand: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining_demand)
    while len(
        eligible_classes := np.flatnonzero(
            (sizes <= capacity) & (pattern < remaining_demand)
        )
    ):
        longest_class = eligible_classes[-1]
        pattern[longest_class] = min(
            remaining_demand[longest_class], capacity // sizes[longest_class]
        )
        capacity -= pattern[longest_class] * sizes[longest_class]
    return pattern
