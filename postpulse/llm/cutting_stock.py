"""Plan how to pack items into fixed-capacity bins, given only a histogram of their lengths.

Uses the column generation method of Gilmore and Gomory (1961). The cost depends on the capacity
rather than the number of items. A *pattern* gives the number of items of each size in one bin.
"""

from typing import NamedTuple

import numpy as np

_PIVOTS_PER_PRICING = 100
_MAX_PRICINGS = 2000


class CuttingPlan(NamedTuple):
    """A plan to pack ``times[p]`` bins with ``patterns[p]``. Item lengths round up to ``sizes``."""

    sizes: np.ndarray
    patterns: np.ndarray
    times: np.ndarray


def plan_bins(
    histogram: dict[int, int],
    capacity: int,
    max_sizes: int = 256,
    tolerance: float = 1e-3,
) -> CuttingPlan:
    """Build a packing plan with exactly one slot for each item in the histogram."""
    if not histogram:
        return CuttingPlan(np.zeros(0, int), np.zeros((0, 0), int), np.zeros(0, int))
    if min(histogram) < 1 or max(histogram) > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    sizes, demand = _coarsen_histogram(histogram, max_sizes)
    patterns, solution = solve_relaxation(sizes, demand, capacity, tolerance)
    bin_counts = _round_solution(patterns, solution, demand)
    residual_patterns = _first_fit(sizes, demand - bin_counts @ patterns, capacity)
    return CuttingPlan(
        sizes,
        np.concatenate([patterns[bin_counts > 0], residual_patterns]),
        np.concatenate(
            [bin_counts[bin_counts > 0], np.ones(len(residual_patterns), int)]
        ),
    )


def _coarsen_histogram(
    histogram: dict[int, int], max_sizes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sizes into the next larger one, least waste first, leaving at most ``max_sizes``."""
    sizes, demand = np.array(sorted(histogram.items())).T
    while len(sizes) > max_sizes:
        idx = np.argmin(demand[:-1] * np.diff(sizes))
        demand[idx + 1] += demand[idx]
        sizes = np.delete(sizes, idx)
        demand = np.delete(demand, idx)
    return sizes, demand


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts that meet the demand with the fewest bins.

    Solves the LP relaxation with the revised simplex method, starting from a greedy basis. The
    dual values price each size, and any pattern with a total price above 1 may enter the basis.
    The result is within ``tolerance`` of the optimum.
    """
    # Perturb the demand to break degenerate ties that could make the simplex method cycle.
    perturbed = demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    basis = _greedy_basis(sizes, perturbed, capacity)
    for _ in range(_MAX_PRICINGS):
        inverse = np.linalg.inv(basis.T)
        solution = inverse @ perturbed
        prices = inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        min_bins = max(
            perturbed @ sizes / capacity, solution.sum() / (candidates @ prices).max()
        )
        if solution.sum() <= min_bins * (1 + tolerance):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            candidate_values = candidates @ inverse.sum(axis=0)
            if candidate_values.max() <= 1 + tolerance / 2:
                break
            _pivot_basis(
                candidates[candidate_values.argmax()], basis, inverse, perturbed
            )
    return basis, np.linalg.solve(basis.T, demand)


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build a basis of one greedy pattern per size, applying each until a size is exhausted."""
    patterns, remaining = [], demand.copy()
    for _ in sizes:
        pattern = _greedy_pattern(sizes, np.ceil(remaining).astype(int), capacity)
        used = np.flatnonzero(pattern)
        bottleneck = used[np.argmin(remaining[used] / pattern[used])]
        remaining -= remaining[bottleneck] / pattern[bottleneck] * pattern
        remaining[used] = np.maximum(remaining[used], 1e-12)
        remaining[bottleneck] = 0
        patterns.append(pattern)
    return np.array(patterns)


def _greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, free_space: int
) -> np.ndarray:
    """Build a pattern by repeatedly taking the largest remaining item that fits."""
    pattern = np.zeros_like(remaining)
    for item in np.flatnonzero(remaining)[::-1]:
        pattern[item] = min(remaining[item], free_space // sizes[item])
        free_space -= pattern[item] * sizes[item]
    return pattern


def _pivot_basis(
    pattern: np.ndarray, basis: np.ndarray, inverse: np.ndarray, demand: np.ndarray
) -> None:
    """Pivot ``pattern`` into the basis in place, choosing the leaving pattern by the ratio test."""
    direction = inverse @ pattern
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[np.argmin((inverse @ demand)[eligible] / direction[eligible])]
    pivot_row = inverse[leaving] / direction[leaving]
    inverse -= np.outer(direction, pivot_row)
    inverse[leaving], basis[leaving] = pivot_row, pattern


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size by solving one unbounded knapsack."""
    value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        # Binary decomposition: adding 1, 2, 4, ... copies in turn covers every possible count.
        while size <= capacity and price > value[size]:
            candidate_value = value[:-size] + price
            last_added[size:][candidate_value > value[size:]] = item
            np.maximum(value[size:], candidate_value, out=value[size:])
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_space] >= 0)):
        items = last_added[free_space[unfilled]]
        patterns[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return patterns


def _round_solution(
    patterns: np.ndarray, solution: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Round bin counts down, then up by largest fractional part, without exceeding the demand."""
    bin_counts = np.zeros(len(patterns), int)
    remaining = demand.copy()
    for rounded in (np.floor(solution), np.ceil(solution - 1e-6)):
        for idx in np.argsort(-(solution % 1), kind="stable"):
            used = patterns[idx] > 0
            max_increment = (remaining[used] // patterns[idx, used]).min()
            increment = max(0, min(int(rounded[idx]) - bin_counts[idx], max_increment))
            bin_counts[idx] += increment
            remaining -= increment * patterns[idx]
    return bin_counts


def _first_fit(sizes: np.ndarray, remaining: np.ndarray, capacity: int) -> np.ndarray:
    """Pack the few items remaining after rounding into patterns using first-fit decreasing."""
    patterns = []
    while remaining.any():
        patterns.append(_greedy_pattern(sizes, remaining, capacity))
        remaining = remaining - patterns[-1]
    return np.array(patterns, int).reshape(-1, len(sizes))
