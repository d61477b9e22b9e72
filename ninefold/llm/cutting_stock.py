"""Plan sequence packing by solving the cutting-stock problem on a histogram of lengths.

Uses column generation: a linear program chooses how often to use each pattern of lengths, and a knapsack over
its dual prices generates improving patterns until none remain (Gilmore and Gomory, "A Linear Programming Approach
to the Cutting-Stock Problem", 1961). The cost depends on the sequence length, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Relative optimality gap: the solver stops once its sequence count is provably this close to the optimum.
_TOLERANCE = 1e-3


class Run(NamedTuple):
    """A run of ``uses`` consecutive sequences, each holding ``pattern[length]`` pieces of each length."""

    pattern: dict[int, int]
    uses: int


def plan_pattern_runs(
    histogram: np.ndarray, max_padding: float, max_classes: int = 192
) -> tuple[list[Run], np.ndarray]:
    """Pack ``histogram[length]`` pieces of each length, returning the runs and a histogram of unpacked pieces.

    The last index of the histogram is the capacity. No pattern leaves more than the fraction ``max_padding``
    of a sequence empty. Fractional uses are rounded down, then up while pieces remain, and the LP is
    solved again for the remainder until an iteration packs nothing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    runs = []
    while remaining.any():
        sizes = choose_length_classes(remaining, max_classes)
        class_lengths = [
            np.flatnonzero(remaining[low : size + 1])[::-1] + low
            for low, size in zip([0, *sizes + 1], sizes)
        ]
        patterns, uses = solve_lp_relaxation(
            sizes,
            np.array([remaining[lengths].sum() for lengths in class_lengths]),
            capacity,
        )
        floor_uses = np.floor(uses + _TOLERANCE).astype(np.int64)
        round_ups = [
            (i, 1)
            for i in np.argsort(floor_uses - uses, kind="stable")
            if uses[i] - floor_uses[i] > _TOLERANCE
        ]
        previous_run_count = len(runs)
        for i, count in [*enumerate(floor_uses.tolist()), *round_ups]:
            slots = [
                (class_lengths[class_index], int(patterns[i, class_index]))
                for class_index in np.flatnonzero(patterns[i])
            ]
            runs.extend(
                _fill_pattern(
                    slots, count, remaining, min_fill=(1 - max_padding) * capacity
                )
            )
        if len(runs) == previous_run_count:
            break
    return runs, remaining


def choose_length_classes(histogram: np.ndarray, max_classes: int) -> np.ndarray:
    """Greedily select at most ``max_classes`` observed lengths so that rounding the rest up adds little padding."""
    sizes = np.flatnonzero(histogram)
    counts = histogram[sizes].astype(float)
    while len(sizes) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional uses that meet ``demand`` with the fewest sequences.

    Uses the revised simplex method; ``sizes`` must be ascending. Pricing first smooths the duals towards prices
    proportional to size, which favors full patterns, and only stops once the true duals find no improving pattern.
    """
    # Perturb the demand slightly to prevent cycling among degenerate bases.
    perturbed_demand = demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    patterns = _first_fit_patterns(sizes, perturbed_demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    uses = np.maximum(basis_inverse @ perturbed_demand, 0)
    while uses.sum() > sizes @ demand / capacity * (1 + _TOLERANCE):
        prices = basis_inverse.sum(axis=0)
        candidate_pools = (
            find_best_patterns(
                sizes, alpha * sizes / capacity + (1 - alpha) * prices, capacity
            )
            for alpha in (0.9, 0)
        )
        candidates = next(
            (
                pool
                for pool in candidate_pools
                if (pool @ prices).max() > 1 + _TOLERANCE
            ),
            None,
        )
        if candidates is None:
            break
        while (values := candidates @ prices).max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(uses[eligible_rows] / direction[eligible_rows])
            ]
            step = uses[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            uses = np.maximum(uses - step * direction, 0)
            changed_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[changed_rows] -= direction[changed_rows, None] * pivot_row
            prices -= (values.max() - 1) * pivot_row
            patterns[leaving], uses[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
    return patterns.astype(np.int64), np.maximum(basis_inverse @ demand, 0)


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each of the ascending ``sizes``, using one knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_pick = np.full(capacity + 1, -1)
    for class_index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # Binary splitting: power-of-two bundles cover any number of copies. Stop once a bundle is dominated.
        while size <= capacity and price > best_value[size] + 1e-12:
            value_with_bundle = best_value[:-size] + price
            last_pick[size:][value_with_bundle > best_value[size:]] = class_index
            np.maximum(best_value[size:], value_with_bundle, out=best_value[size:])
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_pick[free_capacity] >= 0)):
        picks = last_pick[free_capacity[unfilled]]
        patterns[unfilled, picks] += 1
        free_capacity[unfilled] -= sizes[picks]
    return patterns


def _first_fit_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by first-fit decreasing, repeating each pattern until one size's demand is met."""
    patterns = np.zeros((len(sizes), len(sizes)))
    unmet_demand = demand.copy()
    is_active = np.ones(len(sizes), bool)
    for pattern in patterns:
        free_capacity = capacity
        while len(candidates := np.flatnonzero(is_active & (sizes <= free_capacity))):
            pattern[candidates[-1]], free_capacity = divmod(
                free_capacity, sizes[candidates[-1]]
            )
        included = np.flatnonzero(pattern)
        exhausted = included[np.argmin(unmet_demand[included] / pattern[included])]
        unmet_demand -= unmet_demand[exhausted] / pattern[exhausted] * pattern
        is_active[exhausted] = False
    return patterns


def _fill_pattern(
    slots: list[tuple[np.ndarray, int]],
    uses: int,
    remaining: np.ndarray,
    min_fill: float,
) -> Iterator[Run]:
    """Fill a pattern of length classes with exact lengths up to ``uses`` times, decrementing ``remaining`` in place."""
    while uses:
        pattern = Counter()
        for lengths, copies in slots:
            for length in lengths[remaining[lengths] > 0][:copies].tolist():
                pattern[length] = min(copies, int(remaining[length]))
                copies -= pattern[length]
        pattern = dict(+pattern)
        if (
            not pattern
            or sum(length * copies for length, copies in pattern.items()) < min_fill
        ):
            return
        repeats = min(
            uses,
            *(int(remaining[length]) // copies for length, copies in pattern.items()),
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        uses -= repeats
        yield Run(pattern, repeats)
