"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), on a length histogram.

Pieces of equal length are interchangeable, as are sequences with the same layout. Both are tracked
as counts, so plan size and planning time depend on the capacity rather than the corpus size.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from itertools import starmap
from typing import NamedTuple

import numpy as np

GROUPS = 256
SMALL_SHARE = 1 / 8

# The solver stops once it is provably within this relative gap of the LP optimum. Every iteration
# leaves a feasible packing, so hitting the iteration limit only reduces packing efficiency.
_TOLERANCE = 1e-4
_STEPS_PER_SIZE = 40
# Passes that try to swap a longer piece into each slot. The first few give nearly all the gain.
_SWEEPS = 8

# (length, piece count) pairs in descending order of length.
PieceQueue = deque[tuple[int, int]]


class Layout(NamedTuple):
    """An ordered tuple of piece ``lengths`` and the number of ``sequences`` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Layout]:
    """Return layouts with exactly one slot per piece in ``histogram`` (piece counts by length).

    Pieces longer than ``small_share`` of the capacity are split into ``groups`` groups of equal
    cardinality and rounded up to their group's maximum length. The cutting stock LP is solved for
    the rounded sizes, which are then replaced with the actual lengths. Small pieces, and large ones
    left over after rounding down the LP solution, are placed by best-fit decreasing.

    Rounding leaves gaps too small for any piece, so before best fit, longer pieces are swapped into
    each slot where they fit. The swaps are discarded if the final plan would need more sequences.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    large_counts = {
        size: n
        for size, n in histogram.items()
        if small_share * capacity < size < capacity
    }
    queues = _split_into_equal_groups(large_counts, groups)
    sizes = np.array([queue[0][0] for queue in queues], int)
    demands = np.array([sum(n for _, n in queue) for queue in queues], int)
    layouts = [
        layout
        for configuration, num_sequences in _round_down_lp_solution(
            sizes, demands, capacity
        )
        for layout in _expand_configuration(configuration, num_sequences, queues)
    ]
    refined = layouts
    for slot in [
        *range(max((len(lengths) for lengths, _ in layouts), default=0))
    ] * _SWEEPS:
        refined = _swap_in_longer_pieces(refined, slot, histogram, capacity)
    plans = (
        best_fit_decreasing(plan, _count_unplaced(histogram, plan), capacity)
        for plan in (layouts, refined)
    )
    return min(plans, key=count_sequences)


def count_sequences(layouts: list[Layout]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(layout.sequences for layout in layouts)


def best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Add each piece, longest first, to the fullest sequence it fits in, or start a new one."""
    by_free_space = defaultdict(list, {capacity: [Layout((), sum(histogram.values()))]})
    for layout in layouts:
        by_free_space[capacity - sum(layout.lengths)].append(layout)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            lengths, num_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            by_free_space[free_space - per_sequence * length].append(
                Layout(lengths + (length,) * per_sequence, num_filled)
            )
            if num_filled < num_sequences:
                by_free_space[free_space].append(
                    Layout(lengths, num_sequences - num_filled)
                )
            remaining -= per_sequence * num_filled
    return [layout for space in range(capacity) for layout in by_free_space[space]]


def solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts by size) and the fractional sequence count of each.

    Uses column generation (Gilmore and Gomory, 1961): the current basis gives each size a dual
    price, and the highest-value configuration enters the basis until none has a value above 1.
    """
    configurations = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: equal values cause ties in the ratio test, which can lead to cycling.
    solution = basis_inverse @ (
        demands * (1 + 1e-9 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_STEPS_PER_SIZE * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        configurations[leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return configurations, solution


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return the count per size. ``sizes`` must be descending."""
    max_shorter_price = np.append(np.maximum.accumulate(prices[:0:-1])[::-1], 0)
    undominated = np.flatnonzero(prices > np.maximum(max_shorter_price, 0))
    weights = sizes[undominated]
    values = prices[undominated]
    min_weight = sizes[undominated].min()
    # Pad with -inf: sizes that do not fit produce negative indices, which wrap into the padding.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    for low in range(min_weight, capacity + 1, min_weight):
        capacities = np.arange(low, min(low + min_weight, capacity + 1))
        best_value[capacities] = (
            best_value[capacities - weights[:, None]] + values[:, None]
        ).max(axis=0)
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while free_space >= min_weight:
        choice = np.argmax(best_value[free_space - weights] + values)
        counts[undominated[choice]] += 1
        free_space -= weights[choice]
    return counts


def _round_down_lp_solution(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield LP configurations with their counts rounded down and capped by the remaining demand."""
    remaining = demands.copy()
    for configuration, fractional_count in zip(
        *solve_cutting_stock_lp(sizes, demands, capacity)
    ):
        is_used = configuration > 0
        if num_sequences := int(
            min(
                fractional_count + 1e-6, *(remaining[is_used] // configuration[is_used])
            )
        ):
            remaining -= num_sequences * configuration
            yield configuration, num_sequences


def _pop_longest(queue: PieceQueue, count: int) -> PieceQueue:
    """Remove and return up to ``count`` of the longest pieces."""
    popped: PieceQueue = deque()
    while count and queue:
        length, available = queue.popleft()
        if available > count:
            queue.appendleft((length, available - count))
        popped.append((length, min(available, count)))
        count -= min(available, count)
    return popped


def _split_into_equal_groups(
    histogram: Mapping[int, int], groups: int
) -> list[PieceQueue]:
    queue = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // groups)
    return list(filter(None, (_pop_longest(queue, group_size) for _ in range(groups))))


def _expand_configuration(
    configuration: np.ndarray, num_sequences: int, queues: list[PieceQueue]
) -> list[Layout]:
    """Fill each slot of a configuration with actual lengths from that rounded size's group."""
    layouts = [Layout((), num_sequences)]
    for group in np.repeat(np.arange(len(queues)), configuration):
        layouts = [
            Layout((*layout.lengths, length), count)
            for layout in layouts
            for length, count in _pop_longest(queues[group], layout.sequences)
        ]
    return layouts


def _swap_in_longer_pieces(
    layouts: list[Layout], slot: int, histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Refill ``slot`` in each underfilled sequence with the longest available piece that fits.

    The smallest gaps are filled first, so the removed pieces are always enough to refill them all.
    """
    layout_counts: Counter[tuple[int, ...]] = Counter()
    to_refill = []
    for lengths, num_sequences in layouts:
        if slot < len(lengths) and sum(lengths) < capacity:
            to_refill.append(
                Layout(lengths[:slot] + lengths[slot + 1 :], num_sequences)
            )
        else:
            layout_counts[lengths] += num_sequences
    unplaced = _count_unplaced(
        histogram, [*to_refill, *starmap(Layout, layout_counts.items())]
    )
    for other_lengths, remaining in sorted(
        to_refill, key=lambda layout: -sum(layout.lengths)
    ):
        length = capacity - sum(other_lengths)
        while remaining:
            if num_filled := min(remaining, unplaced[length]):
                layout_counts[
                    *other_lengths[:slot], length, *other_lengths[slot:]
                ] += num_filled
                unplaced[length] -= num_filled
                remaining -= num_filled
            length -= 1
    return list(starmap(Layout, layout_counts.items()))


def _count_unplaced(
    histogram: Mapping[int, int], layouts: list[Layout]
) -> Counter[int]:
    unplaced = Counter(histogram)
    for lengths, num_sequences in layouts:
        for length in lengths:
            unplaced[length] -= num_sequences
    return +unplaced
