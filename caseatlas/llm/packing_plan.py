"""Build a bin-packing plan from a length histogram using linear grouping.

The algorithm is from Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in
linear time" (1981). Sequences with the same layout are represented as one run, so the size of the
plan depends on the capacity rather than the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Stop once the plan is within this relative gap of the optimum for the rounded lengths.
_OPTIMALITY_GAP = 1e-6
_PIVOTS_PER_GROUP = 50


class SequenceRun(NamedTuple):
    """``count`` sequences, each with ``room`` free tokens and the same ``(length, times)`` chunks."""

    room: int
    count: int
    content: tuple[tuple[int, int], ...] = ()

    def holding(self, count: int, length: int, times: int = 1) -> SequenceRun:
        return SequenceRun(
            self.room - length * times, count, (*self.content, (length, times))
        )


class SlotRange(NamedTuple):
    """Slots for chunks of one ``length``, starting at rank ``first_rank``. Each sequence from
    ``first_sequence`` onward holds ``times`` chunks, starting at ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    times: int
    offset: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, large_share: float, n_groups: int
) -> list[SequenceRun]:
    """Plan sequences for all chunks, given the chunk count for each length.

    Lengths above ``large_share`` of the capacity are rounded up within ``n_groups`` groups.
    Full-length chunks each get their own sequence and skip optimization.
    """
    chunk_counts = Counter(histogram)
    runs = [SequenceRun(capacity, 0).holding(chunk_counts.pop(capacity, 0), capacity)]
    large_threshold = large_share * capacity
    large_counts = {
        length: chunk_counts.pop(length)
        for length in list(chunk_counts)
        if length > large_threshold
    }
    if large_counts:
        groups = _split_into_equal_groups(large_counts, n_groups)
        sizes = np.array([group[0][0] for group in groups])
        demands = np.array([sum(count for _, count in group) for group in groups])
        for pattern, count in _solve_cutting_stock(sizes, demands, capacity):
            filled_runs = [SequenceRun(capacity, count)]
            for group in np.repeat(np.arange(len(groups)), pattern):
                filled_runs = [
                    subrun
                    for run in filled_runs
                    for subrun in _fill_run_from_group(run, groups[group])
                ]
            runs += filled_runs
        # Rounding pattern counts down leaves a few large chunks; pack them with the small ones.
        for group in groups:
            chunk_counts.update(dict(group))
    return _best_fit_decreasing(
        [run for run in runs if run.count and run.content], chunk_counts, capacity
    )


def assign_slots(runs: list[SequenceRun]) -> Iterator[SlotRange]:
    """Yield slot ranges with zero-based sequence ids and zero-based chunk ranks per length."""
    next_rank, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, times in run.content:
            yield SlotRange(length, next_rank[length], sequence_id, times, offset)
            next_rank[length] += times * run.count
            offset += times * length
        sequence_id += run.count


def _split_into_equal_groups(
    chunk_counts: Mapping[int, int], n_groups: int
) -> list[deque]:
    """Split chunks, longest first, into equal-count groups of ``(length, count)`` entries."""
    group_size = -(-sum(chunk_counts.values()) // n_groups)
    groups, free_slots = [], 0
    for length, count in sorted(chunk_counts.items(), reverse=True):
        while count:
            if not free_slots:
                groups.append(deque())
                free_slots = group_size
            assigned = min(count, free_slots)
            groups[-1].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the cutting-stock LP for the fewest sequences, returning ``(pattern, count)`` pairs.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). The solution is
    feasible at every iteration. The returned counts are rounded down.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    pattern_counts = inverse @ demands
    for _ in range(_PIVOTS_PER_GROUP * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin(pattern_counts[candidates] / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step_size = pattern_counts[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        pattern_counts = np.maximum(pattern_counts - direction * step_size, 0)
        basis[leaving], inverse[leaving], pattern_counts[leaving] = (
            entering,
            pivot_row,
            step_size,
        )
    return zip(basis, (int(count + 1e-6) for count in pattern_counts), strict=True)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the chunk count per size that maximizes total price (unbounded knapsack)."""
    best_value = np.zeros(capacity + 1)
    last_group = np.full(capacity + 1, -1)
    for group in np.flatnonzero(prices > _TOLERANCE):
        size = sizes[group]
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_value = (
                best_value[start - size : capacities.stop - size] + prices[group]
            )
            last_group[capacities][candidate_value > best_value[capacities]] = group
            np.maximum(
                best_value[capacities], candidate_value, out=best_value[capacities]
            )
    pattern = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while last_group[remaining] >= 0:
        pattern[last_group[remaining]] += 1
        remaining -= sizes[last_group[remaining]]
    return pattern


def _fill_run_from_group(run: SequenceRun, group: deque) -> Iterator[SequenceRun]:
    """Move one chunk, at its actual length, into each sequence until the group is exhausted."""
    remaining = run.count
    while remaining and group:
        length, count = group.popleft()
        if count > remaining:
            group.appendleft((length, count - remaining))
        yield run.holding(min(count, remaining), length)
        remaining -= min(count, remaining)
    if remaining:
        yield run._replace(count=remaining)


def _best_fit_decreasing(
    runs: list[SequenceRun], chunk_counts: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Place each chunk, longest first, in the fullest sequence it fits, or start a new one."""
    runs = sorted(runs)
    for length, remaining in sorted(chunk_counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(runs, (length,))
            is_new_run = best_index == len(runs)
            run = (
                SequenceRun(capacity, remaining) if is_new_run else runs.pop(best_index)
            )
            times = min(run.room // length, remaining)
            count = min(run.count, remaining // times)
            insort(runs, run.holding(count, length, times))
            if count < run.count and not is_new_run:
                insort(runs, run._replace(count=run.count - count))
            remaining -= count * times
    return runs
