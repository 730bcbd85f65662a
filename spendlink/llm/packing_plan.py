"""Build a bin packing plan from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large lengths, split them into groups of equal cardinality, and round each up to its group's maximum.
2. Solve a small linear program over the few resulting sizes for the best mix of configurations (Gilmore and Gomory, 1961).
3. Replace the rounded sizes with actual lengths. Each slot gets the longest chunk that fits, including any capacity
   left unused by earlier slots, so rounding wastes very little space.
4. Place the small lengths, and the few large ones left over from rounding down the fractional solution, by best fit.

Sequences with identical layouts are handled as one run, so the running time and the size of the plan depend on the
capacity rather than the number of documents.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once the solution is guaranteed to be within this relative gap of the optimum.
_TOLERANCE = 1e-4


class Placement(NamedTuple):
    """An assignment of ``copies`` equal-length chunks, contiguous from ``offset``, to each of ``sequences`` consecutive sequences."""

    length: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int


class SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    size: int


class PackingPlan:
    """A mutable packing plan that tracks the allocated sequences and the chunks not yet assigned to one."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.placements: list[Placement] = []
        self._runs: list[SequenceRun] = []
        self._waiting = dict(histogram)
        self._lengths = sorted(histogram)

    def add_configuration(self, slot_sizes: list[int], num_sequences: int) -> None:
        """Allocate ``num_sequences`` sequences with the given slot sizes and fill the slots with unassigned chunks."""
        runs = [self._open(num_sequences)]
        for num_filled in range(1, len(slot_sizes) + 1):
            runs = [
                subrun
                for run in runs
                for subrun in self._substitute(
                    run, reserved=sum(slot_sizes[num_filled:])
                )
            ]
        self._keep(*runs)

    def best_fit(self, shortest: int = 1) -> None:
        """Apply best-fit decreasing: place each unassigned chunk, longest first, in the fullest sequence it fits in."""
        while self._lengths and (length := self._lengths[-1]) >= shortest:
            count = self._waiting[length]
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                run = self._runs.pop(best_index)
            else:
                run = self._open(-(-count // (self.capacity // length)))
            self._keep(*self._place(run, length, copies=min(run.room // length, count)))

    def _open(self, num_sequences: int) -> SequenceRun:
        self.sequences += num_sequences
        return SequenceRun(self.capacity, self.sequences - num_sequences, num_sequences)

    def _keep(self, *runs: SequenceRun) -> None:
        for run in runs:
            if run.size and run.room:
                insort(self._runs, run)

    def _substitute(self, run: SequenceRun, reserved: int) -> Iterator[SequenceRun]:
        while run.size and (
            num_candidates := bisect_right(self._lengths, run.room - reserved)
        ):
            filled_run, run = self._place(
                run, self._lengths[num_candidates - 1], copies=1
            )
            yield filled_run
        yield run

    def _place(
        self, run: SequenceRun, length: int, copies: int
    ) -> tuple[SequenceRun, SequenceRun]:
        """Fill as many sequences of ``run`` as there are chunks for, and return the filled and remaining runs."""
        num_sequences = min(run.size, self._waiting[length] // copies)
        self.placements.append(
            Placement(
                length, run.first, num_sequences, copies, self.capacity - run.room
            )
        )
        self._waiting[length] -= num_sequences * copies
        if not self._waiting[length]:
            self._lengths.remove(length)
        filled_run = SequenceRun(run.room - copies * length, run.first, num_sequences)
        return filled_run, SequenceRun(
            run.room, run.first + num_sequences, run.size - num_sequences
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_share: float, groups: int
) -> PackingPlan:
    """Build a packing plan from chunk counts by length. Chunks longer than ``large_share * capacity`` count as large."""
    plan = PackingPlan(histogram, capacity)
    plan.best_fit(shortest=capacity)
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    if large_histogram:
        sizes, demand = linear_groups(large_histogram, groups)
        for configuration, num_sequences in solve_configuration_lp(
            sizes, demand, capacity
        ):
            plan.add_configuration(
                np.repeat(sizes, configuration).tolist(), num_sequences
            )
    plan.best_fit()
    return plan


def linear_groups(
    histogram: Mapping[int, int], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split chunks into equal-count groups and return the rounded-up sizes, descending, and the chunk count per size."""
    lengths, counts = np.array(sorted(histogram.items(), reverse=True)).T
    total = counts.sum()
    starts = np.arange(0, total, -(-total // groups))
    sizes, size_indices = np.unique(
        lengths[np.searchsorted(counts.cumsum(), starts, side="right")],
        return_inverse=True,
    )
    return sizes[::-1], np.bincount(size_indices, np.diff(starts, append=total))[::-1]


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (chunk counts per size in one sequence) and how often to use each, rounded down.

    Uses the simplex method with column generation: a knapsack subproblem finds the configuration with the best reduced cost.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.linalg.inv(basis)
    # Equal demands cause degeneracy, which can stall the simplex method. Perturb them slightly to break ties.
    solution = basis_inv @ (
        demand + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    while True:
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            rounded_counts = np.floor(basis_inv @ demand + 1e-6).astype(int)
            return [
                (configuration, int(n))
                for configuration, n in zip(basis.T, rounded_counts)
                if n > 0
            ]
        direction = basis_inv @ entering
        leaving = np.argmin(
            np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > 1e-7,
            )
        )
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inv[leaving] / direction[leaving]
        solution = solution - step * direction
        basis_inv = basis_inv - np.outer(direction, pivot_row)
        basis[:, leaving], solution[leaving], basis_inv[leaving] = (
            entering,
            step,
            pivot_row,
        )


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the configuration with the highest total price, solving an unbounded knapsack by dynamic programming.

    Capacities that differ by less than the smallest size are solved in one vectorized step.
    """
    nondominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(prices[1:], 0)[::-1])[::-1]
    )
    configuration = np.zeros(len(sizes), int)
    sizes = sizes[nondominated]
    prices = prices[nondominated]
    min_size = sizes.min()
    # Negative capacities wrap around to the -inf half of the array, which marks them as infeasible.
    best_value = np.repeat([0, -np.inf], capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        capacities = capacities[
            (capacities <= capacity - min_size) | (capacities == capacity)
        ]
        candidates = best_value[capacities[:, None] - sizes] + prices
        best_value[capacities], best_item[capacities] = candidates.max(
            axis=1
        ), candidates.argmax(axis=1)
    remaining = capacity
    while remaining >= min_size:
        configuration[nondominated[best_item[remaining]]] += 1
        remaining -= sizes[best_item[remaining]]
    return configuration
