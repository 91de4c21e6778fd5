"""A single island of the grouping genetic algorithm for bin packing (Falkenauer, 1996), where each gene is a bin."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNASSIGNED_BIN = -1

# Mutation: besides the bins invalidated by crossover, each child repacks its emptiest bins and some random ones.
NUM_EMPTIEST_BINS_TO_REPACK = 4
NUM_RANDOM_BINS_TO_REPACK = 12


class Packing(NamedTuple):
    """A candidate solution: the bin index of each item and the load of each bin."""

    bins: np.ndarray
    loads: np.ndarray

    @property
    def fullness(self) -> int:
        """Sum of squared bin loads, which rewards concentrating free capacity in few bins."""
        return int(self.loads @ self.loads)


class Island:
    """A population of packings of the same items, sorted best first. ``lengths`` must be in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, seed: Sequence[int]
    ) -> None:
        if not 1 <= lengths.min() <= lengths.max() <= capacity:
            raise ValueError(f"Lengths must be from 1 to {capacity}")
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.size = size
        self.fewest_bins = max(
            -(-int(self.lengths.sum()) // capacity),
            int((2 * self.lengths > capacity).sum()),
        )
        self.random = np.random.default_rng(seed)
        self.population: list[Packing] = []

    def settle(self, assignments: Sequence[np.ndarray]) -> None:
        """Add packings to the population. If none are given, seed it with best-fit decreasing and jittered orders."""
        for bins in assignments:
            self._admit(self._packing(bins))
        for attempt in range(0 if assignments else self.size):
            jittered = self.lengths * self.random.uniform(
                1, 1 + attempt / 10, len(self.lengths)
            )
            self._admit(
                self.best_fit(
                    np.full(len(self.lengths), UNASSIGNED_BIN),
                    np.argsort(-jittered, kind="stable"),
                )
            )

    def breed(self, num_children: int) -> None:
        """Generate offspring to replace the worst packings, stopping early at the lower bound on the bin count."""
        for _ in range(num_children):
            if len(self.population[0].loads) == self.fewest_bins:
                return
            parent_indices = self.random.integers(
                len(self.population), size=(2, 2)
            ).min(axis=1)
            self._admit(self.cross(*(self.population[idx] for idx in parent_indices)))

    def cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Apply crossover: inject well-filled donor bins, remove overlapping bins, and repack the unassigned items."""
        is_injected = (donor.loads >= np.median(donor.loads)) & self._draw(
            len(donor.loads), self.random.uniform(0, 0.2)
        )
        is_moved = is_injected[donor.bins]
        is_removed = self._draw(
            len(receiver.loads),
            NUM_RANDOM_BINS_TO_REPACK
            / (2 * NUM_RANDOM_BINS_TO_REPACK + len(receiver.loads)),
        )
        is_removed[
            np.argsort(receiver.loads, kind="stable")[:NUM_EMPTIEST_BINS_TO_REPACK]
        ] = True
        is_removed[receiver.bins[is_moved]] = True
        bins = np.where(is_removed[receiver.bins], UNASSIGNED_BIN, receiver.bins)
        bins[is_moved] = len(receiver.loads) + donor.bins[is_moved]
        self._swap_in_longer(bins)
        return self.best_fit(bins, np.flatnonzero(bins == UNASSIGNED_BIN))

    def best_fit(self, bins: np.ndarray, items: np.ndarray) -> Packing:
        """Assign ``items`` in order, each to the bin with the least free space that fits it, or to a new bin."""
        loads = self._loads(bins)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        bin_count = len(loads)
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            idx = bisect_left(bins_by_space, (length, 0))
            if idx < len(bins_by_space):
                free_space, bin_id = bins_by_space.pop(idx)
            else:
                free_space = self.capacity
                bin_id = bin_count
                bin_count = bin_count + 1
            bins[item] = bin_id
            if free_space > length:
                insort(bins_by_space, (free_space - length, bin_id))
        return self._packing(bins)

    def _swap_in_longer(self, bins: np.ndarray) -> None:
        """Swap assigned items for longer unassigned items wherever they still fit. Modifies ``bins`` in place."""
        unassigned = np.flatnonzero(bins == UNASSIGNED_BIN)
        assigned = np.flatnonzero(bins != UNASSIGNED_BIN)
        unassigned_by_length = sorted(
            zip(self.lengths[unassigned].tolist(), unassigned.tolist())
        )
        free_space = self.capacity - self._loads(bins)
        swappable = assigned[free_space[bins[assigned]] > 0]
        free_space = free_space.tolist()
        for item, bin_id, length in zip(
            swappable.tolist(),
            bins[swappable].tolist(),
            self.lengths[swappable].tolist(),
        ):
            idx = (
                bisect_left(unassigned_by_length, (length + free_space[bin_id] + 1, 0))
                - 1
            )
            if idx >= 0 and unassigned_by_length[idx][0] > length:
                new_length, new_item = unassigned_by_length.pop(idx)
                insort(unassigned_by_length, (length, item))
                bins[new_item], bins[item] = bin_id, UNASSIGNED_BIN
                free_space[bin_id] -= new_length - length

    def _admit(self, packing: Packing) -> None:
        """Add a packing and keep the best ``size``, deduplicating by fitness to preserve population diversity."""
        candidates = sorted(
            [*self.population, packing], key=lambda candidate: candidate.bins.tobytes()
        )
        by_fitness = {
            (len(candidate.loads), -candidate.fullness): candidate
            for candidate in candidates
        }
        self.population = [
            by_fitness[fitness] for fitness in sorted(by_fitness)[: self.size]
        ]

    def _packing(self, bins: np.ndarray) -> Packing:
        loads = self._loads(bins)
        return Packing((np.cumsum(loads > 0) - 1)[bins], loads[loads > 0])

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins + 1, self.lengths)[1:].astype(np.int64)

    def _draw(self, count: int, probability: float) -> np.ndarray:
        return self.random.random(count) < probability
