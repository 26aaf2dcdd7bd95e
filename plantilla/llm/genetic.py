"""Bin packing with a grouping genetic algorithm, for one island of an island model.

Based on Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). A packing is an
array that maps each item to its bin, with consecutive bin ids from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

Packing = np.ndarray

_UNPLACED = -1
_BINS_PER_CHANGE = 6


class Island:
    """A bin packing instance and the seeded random generator used to evolve its packings."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, seed: Sequence[int] = (0,)
    ) -> None:
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)

    def found(self, population_size: int) -> list[Packing]:
        """Build an initial population by best-fit decreasing, with increasingly noisy sort keys."""
        empty = np.full(len(self.sizes), _UNPLACED)
        noise_factors = (
            self._random.normal(1, 0.02 * step, len(self.sizes))
            for step in range(population_size)
        )
        return [
            self._best_fit(empty, np.argsort(-self.sizes * noise, kind="stable"))
            for noise in noise_factors
        ]

    def evolve(
        self, population: Sequence[Packing], population_size: int, num_offspring: int
    ) -> list[Packing]:
        """Run up to `num_offspring` crossovers and return the top `population_size` packings, best first."""
        ranked = sorted(
            ((self.cost(p), p.tobytes()), p) for p in self._distinct(population)
        )
        lower_bound = self.fewest_bins()
        for _ in range(num_offspring):
            if ranked[0][1].max() + 1 == lower_bound:
                break
            parent_ranks = self._random.integers(len(ranked), size=2)
            child = self.cross(
                ranked[parent_ranks.min()][1], ranked[parent_ranks.max()][1]
            )
            cost = self.cost(child)
            if all(cost != other_cost for (other_cost, _), _ in ranked):
                insort(ranked, ((cost, b""), child))
                del ranked[population_size:]
        return [packing for _, packing in ranked[:population_size]]

    def cross(self, recipient: Packing, donor: Packing) -> Packing:
        """Inject well-filled bins from `donor` into `recipient` and reinsert displaced items.

        Recipient bins that contain an injected item are removed to avoid duplicates. As a mutation,
        a few more are removed at random, weighted by their free space.
        """
        loads = self._loads(recipient)
        donor_loads = self._loads(donor)
        gains = np.bincount(donor, np.maximum(donor_loads[donor] - loads[recipient], 0))
        injected = self._pick(gains * (donor_loads >= np.median(donor_loads)))[donor]
        removed_bins = self._pick(self.capacity - loads)
        removed_bins[recipient[injected]] = True
        child = np.where(removed_bins[recipient], _UNPLACED, recipient)
        child[injected] = donor[injected] + len(loads)
        self._trade_up(child)
        displaced = np.flatnonzero(child == _UNPLACED)
        return self._best_fit(
            child, displaced[np.argsort(-self.sizes[displaced], kind="stable")]
        )

    def cost(self, packing: Packing) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, as a nearly empty bin is easier to remove."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def fewest_bins(self) -> int:
        """Return the Martello and Toth (1990) lower bound on the number of bins."""
        sizes = np.sort(self.sizes)
        prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
        thresholds = np.append(0, np.unique(sizes[2 * sizes <= self.capacity]))
        large_starts = np.searchsorted(sizes, self.capacity - thresholds, "right")
        volume = (
            prefix_sums[large_starts] - prefix_sums[np.searchsorted(sizes, thresholds)]
        )
        volume_bounds = len(sizes) - large_starts - (-volume // self.capacity)
        return int(max(volume_bounds.max(), np.sum(2 * sizes > self.capacity)))

    @staticmethod
    def _distinct(population: Sequence[Packing]) -> list[Packing]:
        return list({packing.tobytes(): packing for packing in population}.values())

    def _loads(self, packing: Packing) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def _pick(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask selecting a few bins by weighted random sampling."""
        selected = np.zeros(len(weights), bool)
        if weights.any():
            count = self._random.integers(1, _BINS_PER_CHANGE + 1)
            selected[
                self._random.choice(len(weights), count, p=weights / weights.sum())
            ] = True
        return selected

    def _trade_up(self, packing: Packing) -> None:
        """Swap unplaced items with smaller placed ones, to fill bins and simplify reinsertion."""
        free_space = np.append(self.capacity - self._loads(packing), 0)
        movable = np.flatnonzero(free_space[packing] > 0)
        sizes = self.sizes[movable]
        bins = packing[movable]
        for item in np.flatnonzero(packing == _UNPLACED):
            for _ in range(_BINS_PER_CHANGE):
                gains = self.sizes[item] - sizes
                gains[gains > free_space[bins]] = 0
                if gains.max(initial=0) <= 0:
                    break
                best = gains.argmax()
                free_space[bins[best]] -= gains[best]
                packing[item], packing[movable[best]] = bins[best], _UNPLACED
                sizes[best], movable[best], item = self.sizes[item], item, movable[best]

    def _best_fit(self, packing: Packing, items: np.ndarray) -> Packing:
        """Assign `items` in order to the fullest bin that fits, opening a new bin if none does."""
        free_space = self.capacity - self._loads(packing)
        packing = packing.copy()
        usable = np.flatnonzero((free_space > 0) & (free_space < self.capacity))
        open_bins = sorted(
            zip(free_space[usable].tolist(), usable.tolist(), strict=True)
        )
        sizes = self.sizes[items].tolist()
        for new_bin, (item, size) in enumerate(
            zip(items.tolist(), sizes, strict=True), len(free_space)
        ):
            index = bisect_left(open_bins, (size,))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, new_bin)
            )
            packing[item] = bin_id
            if remaining > size:
                insort(open_bins, (remaining - size, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)
