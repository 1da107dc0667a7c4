"""A single island of an island-model grouping genetic algorithm for bin packing.

The method follows Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996). Each
gene is a whole bin. A packing is stored as the bin id of each item, with contiguous bin ids.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1

_INJECTED_BINS = 3
_DISSOLVED_BINS = 3


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``, using its own RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def evolve(
        self, seed_packings: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return the ``size`` best packings, best first."""
        population = [
            *seed_packings,
            *(self.founder(index) for index in range(len(seed_packings), size)),
        ]
        by_cost = {self.cost(packing): packing for packing in population}
        min_bins = max(
            -(-self.lengths.sum() // self.capacity),
            np.sum(2 * self.lengths > self.capacity),
        )
        for _ in range(generations):
            costs = sorted(by_cost)[:size]
            if costs[0][0] == min_bins:
                break
            rank_a, rank_b, donor_rank = self.random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then more uneven loads, which are closer to emptying a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def founder(self, index: int) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, with noise in the sort order that grows with ``index``."""
        noisy_lengths = self.lengths * self.random.lognormal(
            0, 0.1 * index, len(self.lengths)
        )
        return self.best_fit(
            np.full(len(self.lengths), UNASSIGNED),
            np.argsort(-noisy_lengths, kind="stable"),
        )

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the bins that duplicate their items, and repack the displaced items.

        As a mutation, a few underfilled bins are also removed.
        """
        slack = self.capacity - self.fills(receiver)
        donor_slack = self.capacity - self.fills(donor)
        # Prefer donor bins that are nearly full and whose items are in underfilled bins in the receiver.
        scores = np.bincount(donor, slack[receiver]) / (1 + donor_slack)
        injected = np.isin(donor, self._choose(scores, _INJECTED_BINS))
        removed = np.append(receiver[injected], self._choose(slack**2, _DISSOLVED_BINS))
        child = np.where(
            injected,
            len(slack) + donor,
            np.where(np.isin(receiver, removed), UNASSIGNED, receiver),
        )
        child = self._traded_up(_compact_bin_ids(child))
        displaced = np.flatnonzero(child == UNASSIGNED)
        return self.best_fit(
            child, displaced[np.argsort(-self.lengths[displaced], kind="stable")]
        )

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in turn to the fullest bin that fits it, opening a new bin if none does."""
        slack = self.capacity - self.fills(packing)
        min_length = self.lengths[items].min(initial=self.capacity)
        usable = np.flatnonzero(slack >= min_length)
        open_bins = sorted(zip(slack[usable].tolist(), usable.tolist(), strict=True))
        num_bins = len(slack)
        bin_ids = []
        for length in self.lengths[items].tolist():
            if (index := bisect_left(open_bins, (length,))) < len(open_bins):
                remaining, bin_id = open_bins.pop(index)
            else:
                remaining = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            bin_ids.append(bin_id)
            if remaining - length >= min_length:
                insort(open_bins, (remaining - length, bin_id))
        packing[items] = bin_ids
        return packing

    def _traded_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap unassigned items with shorter packed ones, which reduces slack and leaves easier items to repack."""
        slack = np.append(self.capacity - self.fills(packing), 0)
        swappable = np.flatnonzero(slack[packing])
        bins = packing[swappable]
        lengths = self.lengths[swappable]
        for item in np.flatnonzero(packing == UNASSIGNED):
            while (
                swaps := np.flatnonzero(
                    ((gain := self.lengths[item] - lengths) > 0) & (gain <= slack[bins])
                )
            ).size:
                best = swaps[np.argmin(slack[bins[swaps]] - gain[swaps])]
                slack[bins[best]] -= gain[best]
                packing[item], packing[swappable[best]] = bins[best], UNASSIGNED
                lengths[best], swappable[best], item = (
                    self.lengths[item],
                    item,
                    swappable[best],
                )
        return packing

    def _choose(self, weights: np.ndarray, count: int) -> np.ndarray:
        """Draw a weighted sample of up to ``count`` indices without replacement."""
        return np.argsort(-weights / self.random.exponential(size=len(weights)))[:count]


def _compact_bin_ids(packing: np.ndarray) -> np.ndarray:
    is_used = np.bincount(packing + 1)[1:] > 0
    return np.append(np.cumsum(is_used) - 1, UNASSIGNED)[packing]
