"""Single-island evolution for the bin packing grouping genetic algorithm (Falkenauer, 1996).

Each gene is a whole bin. Items of equal length are interchangeable, so a bin is a tuple of item
lengths and a packing maps each bin type to its count. The size of a packing therefore depends on
the bin capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

Bin = tuple[int, ...]
Packing = Counter[Bin]

_POPULATION = 8
_CROSSOVER_BIN_TYPES = 24
_MUTATION_BIN_TYPES = 24
# Plain best fit creates at most four bin types per length, so some packing always meets this limit.
_BIN_TYPES_PER_LENGTH = 8


def pack_best_fit(
    packing: Mapping[Bin, int], unpacked: Mapping[int, int], capacity: int
) -> Packing:
    """Add the unpacked items to a packing using best-fit decreasing."""
    bins_by_free_space: dict[int, list[tuple[Bin, int]]] = defaultdict(list)
    free_space_keys: list[int] = []

    def add_bins(lengths: Bin, count: int) -> None:
        free_space = capacity - sum(lengths)
        if not bins_by_free_space[free_space]:
            insort(free_space_keys, free_space)
        bins_by_free_space[free_space].append((lengths, count))

    for lengths, count in packing.items():
        add_bins(lengths, count)
    for length, remaining in sorted(unpacked.items(), reverse=True):
        while remaining:
            free_space, lengths, count = capacity, (), remaining
            if (idx := bisect_left(free_space_keys, length)) < len(free_space_keys):
                free_space = free_space_keys[idx]
                lengths, count = bins_by_free_space[free_space].pop()
                if not bins_by_free_space[free_space]:
                    del free_space_keys[idx]
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(count, remaining // items_per_bin)
            add_bins(_make_bin(lengths + (length,) * items_per_bin), bins_used)
            if lengths and count > bins_used:
                add_bins(lengths, count - bins_used)
            remaining -= items_per_bin * bins_used

    result: Packing = Counter()
    for bins in bins_by_free_space.values():
        for lengths, count in bins:
            result[lengths] += count
    return result


class Island:
    """A population of candidate packings for ``demand``, which maps item length to item count."""

    def __init__(self, demand: Mapping[int, int], capacity: int, seed: Iterable[int]):
        self._demand = dict(sorted(demand.items()))
        self._capacity = capacity
        self._random = np.random.default_rng(list(seed))

    @property
    def fewest_bins(self) -> int:
        """Lower bound on the bin count, from total tokens and items larger than half a bin."""
        total_tokens = sum(length * count for length, count in self._demand.items())
        num_large_items = sum(
            count
            for length, count in self._demand.items()
            if 2 * length > self._capacity
        )
        return max(-(-total_tokens // self._capacity), num_large_items)

    def cost(self, packing: Packing) -> tuple[int, float]:
        """Return the cost to minimise: bin count, then the negated sum of squared fill ratios.

        The second term favours emptying the least-filled bins.
        """
        squared_fill_sum = sum(
            count * sum(lengths) ** 2 for lengths, count in packing.items()
        )
        return packing.total(), -squared_fill_sum / self._capacity**2

    def founders(self) -> list[Packing]:
        """Build the initial population from a best-fit baseline and randomised packings.

        Including the baseline guarantees that the result is never worse than best fit.
        """
        baseline = pack_best_fit({}, self._demand, self._capacity)
        return [
            baseline,
            *(self._regroup(Counter(), self._demand) for _ in range(_POPULATION - 1)),
        ]

    def evolve(self, population: list[Packing], generations: int) -> list[Packing]:
        """Evolve the population and return it sorted by ascending cost.

        Each generation picks two parents by tournament selection, then adds their child and a
        mutated copy of it.
        """
        packings_by_cost: dict[tuple[int, float], Packing] = {}

        def add_candidate(packing: Packing) -> None:
            if len(packing) <= _BIN_TYPES_PER_LENGTH * self._capacity:
                packings_by_cost[self.cost(packing)] = packing
            if len(packings_by_cost) > _POPULATION:
                del packings_by_cost[max(packings_by_cost)]

        for packing in population:
            add_candidate(packing)
        for _ in range(generations):
            costs = sorted(packings_by_cost)
            if costs[0][0] == self.fewest_bins:
                break
            receiver_idx, donor_idx = self._random.integers(
                len(costs), size=(2, 2)
            ).min(axis=1)
            add_candidate(
                child := self.crossover(
                    packings_by_cost[costs[receiver_idx]],
                    packings_by_cost[costs[donor_idx]],
                )
            )
            add_candidate(self.mutate(child))
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)]

    def crossover(self, receiver: Packing, donor: Packing) -> Packing:
        """Create a child by injecting some of the donor's fullest bins intact into the receiver.

        Receiver bins that would duplicate items are removed, emptiest first, and their remaining
        items are reinserted using best fit.
        """
        donor_bins = sorted(self._shuffled(donor), key=sum, reverse=True)
        injected_bins = donor_bins[: self._random.integers(1, _CROSSOVER_BIN_TYPES + 1)]
        candidate_bins = [(lengths, donor[lengths]) for lengths in injected_bins]
        candidate_bins += sorted(
            receiver.items(), key=lambda gene: sum(gene[0]), reverse=True
        )

        child: Packing = Counter()
        available = dict(self._demand)
        for lengths, count in candidate_bins:
            if count := min(
                count, *[available[size] // lengths.count(size) for size in lengths]
            ):
                child[lengths] += count
                for length in lengths:
                    available[length] -= count
        return pack_best_fit(child, available, self._capacity)

    def mutate(self, packing: Packing) -> Packing:
        """Remove the emptiest bins and some random bins, then repack their items."""
        bin_types = self._shuffled(packing)
        num_emptiest, num_random = self._random.integers(
            1, _MUTATION_BIN_TYPES + 1, size=2
        )
        retained_bins = packing.copy()
        unpacked = Counter()
        for lengths in [
            *sorted(bin_types, key=sum)[:num_emptiest],
            *bin_types[:num_random],
        ]:
            count = retained_bins.pop(lengths, 0)
            for length in lengths:
                unpacked[length] += count
        return self._regroup(retained_bins, unpacked)

    def _regroup(self, packing: Packing, unpacked: Mapping[int, int]) -> Packing:
        """Build full bins from the unpacked items, longest first, then pack the rest with best fit."""
        available = np.zeros(self._capacity + 1, np.int64)
        remaining = {}
        available[list(unpacked)] = list(unpacked.values())
        for length in sorted(unpacked, reverse=True):
            while available[length] and (
                lengths := self._full_bin(length, available.copy())
            ):
                count = int(
                    min(available[size] // lengths.count(size) for size in set(lengths))
                )
                packing[lengths] += count
                np.subtract.at(available, list(lengths), count)
            remaining[length], available[length] = int(available[length]), 0
        return pack_best_fit(packing, remaining, self._capacity)

    def _full_bin(self, length: int, available: np.ndarray) -> Bin | None:
        """Try to fill a bin exactly, starting from an item of ``length``.

        Adds random items until one or two more complete the bin. Returns None if nothing else fits.
        """
        lengths, free_space = [], self._capacity
        while True:
            lengths.append(length)
            available[length] -= 1
            if not (free_space := free_space - length):
                return _make_bin(lengths)
            if available[free_space]:
                length = free_space
                continue
            pair_counts = np.minimum(
                available[: free_space + 1], available[free_space::-1]
            )
            pair_counts[free_space // 2] //= 2 - free_space % 2
            cum_weights = np.cumsum(
                pair_counts if pair_counts.any() else available[:free_space]
            )
            if not cum_weights[-1]:
                return None
            length = int(
                np.searchsorted(
                    cum_weights, self._random.integers(cum_weights[-1]), side="right"
                )
            )

    def _shuffled(self, packing: Packing) -> list[Bin]:
        bin_types = list(packing)
        self._random.shuffle(bin_types)
        return bin_types


def _make_bin(lengths: Iterable[int]) -> Bin:
    return tuple(sorted(lengths, reverse=True))
