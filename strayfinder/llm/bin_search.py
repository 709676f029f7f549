"""Bin packing for one bounded group of lengths: best-fit decreasing, improved by local search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

SubsetsBySize = dict[int, tuple[int, ...]]


class _SizeIndex:
    """Bin ids bucketed by size. A bitmask of non-empty buckets finds the nearest in one step."""

    def __init__(self) -> None:
        self._shelves: dict[int, dict[int, None]] = defaultdict(dict)
        self._stocked = 0

    def add(self, size: int, bin_id: int) -> None:
        self._shelves[size][bin_id] = None
        self._stocked |= 1 << size

    def take(self, size: int, bin_id: int | None = None) -> int:
        """Remove and return ``bin_id``, defaulting to the most recently added id of this size."""
        bucket = self._shelves[size]
        if bin_id is None or bin_id == self.newest(size):
            bin_id, _ = bucket.popitem()
        else:
            del bucket[bin_id]
        if not bucket:
            self._stocked ^= 1 << size
        return bin_id

    def newest(self, size: int) -> int:
        return next(reversed(self._shelves[size]))

    def largest_up_to(self, size: int) -> int:
        """Return the largest indexed size that is at most ``size``, or -1."""
        return (self._stocked & ((2 << size) - 1)).bit_length() - 1

    def smallest_from(self, size: int) -> int:
        """Return the smallest indexed size that is at least ``size``, or -1."""
        mask = self._stocked >> size << size
        return (mask & -mask).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items longest first into the fullest bin that fits; return each bin's item indices."""
    bins: list[list[int]] = []
    by_free_space = _SizeIndex()
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space = by_free_space.smallest_from(lengths[item])
        if free_space < 0:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = by_free_space.take(free_space)
        bins[bin_id].append(item)
        by_free_space.add(free_space - lengths[item], bin_id)
    return bins


def improve_packing(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Swap items between underfull bins while doing so increases the sum of squared loads.

    This objective favors full and empty bins, concentrating free space in a few bins until they
    are empty. Each swap moves up to two items in each direction.
    """
    bins = [list(items) for items in bins]
    min_bins = -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _run_swap_pass(bins, lengths, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> bool:
    """Fill underfull bins, fullest first, by swapping with later bins. Return True on any swap."""
    loads = [sum(lengths[item] for item in items) for items in bins]
    candidates = _SizeIndex()
    pending = _SizeIndex()
    subsets = {}

    def index_bin(bin_id: int) -> None:
        pending.add(loads[bin_id], bin_id)
        subsets[bin_id] = _swappable_subsets(bins[bin_id], lengths)
        for size in subsets[bin_id]:
            candidates.add(size, bin_id)

    def unindex_bin(bin_id: int) -> SubsetsBySize:
        pending.take(loads[bin_id], bin_id)
        for size in subsets[bin_id]:
            candidates.take(size, bin_id)
        return subsets.pop(bin_id)

    # Candidates of equal size are chosen in LIFO order, so index the emptiest bins last.
    for bin_id in sorted(range(len(bins)), key=loads.__getitem__, reverse=True):
        if loads[bin_id] < capacity:
            index_bin(bin_id)

    swapped = False
    while (load := pending.largest_up_to(capacity)) > 0:
        target = pending.newest(load)
        target_subsets = unindex_bin(target)
        while swap := _find_best_swap(
            target_subsets, capacity - loads[target], candidates
        ):
            out_size, in_size = swap
            source = candidates.newest(in_size)
            incoming, outgoing = unindex_bin(source)[in_size], target_subsets[out_size]
            bins[target] = [
                *(item for item in bins[target] if item not in outgoing),
                *incoming,
            ]
            bins[source] = [
                *(item for item in bins[source] if item not in incoming),
                *outgoing,
            ]
            loads[target] += in_size - out_size
            loads[source] -= in_size - out_size
            index_bin(source)
            target_subsets = _swappable_subsets(bins[target], lengths)
            swapped = True
    return swapped


def _find_best_swap(
    subsets: SubsetsBySize, free_space: int, candidates: _SizeIndex
) -> tuple[int, int] | None:
    """Return the (outgoing, incoming) sizes that fill the most free space, or None if none help.

    Ties go to the largest subset, which leaves short items to fill other bins.
    """
    options = (
        (candidates.largest_up_to(out_size + free_space), out_size)
        for out_size in subsets
    )
    gain, out_size = max(
        (in_size - out_size, out_size) for in_size, out_size in options
    )
    return (out_size, out_size + gain) if gain > 0 else None


def _swappable_subsets(items: list[int], lengths: Sequence[int]) -> SubsetsBySize:
    """Return a bin's subsets of zero, one or two items, keyed by total size."""
    by_length = defaultdict(list)
    for item in items:
        by_length[lengths[item]].append(item)
    candidates = [item for group in by_length.values() for item in group[:2]]
    pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(candidates, 2)}
    return {0: ()} | pairs | {lengths[item]: (item,) for item in candidates}
