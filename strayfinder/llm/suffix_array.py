"""Build suffix and LCP arrays for a shard of bytes, and merge shards by binary search."""

from __future__ import annotations

import numpy as np

from strayfinder.llm.batches import run_offsets
from strayfinder.llm.words import read_uint64_windows

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_LENGTH = 32


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Uses the prefix doubling algorithm of Larsson and Sadakane (2007). A suffix's rank is the start
    of its group of tied suffixes. Each round sorts only the groups that are still tied, by the rank
    of a later suffix, which doubles the length of the sorted prefix.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard has at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.empty(size, np.int32)
    rank = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    tied = np.arange(size, dtype=np.int32)
    prefixes = (
        read_uint64_windows(data)[:-1].byteswap() >> 64 - 8 * _INITIAL_PREFIX_BYTES
    ).view(np.int64)
    keys = prefixes << 3 | np.minimum(size - suffixes, _INITIAL_PREFIX_BYTES)
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(tied):
        keys = (keys << _POSITION_BITS | suffixes).view(np.uint64)
        keys.sort()
        suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        suffix_array[tied] = suffixes
        if prefix_length >= depth:
            break
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) > MAX_SHARD_BYTES
        group_ranks = np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        rank[suffixes] = group_ranks
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes = suffixes[unresolved]
        tied = tied[unresolved]
        step = min(prefix_length, depth - prefix_length)
        keys = group_ranks[unresolved].astype(np.int64) << _POSITION_BITS | rank.take(
            suffixes + step, mode="clip"
        )
        prefix_length += step
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor.

    Lengths are capped at ``depth``. Uses the algorithm of Kasai et al. (2001): in text order, the
    LCP drops by at most one per position, so each comparison resumes from there. The text is split
    into short lanes that advance in lockstep to vectorize the scan.
    """
    size = len(data)
    uint64_windows = read_uint64_windows(data).copy()
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lane_lcp = expected_pos = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        pos = np.arange(step, size, _LANE_LENGTH)
        pred_pos = predecessors[step::_LANE_LENGTH].copy()
        lane_lcp = lane_lcp[: len(pos)]
        expected_pos = expected_pos[: len(pos)]
        # Suffixes tied at full depth are unordered, so reuse their LCP only if the same pair continues.
        length = np.maximum(lane_lcp - 1, 0) * (
            (lane_lcp < depth) | (pred_pos == expected_pos)
        )
        limit = np.minimum(size - np.maximum(pos, pred_pos), depth)
        active = np.flatnonzero(length < limit)
        while len(active):
            n_matched = length[active]
            diff_bits = (
                uint64_windows[pos[active] + n_matched]
                ^ uint64_windows[pred_pos[active] + n_matched]
            )
            n_matched += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            length[active] = n_matched
            active = active[(diff_bits == 0) & (n_matched < limit[active])]
        lane_lcp = np.minimum(length, limit)
        expected_pos = pred_pos + 1
        lcp[step::_LANE_LENGTH] = lane_lcp
    return lcp[suffix_array]


class MergedShards:
    """A sorted index of the distinct fixed-length windows seen so far and their minimum ranks."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._strings = np.empty(0, f"S{length}")
        self._ranks = np.empty(0, np.int64)

    def add(
        self, data: np.ndarray, starts: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Merge in a shard and return a mask of its windows that also occur at a lower rank.

        The windows begin at ``starts``. Shards must be added in rank order.
        """
        suffix_array = build_suffix_array(data, self._length)
        group_ids = np.cumsum(
            build_lcp_array(data, suffix_array, self._length) < self._length
        )
        window_idx = np.full(len(data), -1, np.int32)
        window_idx[starts] = np.arange(len(starts))
        window_idx = window_idx[suffix_array]
        is_window = window_idx >= 0
        order = window_idx[is_window]
        runs = run_offsets(group_ids[is_window])
        min_ranks = np.minimum.reduceat(ranks[order], runs[:-1])

        windows = np.ndarray(
            len(data) - self._length + 1, self._strings.dtype, data, strides=1
        )
        min_ranks = self._merge(windows[starts[order[runs[:-1]]]], min_ranks)
        is_repeated = np.empty(len(starts), bool)
        is_repeated[order] = ranks[order] > np.repeat(min_ranks, np.diff(runs))
        return is_repeated

    def _merge(self, windows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Look up sorted windows by binary search, insert new ones and return the minimum ranks."""
        if not len(self._strings):
            self._strings, self._ranks = windows, ranks
            return ranks
        positions = np.searchsorted(self._strings, windows)
        is_new = self._strings.take(positions, mode="clip") != windows
        min_ranks = np.where(is_new, ranks, self._ranks.take(positions, mode="clip"))
        self._strings = np.insert(self._strings, positions[is_new], windows[is_new])
        self._ranks = np.insert(self._ranks, positions[is_new], ranks[is_new])
        return min_ranks
