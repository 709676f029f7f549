"""Patience diff of two sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Match = tuple[int, int]


def patience_matches(old: Sequence[int], new: Sequence[int]) -> list[Match]:
    """Return matching lines as (index in ``old``, index in ``new``), increasing in both.

    The common prefix and suffix are matched first. The longest increasing subsequence of lines that
    occur once on each side then provides anchors, and the gaps between them are aligned likewise.
    """
    matches: list[Match] = []
    gaps = [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start, new_start = old_start + 1, new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        anchors = _longest_increasing_subsequence(
            _find_anchors(old[old_start:old_end], new[new_start:new_end])
        )
        anchors = [(old_start + i, new_start + j) for i, j in anchors]
        matches += anchors
        for i, j in [*anchors, (old_end, new_end)] if anchors else []:
            if old_start < i and new_start < j:
                gaps.append((old_start, i, new_start, j))
            old_start, new_start = i + 1, j + 1
    return sorted(matches)


def find_common_blocks(old: Sequence[int], new: Sequence[int]) -> Iterator[list[int]]:
    """Yield the indices in ``new`` of each run of matching lines that is contiguous on both sides.

    A single diff cannot align moved or repeated blocks, so unmatched lines are diffed again.
    """
    old_lines = set(old)
    unmatched = [idx for idx, line in enumerate(new) if line in old_lines]
    while len({new[idx] for idx in unmatched}) > 1:
        matches = [
            (i, unmatched[j])
            for i, j in patience_matches(old, [new[idx] for idx in unmatched])
        ]
        block, prev_match = [], None
        for i, j in matches:
            if block and prev_match != (i - 1, j - 1):
                yield block
                block = []
            block.append(j)
            prev_match = i, j
        yield block
        matched = {j for _, j in matches}
        unmatched = [idx for idx in unmatched if idx not in matched]
        if len(matched) ** 2 < len(unmatched):
            break
    # Emit lines that are too scattered to align in runs as single-line blocks.
    yield from ([idx] for idx in unmatched)


def _find_anchors(old: Sequence[int], new: Sequence[int]) -> list[Match]:
    """Pair lines that occur once on each side, or all lines by occurrence number if none do."""
    old_indices = defaultdict(list)
    for idx, line in enumerate(old):
        old_indices[line].append(idx)
    new_counts: Counter[int] = Counter()
    pairs = []
    for idx, line in enumerate(new):
        if new_counts[line] < len(old_indices[line]):
            pairs.append((old_indices[line][new_counts[line]], idx))
        new_counts[line] += 1
    return [
        (i, j) for i, j in pairs if new_counts[new[j]] == len(old_indices[new[j]]) == 1
    ] or pairs


def _longest_increasing_subsequence(pairs: list[Match]) -> list[Match]:
    """Return the longest subsequence whose first elements increase, using patience sorting."""
    pile_tops: list[int] = []
    piles: list[tuple | None] = [None]
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[0])
        pile_tops[pile_idx : pile_idx + 1] = [pair[0]]
        piles[pile_idx + 1 : pile_idx + 2] = [(pair, piles[pile_idx])]
    subsequence, node = [], piles[-1]
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
