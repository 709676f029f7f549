"""Banded edit distance between two sequences of words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

_INITIAL_BAND_WIDTH = 512


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most ``max_distance``."""
    if abs(len(first) - len(second)) > max_distance:
        return False
    first, second = _strip_common_prefix(first, second)
    first, second = (
        trimmed.tolist() for trimmed in _strip_common_prefix(first[::-1], second[::-1])
    )
    if (
        max(len(first), len(second)) - (Counter(first) & Counter(second)).total()
        > max_distance
    ):
        return False
    band_width = _INITIAL_BAND_WIDTH
    while band_width < max_distance:
        if banded_edit_distance(first, second, band_width) <= band_width:
            return True
        band_width *= 8
    return banded_edit_distance(first, second, max_distance) <= max_distance


def _strip_common_prefix(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(first), len(second))
    prefix_length = np.append(first[:min_length] != second[:min_length], True).argmax()
    return first[prefix_length:], second[prefix_length:]


def banded_edit_distance(
    first: Sequence[int], second: Sequence[int], max_distance: int
) -> int:
    """Return the edit distance, capped at ``max_distance + 1``.

    An alignment that costs at most ``max_distance`` stays within ``max_distance + 1`` diagonals
    (Ukkonen, 1985). Each column of that band is encoded as bit vectors of its positive and negative
    vertical deltas, and computed with bit-parallel operations (Hyyrö, 2003).
    """
    shorter, longer = sorted((first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return max_distance + 1
    upper_width = (max_distance - distance) // 2
    lower_width = distance + upper_width
    new_row_bit = 1 << (upper_width + lower_width)
    final_diagonal_bit = 1 << (upper_width + distance)
    band_mask = 2 * new_row_bit - 1
    vertical_pos = band_mask >> upper_width << upper_width
    vertical_neg = 0

    # For each word of the longer sequence: the column where it last entered the band, and its row bitmask.
    word_masks: dict[int, tuple[int, int]] = {}
    for column in range(-lower_width, len(shorter)):
        if column + lower_width < len(longer):
            word = longer[column + lower_width]
            last_column, bits = word_masks.get(word, (column, 0))
            word_masks[word] = column, bits >> (column - last_column) | new_row_bit
        if column < 0:
            continue
        last_column, bits = word_masks.get(shorter[column], (column, 0))
        match_mask = bits >> (column - last_column)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & final_diagonal_bit:
            distance += 1
            if distance > max_distance:
                break
        horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
        shifted = diagonal_zero >> 1
        vertical_pos = (diagonal_zero & vertical_pos) | (
            band_mask ^ (shifted | horizontal_pos)
        )
        vertical_neg = shifted & horizontal_pos
    return distance
