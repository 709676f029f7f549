"""Split batches of texts into words, and hash words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strayfinder.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    extract_substrings,
    sums,
)

# Lookup tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
WORDS_AND_MARKS = bytes(a + b for a, b in zip(ALPHANUMERIC, NON_SPACE))

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``j`` begins at word ``bounds[j]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        return extract_substrings(self.data, self.starts[indices], self.ends[indices])


def split_words(
    texts: pa.Array, class_table: bytes = ALPHANUMERIC, lower: bool = True
) -> Words:
    """Split texts into words using a byte class table. ``lower`` only affects ASCII letters."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    classes = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    in_word = classes != 0
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    normalized = np.frombuffer(raw.lower(), np.uint8) if lower else data
    return Words(normalized, starts, ends, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents."""
    uint64_windows = read_uint64_windows(data)
    lengths = ends - starts
    hashes = mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, counts)
    offsets = concat_ranges(1, counts) << 3
    tail_blocks = (
        uint64_windows[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += sums(
        mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(counts),
    )
    return mix64(hashes + lengths.astype(np.uint64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` words, indexed by its first word, ignoring text boundaries."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return ngrams


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, and per-text offsets into them.

    A non-empty text with fewer than ``size`` words yields a single shingle.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - size + 1, lengths > 0)
    ngrams = gram_hashes(np.concatenate([hashes, np.zeros(size, np.uint64)]), size)
    for text_idx in np.flatnonzero((lengths > 0) & (lengths < size)):
        start, end = offsets[text_idx : text_idx + 2]
        ngrams[start] = gram_hashes(hashes[start:end], end - start)[0]
    return mix64(ngrams[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)
