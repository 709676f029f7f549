"""Order MinHash sketches (Marçais et al., 2019) over the word k-mers of a chunk of texts.

Each k-mer is labelled with its occurrence number. A sketch takes the few with the smallest hashes
and keeps them in text order. Two sketches match only if the texts share those k-mers in the same
order, so the match probability reflects edit similarity and not just shared vocabulary.
"""

from __future__ import annotations

import numpy as np

from strayfinder.llm.batches import segment_ids, concat_ranges, run_offsets
from strayfinder.llm.words import GOLDEN_GAMMA, mix64

_KMER_BATCH_SIZE = 1024


def label_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rehash each k-mer with its occurrence number to distinguish repeats within a text."""
    keys = kmers + segment_ids(offsets).view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind="stable")
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = concat_ranges(1, np.diff(run_offsets(keys[order])))
    return mix64(kmers + occurrence * GOLDEN_GAMMA)


def min_hash_positions(
    labelled: np.ndarray, offsets: np.ndarray, n_sketches: int, n_samples: int
) -> np.ndarray:
    """Return the positions of the ``n_samples`` smallest k-mer hashes per text and hash function.

    Positions are in ascending hash order. A text with too few k-mers is padded by repeating the
    last entry, and texts without k-mers are skipped.
    """
    multipliers = (
        mix64(np.arange(1, n_sketches + 1, dtype=np.uint64) * GOLDEN_GAMMA)[:, None] | 1
    )
    # Multiplication keeps the hash in the high 32 bits, leaving the low 32 bits for the position.
    high_bits = labelled >> 32 << 32
    positions = np.arange(len(labelled), dtype=np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_keys = np.empty((len(non_empty), n_sketches, n_samples), np.uint64)
    for text_keys, start, end in zip(
        min_keys, offsets[non_empty].tolist(), offsets[non_empty + 1].tolist()
    ):
        candidates = []
        for batch_start in range(start, end, _KMER_BATCH_SIZE):
            batch_slice = slice(batch_start, min(batch_start + _KMER_BATCH_SIZE, end))
            keys = high_bits[batch_slice] * multipliers
            keys |= positions[batch_slice]
            if keys.shape[1] > n_samples:
                keys.partition(n_samples - 1)
            candidates.append(keys[:, :n_samples].copy())
        text_keys[:] = np.sort(np.hstack(candidates)).take(
            range(n_samples), axis=1, mode="clip"
        )
    return min_keys.astype(np.uint32)


def sketch_hashes(labelled: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Combine the sampled k-mers, in text order, into one hash per text and hash function."""
    hashes = np.arange(positions.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    for position in np.moveaxis(np.sort(positions), 2, 0):
        hashes = mix64(hashes + labelled[position])
    return hashes
