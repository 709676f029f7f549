"""Compact fingerprints for estimating the Jaccard similarity of two texts.

Uses one-permutation MinHash (Li, Owen and Zhang, 2012) with optimal densification
(Shrivastava, 2017), storing only the low bits of each bin (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from strayfinder.llm.batches import flatten_bytes, segment_ids, to_binary
from strayfinder.llm.corpus import chunked_udf
from strayfinder.llm.words import GOLDEN_GAMMA, mix64, hash_shingles, split_words

_CHUNK_BYTES = 1 << 20
_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class FingerprintConfig:
    """Shingle size, bin count and bits per bin. Comparing fingerprints requires equal configs."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bins) < 1
            or self.bins % 8
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "a layout needs words, a multiple of 8 bins, and 1 to 8 bits"
            )

    @property
    def n_bytes(self) -> int:
        return self.bins * self.bits // 8


def add_fingerprints(
    docs: DataFrame, config: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Add the :func:`fingerprint` of each document.

    Duplicate rows get the same fingerprint, empty input gives no rows, and an existing
    ``fingerprint`` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint("text", config))


def fingerprint(
    text: Column | str, config: FingerprintConfig = FingerprintConfig()
) -> Column:
    """Return the binary MinHash fingerprint of a text's full set of word shingles.

    ASCII case, punctuation and whitespace are ignored. A text shorter than a shingle counts as one
    shingle. Null, empty and wordless texts share one fingerprint, which is unlike any other.
    """
    sort_keys = mix64(np.arange(1, config.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    probes = (
        sort_keys.reshape(config.bins, -1)
        .argsort(axis=0)
        .astype(np.min_scalar_type(config.bins))
    )
    return chunked_udf(
        lambda texts: _compute_fingerprints(texts, config, probes),
        "binary",
        _CHUNK_BYTES,
    )(text)


def estimate_jaccard(
    first: Column | str,
    second: Column | str,
    config: FingerprintConfig = FingerprintConfig(),
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null.

    The estimate corrects for unrelated bins colliding with probability ``1 / 2 ** bits``.
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        zeros = bytes(config.n_bytes)
        diff_bits = (
            flatten_bytes(left.fill_null(zeros))[0]
            ^ flatten_bytes(right.fill_null(zeros))[0]
        )
        planes = diff_bits.reshape(len(left), config.bits, config.bins // 8)
        mismatch_rate = np.unpackbits(
            np.bitwise_or.reduce(planes, axis=1), axis=1
        ).mean(axis=1)
        is_null = np.asarray(left.is_null()) | np.asarray(right.is_null())
        return pa.array(
            np.maximum(1 - mismatch_rate / (1 - 0.5**config.bits), 0), mask=is_null
        )

    return arrow_udf(compare, "double")(first, second)


def _compute_fingerprints(
    texts: pa.Array, config: FingerprintConfig, probes: np.ndarray
) -> pa.Array:
    words = split_words(texts)
    hashes, offsets = hash_shingles(words.hashes(), words.bounds, config.shingle_words)
    bins = (((hashes >> 32) * config.bins) >> 32).view(np.int64)
    minima = np.full(len(texts) * config.bins, _EMPTY_BIN, np.uint64)
    np.minimum.at(minima, segment_ids(offsets) * config.bins + bins, hashes)
    dense = _densify(minima.reshape(len(texts), config.bins), probes)
    # Rehash with a per-bin salt so that bins densified from the same value collide independently.
    low_bits = mix64(
        dense + np.arange(config.bins, dtype=np.uint64) * GOLDEN_GAMMA
    ).astype(np.uint8)
    planes = (
        low_bits[:, None, :] >> np.arange(config.bits, dtype=np.uint8)[:, None]
    ) & 1
    return to_binary(np.packbits(planes), np.arange(len(texts) + 1) * config.n_bytes)


def _densify(minima: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its own random probe sequence."""
    dense = minima.copy()
    is_filled = minima != _EMPTY_BIN
    text_idx, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe in probes:
        if not len(text_idx):
            break
        source_bins = probe[empty_bins]
        found = is_filled[text_idx, source_bins]
        dense[text_idx[found], empty_bins[found]] = minima[
            text_idx[found], source_bins[found]
        ]
        text_idx = text_idx[~found]
        empty_bins = empty_bins[~found]
    return dense
