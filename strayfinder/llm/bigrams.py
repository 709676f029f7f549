"""Shuffle a corpus's (word, context) bigrams by word and count them.

Words are hash-partitioned into shards. Each chunk of text emits one payload of packed arrays per
shard, which is much cheaper than one row per token. To handle skew, a shard with a very frequent
word is salted into sub-partitions called lanes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strayfinder.llm.batches import (
    sizes_to_offsets,
    chunk_slices,
    find_sorted,
    flatten_bytes,
    coalesce_batches,
    group_batches,
    rechunk,
    run_offsets,
    sums,
    to_binary,
    to_lists,
)
from strayfinder.llm.corpus import map_batches, total_text_bytes
from strayfinder.llm.words import NON_SPACE, split_words

# Within a task, a bigram is packed into one int64 cell: word id in the high bits, context id below.
CELL_SHIFT = 32
TOKENS_PER_LANE = 3_000_000
CHUNK_BYTES = 4 << 20

_CELL_CONTEXT_MASK = (1 << CELL_SHIFT) - 1
_END_TOKEN_HASH = np.uint64(1)
_BYTES_PER_TOKEN = 6
_PAYLOAD_BYTES = 8 << 20


class TokenBatch(NamedTuple):
    """Token hashes, preceding-token hashes and per-text offsets for a batch of texts."""

    words: np.ndarray
    contexts: np.ndarray
    bounds: np.ndarray


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split each text on ASCII whitespace, lowercase A-Z and append an end token."""
    hashes, counts = [], []
    for chunk in chunk_slices(texts):
        words = split_words(texts[chunk], NON_SPACE)
        hashes.append(np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH))
        counts.append(np.diff(words.bounds) + 1)
    tokens = np.concatenate(hashes).view(np.int64)
    return TokenBatch(
        tokens, np.roll(tokens, 1), sizes_to_offsets(np.concatenate(counts))
    )


def find_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in a sorted array, or -1, searching once per distinct hash."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    # Searching in ascending order keeps most of the search path in the CPU cache.
    order = np.argsort(distinct)
    indices = np.empty(len(distinct), np.int64)
    indices[order] = find_sorted(sorted_hashes, distinct[order])
    return indices[encoded.indices.to_numpy()]


def estimate_num_shards(docs: DataFrame, tokens_per_lane: int) -> int:
    """Estimate the number of shards needed for about ``tokens_per_lane`` tokens in each."""
    return total_text_bytes(docs) // (_BYTES_PER_TOKEN * tokens_per_lane) + 1


def plan_lanes(docs: DataFrame, n_shards: int, tokens_per_lane: int) -> np.ndarray:
    """Return each shard's lane offsets, sized so no lane greatly exceeds ``tokens_per_lane``."""

    def count_shard_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, CHUNK_BYTES):
            yield np.unique(
                tokenize(batch["text"]).words % n_shards, return_counts=True
            )

    partial_counts = map_batches(
        docs.select("text"), "shard long, n long", count_shard_tokens
    )
    totals = partial_counts.groupBy("shard").agg(F.sum("n").alias("n")).toArrow()
    n_tokens = np.bincount(totals["shard"].to_numpy(), totals["n"].to_numpy(), n_shards)
    return sizes_to_offsets(
        np.maximum(np.rint(n_tokens / tokens_per_lane), 1).astype(np.int64)
    )


def assign_lanes(
    words: np.ndarray, salts: np.ndarray, lane_offsets: np.ndarray
) -> np.ndarray:
    """Assign each word to a lane within its shard, selected by its salt."""
    shards = words % (len(lane_offsets) - 1)
    first_lane = lane_offsets[shards]
    lanes = first_lane + salts % (lane_offsets[shards + 1] - first_lane)
    return lanes.astype(np.min_scalar_type(lane_offsets[-1]))


def run_length_encode_words(
    lanes: np.ndarray, words: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Run-length encode the words in each run of equal lanes, returning words and run lengths."""
    runs = run_offsets(lanes, words)
    offsets = run_offsets(lanes[runs[:-1]])
    return to_binary(words[runs[:-1]], offsets), to_binary(
        np.diff(runs).astype(np.int32), offsets
    )


def unpack_column(payloads: pa.RecordBatch, column: str, dtype: type) -> np.ndarray:
    """Decode one binary column of all payloads into a flat array of ``dtype``."""
    return flatten_bytes(payloads[column])[0].view(dtype)


def count_bigrams(docs: DataFrame, lane_offsets: np.ndarray) -> DataFrame:
    """Count how often each ``word`` follows each context, with one row per word and lane.

    ``once`` lists the contexts with a count of 1; ``contexts`` and ``counts`` hold the rest.
    ``is_whole`` is true when the word's shard has a single lane, so this is the word's only row.
    """
    offsets_bc = docs.sparkSession.sparkContext.broadcast(lane_offsets)

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, CHUNK_BYTES):
            tokens = tokenize(batch["text"])
            encoded = pa.array(tokens.words).dictionary_encode()
            word_ids = encoded.indices.to_numpy().astype(np.int64)
            cells = word_ids << CELL_SHIFT | np.roll(word_ids, 1)
            cells, counts = np.unique(cells, return_counts=True)
            hashes = encoded.dictionary.to_numpy()
            words, contexts = (
                hashes[cells >> CELL_SHIFT],
                hashes[cells & _CELL_CONTEXT_MASK],
            )
            lanes = assign_lanes(words, contexts, offsets_bc.value)
            order = np.argsort(lanes, kind="stable")
            lanes = lanes[order]
            offsets = run_offsets(lanes)
            packed = (
                to_binary(arr[order], offsets)
                for arr in (contexts, counts.astype(np.int32))
            )
            yield lanes[offsets[:-1]], *run_length_encode_words(
                lanes, words[order]
            ), *packed

    def merge_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        unsalted_lanes = set(
            offsets_bc.value[:-1][np.diff(offsets_bc.value) == 1].tolist()
        )
        return (
            _merge_bigram_counts(lane, unsalted_lanes)
            for lane in group_batches(batches, "lane")
        )

    schema = "lane long, words binary, runs binary, contexts binary, counts binary"
    payloads = map_batches(docs.select("text"), schema, build_payloads)
    return map_batches(
        payloads.repartition("lane").sortWithinPartitions("lane"),
        "word long, once array<long>, contexts array<long>, counts array<long>, is_whole boolean",
        merge_payloads,
    )


def _index_hashes(
    known: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append unseen hashes to ``known``; return that dictionary and each hash's index in it."""
    encoded = pa.array(np.concatenate([known, hashes])).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()[
        len(known) :
    ].astype(np.int64)


def _merge_bigram_counts(
    batches: Iterator[pa.RecordBatch], unsalted_lanes: set[int]
) -> tuple:
    """Merge one lane's payloads incrementally, so only distinct bigrams stay in memory."""
    vocabulary = contexts = cells = counts = np.empty(0, np.int64)
    for payloads in coalesce_batches(batches, _PAYLOAD_BYTES):
        vocabulary, word_ids = _index_hashes(
            vocabulary, unpack_column(payloads, "words", np.int64)
        )
        contexts, context_ids = _index_hashes(
            contexts, unpack_column(payloads, "contexts", np.int64)
        )
        word_ids = np.repeat(
            word_ids << CELL_SHIFT, unpack_column(payloads, "runs", np.int32)
        )
        cells = np.concatenate([cells, word_ids | context_ids])
        order = np.argsort(cells)
        cells = cells[order]
        counts = np.append(counts, unpack_column(payloads, "counts", np.int32))[order]
        runs = run_offsets(cells)
        cells = cells[runs[:-1]]
        counts = sums(counts, runs)

    word_starts = np.arange(len(vocabulary) + 1) << CELL_SHIFT
    singletons = cells[counts == 1]
    repeated = cells[counts > 1]
    offsets = np.searchsorted(repeated, word_starts)
    return (
        vocabulary,
        to_lists(
            contexts[singletons & _CELL_CONTEXT_MASK],
            np.searchsorted(singletons, word_starts),
        ),
        to_lists(contexts[repeated & _CELL_CONTEXT_MASK], offsets),
        to_lists(counts[counts > 1], offsets),
        np.full(len(vocabulary), payloads["lane"][0].as_py() in unsalted_lanes),
    )
