"""Find candidate text pairs within each group by prefix filtering (Chaudhuri et al., 2006).

Words are sorted in a global order. A text's prefix is its first words in that order: as many as a
similar text may lack, plus a few more. The first few words shared by two similar texts therefore
appear in both prefixes. Any order finds all similar pairs, but putting rare words first reduces
false positives, so approximate frequencies from hash bins are sufficient.

Words are hashed with their group and occurrence number, so repeats within a text are distinct.
Entries are packed into binary payloads and shuffled by lane, a logical partition. The number of
lanes scales with the input size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from strayfinder.llm.batches import (
    flatten_bytes,
    coalesce_batches,
    group_batches,
    segment_ids,
    concat_ranges,
    rechunk,
    run_offsets,
    to_binary,
)
from strayfinder.llm.corpus import map_batches
from strayfinder.llm.order_minhash import label_occurrences
from strayfinder.llm.words import mix64

# Number of words two prefixes must share. Affects pruning only, not the final matches.
_MIN_PREFIX_MATCHES = 3
_NUM_COUNT_BINS = 1 << 21
_LANE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 20

_COUNT_DTYPE = np.dtype([("bin", np.int32), ("n", np.int32)])
_WORD_DTYPE = np.dtype(
    [(name, np.int64) for name in ("word", "main", "node", "root", "needed", "left")]
)
_VOTE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("main", "node", "partner", "quorum")]
)
_PAYLOAD_SCHEMA = "lane long, entries binary"


def find_prefix_filter_pairs(
    texts: DataFrame,
    min_overlap_fn: Callable[[np.ndarray], np.ndarray],
    max_postings: int,
) -> DataFrame:
    """Return candidate (``node``, ``partner``) pairs in one ``main`` group with different roots.

    ``min_overlap_fn`` maps the longer text's length to the number of words similar texts must
    share. A word in more than ``max_postings`` prefixes emits a self-pair for each of those texts
    instead. Two similar texts are thus either paired, or both self-paired for the caller to compare.
    """
    spark = texts.sparkSession
    texts = texts.select("main", "node", "root", "words")
    n_bytes = texts.agg(F.sum(length("words"))).first()[0] or 0
    n_lanes = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) + n_bytes // _LANE_BYTES
    )
    frequencies_bc = spark.sparkContext.broadcast(
        _estimate_word_frequencies(texts, n_lanes)
    )

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, _CHUNK_BYTES, "words"):
            words, offsets = _hash_word_occurrences(batch)
            text_idx, lengths = segment_ids(offsets), np.diff(offsets)
            words = words[
                np.lexsort(
                    (words, frequencies_bc.value[words % _NUM_COUNT_BINS], text_idx)
                )
            ]
            min_overlap = min_overlap_fn(lengths)[text_idx]
            remaining = lengths[text_idx] - concat_ranges(0, lengths)
            mask = remaining + _MIN_PREFIX_MATCHES > min_overlap
            ids = (
                batch[name].to_numpy()[text_idx[mask]]
                for name in ("main", "node", "root")
            )
            yield _pack_payloads(
                words[mask] % n_lanes,
                _WORD_DTYPE,
                words[mask],
                *ids,
                min_overlap[mask],
                remaining[mask],
            )

    def pack_votes(left: np.ndarray, right: np.ndarray, min_votes: np.ndarray) -> tuple:
        node, partner = np.sort([left["node"], right["node"]], axis=0)
        lanes = (
            mix64(mix64(node.view(np.uint64)) + partner.view(np.uint64)).view(np.int64)
            % n_lanes
        )
        return _pack_payloads(
            lanes, _VOTE_DTYPE, left["main"], node, partner, min_votes
        )

    def generate_pairs(chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
        postings = np.empty(0, _WORD_DTYPE)
        frequent_words = np.empty(0, np.int64)
        for entries in chunks:
            postings = np.concatenate([postings, entries])
            words, counts = np.unique(postings["word"], return_counts=True)
            frequent_words = np.union1d(frequent_words, words[counts > max_postings])
            is_frequent = np.isin(postings["word"], frequent_words)
            frequent_postings = postings[is_frequent]
            postings = postings[~is_frequent]
            yield pack_votes(
                frequent_postings,
                frequent_postings,
                np.ones(len(frequent_postings), np.int64),
            )
        postings = postings[np.argsort(postings["word"])]
        offsets = run_offsets(postings["word"])
        n_preceding = concat_ranges(0, np.diff(offsets))
        left = postings.repeat(n_preceding)
        right = postings[concat_ranges(offsets[segment_ids(offsets)], n_preceding)]
        min_overlap = np.maximum(left["needed"], right["needed"])
        mask = (
            np.minimum(left["left"], right["left"]) + _MIN_PREFIX_MATCHES > min_overlap
        )
        mask &= left["root"] != right["root"]
        yield pack_votes(
            left[mask], right[mask], min_overlap[mask].clip(max=_MIN_PREFIX_MATCHES)
        )

    def filter_by_vote_count(chunks: Iterator[np.ndarray]) -> Iterator[list]:
        votes = np.concatenate(list(chunks))
        votes = votes[np.lexsort([votes[name] for name in _VOTE_DTYPE.names])]
        offsets = run_offsets(*(votes[name] for name in _VOTE_DTYPE.names))
        pairs = votes[offsets[:-1]]
        yield [
            pairs[name][np.diff(offsets) >= pairs["quorum"]]
            for name in _VOTE_DTYPE.names[:3]
        ]

    vote_payloads = _map_lanes(
        map_batches(texts, _PAYLOAD_SCHEMA, emit_prefixes),
        _WORD_DTYPE,
        _PAYLOAD_SCHEMA,
        generate_pairs,
    )
    return _map_lanes(
        vote_payloads,
        _VOTE_DTYPE,
        "main long, node long, partner long",
        filter_by_vote_count,
    )


def _hash_word_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each (word, occurrence number, group) and the offsets of each text."""
    packed, byte_offsets = flatten_bytes(batch["words"])
    word_hashes = label_occurrences(
        packed.view(np.uint32).astype(np.uint64), byte_offsets // 4
    )
    group_hashes = mix64(batch["main"].to_numpy().view(np.uint64))[
        segment_ids(byte_offsets // 4)
    ]
    return (word_hashes + group_hashes).view(np.int64), byte_offsets // 4


def _estimate_word_frequencies(texts: DataFrame, n_lanes: int) -> np.ndarray:
    """Return the log-scaled word count of each hash bin, quantized to one byte."""
    bins_per_lane = -(-_NUM_COUNT_BINS // n_lanes)

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, _CHUNK_BYTES, "words"):
            bins, counts = np.unique(
                _hash_word_occurrences(batch)[0] % _NUM_COUNT_BINS, return_counts=True
            )
            yield _pack_payloads(bins // bins_per_lane, _COUNT_DTYPE, bins, counts)

    def merge_counts(chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
        totals = np.ones(bins_per_lane)
        for entries in chunks:
            totals += np.bincount(
                entries["bin"] % bins_per_lane, entries["n"], bins_per_lane
            )
        yield [int(entries["bin"][0]) // bins_per_lane], [
            (6 * np.log2(totals)).astype(np.uint8).tobytes()
        ]

    log_counts = np.zeros((n_lanes, bins_per_lane), np.uint8)
    for row in _map_lanes(
        map_batches(texts, _PAYLOAD_SCHEMA, emit_partial_counts),
        _COUNT_DTYPE,
        _PAYLOAD_SCHEMA,
        merge_counts,
    ).collect():
        log_counts[row.lane] = np.frombuffer(row.entries, np.uint8)
    return log_counts.ravel()


def _pack_payloads(
    lanes: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the id of each non-empty lane and its entries packed into one binary payload."""
    order = np.argsort(lanes)
    entries = np.asarray(np.rec.fromarrays(fields, dtype))[order]
    offsets = run_offsets(lanes[order])
    return lanes[order[offsets[:-1]]], to_binary(
        entries.view(np.uint8), offsets * dtype.itemsize
    )


def _map_lanes(
    payloads: DataFrame,
    dtype: np.dtype,
    schema: str,
    func: Callable[[Iterator[np.ndarray]], Iterator],
) -> DataFrame:
    """Repartition payloads by lane and call ``func`` on an iterator of each lane's entry chunks."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        for lane_batches in group_batches(batches, "lane"):
            chunks = coalesce_batches(lane_batches, _CHUNK_BYTES)
            yield from func(
                flatten_bytes(chunk["entries"])[0].view(dtype) for chunk in chunks
            )

    return map_batches(
        payloads.repartition("lane").sortWithinPartitions("lane"),
        schema,
        process_partition,
    )
