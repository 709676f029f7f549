"""Remove long byte substrings that also occur in an earlier document, using suffix arrays.

Sharding by position would require searching every shard against every other, so the data is
partitioned by content instead. A window is a substring of the minimum match length. Its anchor is
its minimizer: the minimum hash among its substrings of about half its length, so equal windows have
equal anchors. A piece is a span of text whose windows share an anchor.

1. Count the anchors. A piece whose anchor occurs in no other text cannot match and is skipped.
2. Partition the remaining pieces into buckets by anchor, and split each bucket into shards.
3. Find each shard's duplicate windows with its suffix and LCP arrays. The windows come out sorted
   and are merged with those of the bucket's earlier shards by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from strayfinder.llm.batches import (
    sizes_to_offsets,
    chunk_slices,
    find_sorted,
    flatten_bytes,
    group_batches,
    segment_ids,
    concat_ranges,
    rechunk,
    run_offsets,
    extract_substrings,
    sums,
    to_binary,
    to_lists,
)
from strayfinder.llm.corpus import (
    add_batch_columns,
    ddl_to_arrow_schema,
    attach,
    map_batches,
    rank,
    text_digest,
)
from strayfinder.llm.staging import stage
from strayfinder.llm.suffix_array import MAX_SHARD_BYTES, MergedShards
from strayfinder.llm.words import GOLDEN_GAMMA, read_uint64_windows, hash_spans, mix64

MIN_MATCH_BYTES = 50
SHARD_BYTES = 1 << 18
# Anchors shared by more texts than this are hot. Their windows are bucketed one by one to avoid skew.
HOT_ANCHOR_TEXTS = 10_000

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_COUNTER = 3
_SHARDS_PER_BUCKET = 4
_MAX_PIECE_STRINGS = 4096
_PIECE_BATCH_SIZE = 4096

_SHARED_ANCHORS_SCHEMA = "block long, tags binary, hot binary"
_PIECES_SCHEMA = "bucket long, text_no long, rank long, start int, end int, text binary"
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: int, end: int>>, n_removed long, kept binary"
)


class _Pieces(NamedTuple):
    """Piece ``i`` spans ``starts[i]:ends[i]`` of the flattened bytes and belongs to ``texts[i]``."""

    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    shard_bytes: int = SHARD_BYTES,
    hot_texts: int = HOT_ANCHOR_TEXTS,
) -> DataFrame:
    """Add ``removed_spans`` (merged, 0-based byte ranges), ``n_removed`` and the ``kept`` bytes.

    A byte of a UTF-8 text is removed if it lies in a window of ``min_bytes`` that also occurs in a
    document with a smaller id. Windows are matched on the original input and never cross documents.
    Documents with equal ids are not deduplicated against each other. A removal may split a
    character, so ``kept`` is binary. ``shard_bytes`` and ``hot_texts`` only affect performance.

    Null texts are treated as empty, and null ids sort last. Duplicate rows get the same result, an
    empty input returns no rows, and input columns named like the output columns are replaced.
    """
    if min_bytes < 1 or not 4 <= shard_bytes <= MAX_SHARD_BYTES // 2 - min_bytes:
        raise ValueError(
            "strings need a byte, and a shard with a string must stay under 1 MiB"
        )
    texts = stage(_deduplicate_texts(docs, min_bytes))
    shared_anchors = stage(_find_shared_anchors(texts, min_bytes, hot_texts))
    spans = stage(
        _find_repeated_spans(texts, shared_anchors, min_bytes, shard_bytes)
        .groupBy("text_no")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    text_spans = texts.select("text_no", "digest", "rank").join(
        spans.hint("merge"), "text_no", "left"
    )
    text_spans = text_spans.select(
        "digest", struct("rank", "spans").alias("removed_spans")
    )
    docs_with_spans = attach(docs, text_spans, {"digest": text_digest()})
    full_span = array(struct(lit(0).alias("start"), octet_length("text").alias("end")))
    is_later_copy = rank() > col("removed_spans.rank")
    spans_to_remove = when(is_later_copy, full_span).otherwise(
        col("removed_spans.spans")
    )
    return add_batch_columns(
        docs_with_spans, _RESULT_SCHEMA, _remove_spans, "text", spans_to_remove
    )


def _deduplicate_texts(docs: DataFrame, size: int) -> DataFrame:
    """Return the distinct texts of at least ``size`` bytes, each with its minimum rank.

    Each text also gets a unique ``text_no`` and is assigned to a ``block`` of bounded size.
    """

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, _BLOCK_BYTES):
            yield *batch.columns, pa.repeat(batch["text_no"][0], len(batch))

    distinct_texts = (
        docs.filter(octet_length("text") >= size)
        .select(
            text_digest().alias("digest"),
            rank().alias("rank"),
            col("text").cast("binary"),
        )
        .groupBy("digest")
        .agg(F.min("rank").alias("rank"), F.first("text").alias("text"))
        .withColumn("text_no", monotonically_increasing_id())
    )
    schema = "digest binary, rank long, text binary, text_no long, block long"
    return map_batches(distinct_texts, schema, assign_blocks)


def _split_into_pieces(texts: pa.Array, size: int) -> _Pieces:
    """Split texts of at least ``size`` bytes into pieces, with each window in exactly one piece."""
    data, offsets = flatten_bytes(texts)
    chunk_pieces = []
    for chunk in chunk_slices(texts, 1 << 16):
        base = offsets[chunk.start]
        chunk_offsets = offsets[chunk.start : chunk.stop + 1]
        minimizers = _compute_minimizers(data[base : chunk_offsets[-1]], size)
        is_split = np.ones(len(minimizers) + 1, bool)
        is_split[1:-1] = minimizers[1:] != minimizers[:-1]
        is_split[::_MAX_PIECE_STRINGS] = True
        is_split[chunk_offsets[:-1] - base] = is_split[
            chunk_offsets[1:] - base - size + 1
        ] = True
        splits = np.flatnonzero(is_split) + base
        text_idx = (
            segment_ids(np.searchsorted(splits[:-1], chunk_offsets)) + chunk.start
        )
        valid = np.flatnonzero(splits[:-1] + size <= offsets[text_idx + 1])
        starts = splits[valid]
        chunk_pieces.append(
            (
                mix64(minimizers[starts - base]),
                text_idx[valid],
                starts,
                splits[valid + 1] + size - 1,
            )
        )
    return _Pieces(*map(np.concatenate, zip(*chunk_pieces)))


def _compute_minimizers(data: np.ndarray, size: int) -> np.ndarray:
    """Return each ``size``-byte window's minimum hash over substrings of about half its length."""
    seed_length = max(size // 2 - 1, 1)
    uint64_windows = read_uint64_windows(data) & ((1 << 8 * min(seed_length, 8)) - 1)
    hashes = uint64_windows[: len(data) - seed_length + 1] * GOLDEN_GAMMA
    for offset in range(8, seed_length, 8):
        hashes ^= hashes >> 29
        hashes += uint64_windows[min(offset, seed_length - 8) :][: len(hashes)]
        hashes *= GOLDEN_GAMMA
    width = 1
    while step := min(width, size - seed_length + 1 - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _fingerprint_anchors(anchors: np.ndarray) -> np.ndarray:
    """Return 32-bit anchor fingerprints. A collision only causes extra suffix array work."""
    return (anchors >> 32).astype(np.uint32)


def _find_shared_anchors(texts: DataFrame, size: int, hot_texts: int) -> DataFrame:
    """Return each block's fingerprints of anchors shared by multiple texts, flagging hot ones.

    Each block pre-aggregates its anchor counts and packs them into one row per reducer.
    """
    n_reducers = texts.select("block").distinct().count() // _BLOCKS_PER_COUNTER + 1
    schema = ddl_to_arrow_schema(_SHARED_ANCHORS_SCHEMA)

    def count_block_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block_batches in group_batches(batches, "block"):
            block = pa.concat_batches(list(block_batches))
            pieces = _split_into_pieces(block["text"], size)
            keys = (pieces.anchors % n_reducers) << 32 | _fingerprint_anchors(
                pieces.anchors
            )
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            keys = keys[run_offsets(keys, pieces.texts[order])[:-1]]
            runs = run_offsets(keys)
            keys = keys[runs[:-1]]
            counts = np.diff(runs).astype(np.int32)
            row_offsets = run_offsets(keys >> 32)
            yield (
                (keys[row_offsets[:-1]] >> 32).view(np.int64),
                pa.repeat(block["block"][0], len(row_offsets) - 1),
                to_binary(keys.astype(np.uint32), row_offsets),
                to_binary(counts, row_offsets),
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        packed, offsets = flatten_bytes(partial_counts["tags"].combine_chunks())
        fingerprints = packed.view(np.uint32)
        counts = flatten_bytes(partial_counts["counts"].combine_chunks())[0]
        group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        totals = np.bincount(group_ids, counts.view(np.int32))[group_ids]
        shared = np.flatnonzero(totals > 1)
        row_offsets = np.searchsorted(shared, offsets // fingerprints.itemsize)
        columns = to_binary(fingerprints[shared], row_offsets), to_binary(
            totals[shared] > hot_texts, row_offsets
        )
        return pa.table([partial_counts["block"], *columns], schema=schema).filter(
            np.diff(row_offsets) > 0
        )

    partial_counts = map_batches(
        texts.select("block", "text"),
        "counter long, block long, tags binary, counts binary",
        count_block_anchors,
    )
    return partial_counts.groupBy("counter").applyInArrow(
        merge_counts, _SHARED_ANCHORS_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, shared_anchors: DataFrame, size: int, shard_bytes: int
) -> DataFrame:
    """Return spans (``text_no``, ``start``, ``end``) of windows that also occur at a lower rank."""
    n_pieces = shared_anchors.agg(F.sum(length("hot"))).first()[0] or 0
    n_buckets = n_pieces * 2 * size // (shard_bytes * _SHARDS_PER_BUCKET) + 1
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)

    def assign_buckets(block: pa.Table, block_anchors: pa.Table) -> pa.Table:
        bucketed = (
            _partition_block(block, block_anchors, size, shard_bytes, n_buckets)
            if len(block_anchors)
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(list(columns), schema=schema) for columns in bucketed],
            schema,
        )

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for bucket in group_batches(batches, "bucket"):
            merged_shards = MergedShards(size)
            for batch in rechunk(bucket, shard_bytes):
                if batch["text"].null_count:
                    yield batch.select(["text_no", "start", "end"]).columns
                else:
                    yield _Shard(batch, size, merged_shards).repeated_spans()

    blocks = texts.select("block", "text_no", "rank", "text").groupBy("block")
    pieces = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        assign_buckets, _PIECES_SCHEMA
    )
    sorted_pieces = pieces.repartition("bucket").sortWithinPartitions("bucket", "rank")
    return map_batches(
        sorted_pieces, "text_no long, start int, end int", search_buckets
    )


class _Shard:
    """A batch of pieces, with each window flagged if it also occurs at a lower rank."""

    def __init__(
        self, batch: pa.RecordBatch, size: int, merged_shards: MergedShards
    ) -> None:
        self._rows, self._size = batch, size
        self._data, offsets = flatten_bytes(batch["text"])
        counts = np.diff(offsets) - size + 1
        self._piece = segment_ids(sizes_to_offsets(counts))
        self._at = concat_ranges(offsets[:-1], counts)
        self._shift = batch["start"].to_numpy() - offsets[:-1]
        self._repeated = merged_shards.add(
            self._data, self._at, batch["rank"].to_numpy()[self._piece]
        )

    def repeated_spans(self) -> list:
        """Return the text number, start and end of each run of repeated windows."""
        runs = run_offsets(self._piece, self._repeated)
        repeated_runs = np.flatnonzero(self._repeated[runs[:-1]])
        first = runs[repeated_runs]
        last = runs[repeated_runs + 1] - 1
        piece_idx = self._piece[first]
        starts = self._at[first] + self._shift[piece_idx]
        ends = self._at[last] + self._shift[piece_idx]
        return [self._rows["text_no"].take(piece_idx), starts, ends + self._size]

    def open_strings(self, n_buckets: int) -> list:
        """Return each window not yet flagged as repeated as a piece, bucketed by its own hash."""
        piece_idx = self._piece[~self._repeated]
        positions = self._at[~self._repeated]
        buckets = hash_spans(self._data, positions, positions + self._size) % n_buckets
        starts = positions + self._shift[piece_idx]
        windows = extract_substrings(self._data, positions, positions + self._size)
        source_columns = self._rows.select(["text_no", "rank"]).take(piece_idx).columns
        return [
            buckets.view(np.int64),
            *source_columns,
            starts,
            starts + self._size,
            windows,
        ]


def _partition_block(
    block: pa.Table,
    block_anchors: pa.Table,
    size: int,
    shard_bytes: int,
    n_buckets: int,
) -> Iterable[list]:
    """Yield the block's candidate pieces with their bucket ids.

    Pieces with hot anchors are first deduplicated within the block. The repeated spans found there
    are shuffled without their text, in negative buckets. For the remaining windows, the block emits
    only the occurrences with the lowest rank.
    """
    block = block.sort_by("rank").combine_chunks().to_batches()[0]
    (data, offsets), pieces = flatten_bytes(block["text"]), _split_into_pieces(
        block["text"], size
    )
    fingerprints = flatten_bytes(block_anchors["tags"].combine_chunks())[0].view(
        np.uint32
    )
    is_hot = flatten_bytes(block_anchors["hot"].combine_chunks())[0].view(bool)

    def select_pieces(target_fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        selected = np.flatnonzero(
            find_sorted(
                np.sort(target_fingerprints), _fingerprint_anchors(pieces.anchors)
            )
            >= 0
        )
        for batch_start in range(0, len(selected), _PIECE_BATCH_SIZE):
            anchors, text_idx, starts, ends = (
                field[selected[batch_start:][:_PIECE_BATCH_SIZE]] for field in pieces
            )
            yield pa.record_batch(
                {
                    "bucket": (anchors % n_buckets).view(np.int64),
                    "text_no": block["text_no"].take(text_idx),
                    "rank": block["rank"].take(text_idx),
                    "start": starts - offsets[text_idx],
                    "end": ends - offsets[text_idx],
                    "text": extract_substrings(data, starts, ends),
                }
            )

    # If a hot and a cold anchor's fingerprints collide, both take both paths, so no match is lost.
    yield from (batch.columns for batch in select_pieces(fingerprints[~is_hot]))
    merged_shards = MergedShards(size)
    for batch in rechunk(select_pieces(fingerprints[is_hot]), shard_bytes):
        shard = _Shard(batch, size, merged_shards)
        text_no, starts, ends = shard.repeated_spans()
        nulls = pa.nulls(len(text_no))
        yield [-1 - text_no.to_numpy() % n_buckets, text_no, nulls, starts, ends, nulls]
        yield shard.open_strings(n_buckets)


def _remove_spans(
    texts: pa.Array, spans: pa.Array
) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Merge each text's overlapping or adjacent spans and remove the bytes they cover."""
    data, offsets = flatten_bytes(texts)
    text_idx = segment_ids(
        sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy())
    )
    starts, ends = (
        np.sort(text_idx << 32 | field.to_numpy())
        for field in spans.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    text_idx, starts, ends = (
        text_idx[is_gap[:-1]],
        starts[is_gap[:-1]],
        ends[is_gap[1:]],
    )
    starts = starts.astype(np.int32)
    ends = ends.astype(np.int32)

    span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    n_removed = sums(ends - starts, span_offsets)
    kept_bytes = np.delete(
        data, concat_ranges(offsets[text_idx] + starts, ends - starts)
    )
    merged_spans = to_lists(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
    )
    return (
        merged_spans,
        n_removed,
        to_binary(kept_bytes, offsets - sizes_to_offsets(n_removed)),
    )
