"""Convert between Arrow batches and NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size, so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    values = pa.concat_arrays([values]).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated values and their offsets. Nulls are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``values``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given ranges of an array as binary values. The ranges may overlap."""
    return to_binary(
        data[concat_ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment; 0 for an empty one."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return totals


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Slice texts into chunks, each exceeding ``target_bytes`` by less than its last text's size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*pair)
        for pair in pairwise(
            run_offsets(sizes_to_offsets(lengths)[:-1] // target_bytes)
        )
    ]


def rechunk(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``, assuming ``column`` holds most bytes."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch[column], target_bytes // 4)
    )
    return coalesce_batches(chunks, target_bytes)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each run of equal keys, without materializing the run."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch[start:end]

    for _, run in groupby(iter_keyed_slices(), itemgetter(0)):
        yield map(itemgetter(1), run)
