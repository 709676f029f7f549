"""Arrow-to-NumPy conversion and pairwise distances between arrays of points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Number of distances computed per block; small enough to fit in the CPU cache.
BLOCK_SIZE = 1 << 15


def batch_to_points(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Convert the given columns to an array with one row per axis."""
    return np.stack([np.asarray(batch[name], dtype=float) for name in columns])


def iter_group_indices(
    keys: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its row indices."""
    order = np.argsort(np.asarray(keys), kind="stable")
    unique_keys, starts = np.unique(np.asarray(keys)[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, with one row per point of ``a``.

    Floating-point rounding matches Spark SQL exactly.
    """
    total = np.subtract.outer(a[0], b[0])
    total *= total
    for p, q in zip(a[1:], b[1:]):
        difference = np.subtract.outer(p, q)
        difference *= difference
        total += difference
    return total


def iter_row_blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into blocks of about ``BLOCK_SIZE`` entries."""
    step = max(1, BLOCK_SIZE // max(1, n_columns))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def iter_distance_blocks(
    a: np.ndarray, b: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Compute :func:`squared_distances` in blocks, yielding each row slice with its distances."""
    b = np.ascontiguousarray(b)
    for rows in iter_row_blocks(a.shape[1], b.shape[1]):
        yield rows, squared_distances(a[:, rows], b)
