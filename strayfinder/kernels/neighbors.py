"""Exact k-nearest-neighbor search within one tile."""

from __future__ import annotations

import math

import numpy as np

from strayfinder.kernels.arrays import (
    BLOCK_SIZE,
    iter_distance_blocks,
    squared_distances,
)
from strayfinder.kernels.tiles import BoundingBox


def nearest_distances(
    targets: np.ndarray, weighted_points: np.ndarray, k: int
) -> np.ndarray:
    """Return each target's ``k`` smallest distances in ascending order, padded with infinity.

    ``weighted_points`` has the rows x, y and the number of points at that location.
    """
    repeats = np.minimum(weighted_points[2], k).astype(int)
    points = np.repeat(weighted_points[:2], repeats, axis=1)
    n_neighbors = min(k, points.shape[1])
    sq_distances = np.full((targets.shape[1], k), np.inf)
    stack = (
        [(np.arange(len(sq_distances)), points)]
        if n_neighbors and len(sq_distances)
        else []
    )
    while stack:
        rows, candidates = stack.pop()
        query_points = targets.take(rows, axis=1)
        box = BoundingBox.around(query_points)
        candidates = _find_neighbor_candidates(box, candidates, n_neighbors)
        if len(rows) * candidates.shape[1] > BLOCK_SIZE and box.middle_cut():
            axis, midpoint = box.middle_cut()
            is_lower = query_points[axis] < midpoint
            stack += [(rows[is_lower], candidates), (rows[~is_lower], candidates)]
        else:
            for block_rows, block in iter_distance_blocks(query_points, candidates):
                sq_distances[rows[block_rows], :n_neighbors] = np.partition(
                    block, n_neighbors - 1
                )[:, :n_neighbors]
    return np.sqrt(np.sort(sq_distances))


def _find_neighbor_candidates(
    box: BoundingBox, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the points that can be among the ``k`` nearest neighbors of any point in the box."""
    box_center = np.add(box.low, box.high)[:, None] / 2
    distances = np.sqrt(squared_distances(box_center, points)[0])
    search_radius = np.partition(distances, k - 1)[k - 1] + math.dist(box.low, box.high)
    return points.compress(distances <= search_radius, axis=1)
