"""Per-batch k-means computations, and center initialization from a weighted sample."""

from __future__ import annotations

import numpy as np

from strayfinder.kernels.arrays import (
    BLOCK_SIZE,
    iter_distance_blocks,
    squared_distances,
)

# Initial centers are refined on the sample until the relative cost reduction drops below this.
_CONVERGENCE_TOLERANCE = 2e-5


def nearest_center(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center and its offset from it. Ties go to the first center."""
    labels, is_unambiguous = _nearest_center_float32(points, centers)
    ambiguous_indices = np.flatnonzero(~is_unambiguous)
    for rows, sq_distances in iter_distance_blocks(
        points.take(ambiguous_indices, axis=1), centers.T
    ):
        labels[ambiguous_indices[rows]] = sq_distances.argmin(axis=1)
    return labels, points - centers.T.take(labels, axis=1)


def center_scores(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center and its distance to that center."""
    labels, offsets = nearest_center(points, centers)
    return labels.astype(np.int32), np.sqrt((offsets * offsets).sum(axis=0))


def cluster_sums(
    points: np.ndarray,
    centers: np.ndarray,
    weights: np.ndarray | float = 1.0,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return one row per center: its points' total weight, squared distance and per-axis offset.

    Offsets are summed instead of coordinates, so a center that coincides with all its points does
    not drift. Points farther from their center than its entry in ``limits`` are excluded.
    """
    labels, offsets = nearest_center(points, centers)
    sq_distances = (offsets * offsets).sum(axis=0)
    if limits is not None:
        weights = weights * (np.sqrt(sq_distances) <= limits[labels])
    terms = [np.ones(len(labels)), sq_distances, *offsets]
    return np.column_stack(
        [np.bincount(labels, term * weights, len(centers)) for term in terms]
    )


def mean_shifts(sums: np.ndarray) -> np.ndarray:
    """Return each center's shift to its cluster mean, given :func:`cluster_sums`; 0 if empty."""
    return sums[:, 2:] / np.where(sums[:, :1] > 0, sums[:, :1], 1.0)


def init_centers(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    max_iter: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float]:
    """Fit up to ``k`` centers to a weighted sample, and return them with their cost on it."""
    centers = _kmeans_plus_plus(points, weights, k, rng)
    sums = cluster_sums(points, centers, weights)
    for _ in range(max_iter):
        shifts = mean_shifts(sums)
        if (shifts * sums[:, 2:]).sum() <= _CONVERGENCE_TOLERANCE * sums[:, 1].sum():
            break
        centers = centers + shifts
        sums = cluster_sums(points, centers, weights)
    return centers, float(sums[:, 1].sum())


def _nearest_center_float32(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the nearest centers with a float32 matrix product.

    Returns the labels and a mask of those guaranteed to be correct despite rounding.
    """
    origin = centers.mean(axis=0)
    points = points - origin[:, None]
    centers = centers - origin
    sq_norms = (centers * centers).sum(axis=1)
    reduction_matrix = np.array(
        [np.ones(len(centers)), np.arange(len(centers))], dtype=np.float32
    )
    candidate_stats = np.empty((2, points.shape[1]), dtype=np.float32)
    float32_info = np.finfo(np.float32)
    step = 4 * BLOCK_SIZE // len(centers)
    with np.errstate(over="ignore", invalid="ignore"):
        coefficients = np.column_stack([-2 * centers, sq_norms]).astype(np.float32)
        augmented_points = np.vstack(
            [points, np.ones(points.shape[1])], dtype=np.float32
        )
        magnitude = (points * points).sum(axis=0) + 2 * sq_norms.max()
        error_bound = (
            (len(augmented_points) + 3)
            * (float32_info.eps * magnitude + float32_info.tiny)
        ).astype(np.float32)
        for start in range(0, points.shape[1], step):
            rows = slice(start, start + step)
            scores = coefficients @ augmented_points[:, rows]
            np.less_equal(scores, scores.min(axis=0) + error_bound[rows], out=scores)
            candidate_stats[:, rows] = reduction_matrix @ scores
    candidate_counts, label_sums = candidate_stats
    return label_sums.astype(np.intp), candidate_counts == 1


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), stopping if distinct points run out."""
    n_trials = 2 + int(np.log(k))
    center_indices: list[int] = []
    min_sq_distances = np.full(len(weights), np.inf)
    sampling_weights = weights
    while len(center_indices) < k and sampling_weights.any():
        cum_weights = np.cumsum(sampling_weights)
        candidates = np.searchsorted(
            cum_weights,
            (1 - rng.random(n_trials if center_indices else 1)) * cum_weights[-1],
        )
        candidate_sq_distances = np.minimum(
            squared_distances(points[:, candidates], points), min_sq_distances
        )
        best = int(np.argmin(candidate_sq_distances @ weights))
        center_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
        sampling_weights = min_sq_distances * weights
    return points[:, center_indices].T
