"""Approximate the all-pairs silhouette score from a weighted coreset of each cluster."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strayfinder.kernels.arrays import (
    batch_to_points,
    iter_group_indices,
    squared_distances,
)
from strayfinder.kernels.distance_sums import direct_sums
from strayfinder.model import Model
from strayfinder.operators.assignment import assign_per_model
from strayfinder.operators.comparison import fill_missing_models
from strayfinder.operators.condensing import DISTANCE_POWER, build_coresets
from strayfinder.operators.tiling import WEIGHTED_POINT_COLUMNS


def approx_silhouette(
    points: DataFrame, models: Sequence[Model], coreset_size: int = 256
) -> DataFrame:
    """Return each model's ``n_points`` and mean ``silhouette`` (null with fewer than two clusters).

    A single scan reduces each cluster to at most ``coreset_size`` weighted points. At the default
    size the estimate is typically within 0.003 of the exact value.
    """
    coresets = build_coresets(
        assign_per_model(points, models),
        ["model_name", "cluster_no"],
        coreset_size,
        DISTANCE_POWER,
    )
    schema = "model_name string, n_points long, silhouette double"
    estimates = coresets.groupBy("model_name").applyInArrow(_mean_silhouette, schema)
    return fill_missing_models(estimates, models, "n_points").drop("k")


def _mean_silhouette(summary: pa.Table) -> pa.Table:
    coreset = batch_to_points(summary, WEIGHTED_POINT_COLUMNS)
    cluster_indices = [
        indices for _, indices in iter_group_indices(summary["cluster_no"])
    ]
    weights, silhouette = coreset[2], None
    if len(cluster_indices) > 1:
        inter_dist = _nearest_cluster_mean_distance(coreset, cluster_indices)
        intra_dist = inter_dist.copy()
        for indices in cluster_indices:
            if n_others := weights[indices].sum() - 1:
                intra_dist[indices] = (
                    direct_sums(coreset[:2, indices], coreset[:, indices]) / n_others
                )
        max_dist = np.maximum(intra_dist, inter_dist)
        silhouette = np.average(
            (inter_dist - intra_dist) / np.where(max_dist > 0, max_dist, 1.0),
            weights=weights,
        )
    metrics = {
        "n_points": [int(weights.sum())],
        "silhouette": pa.array([silhouette], pa.float64()),
    }
    return pa.table({"model_name": summary["model_name"][:1], **metrics})


def _nearest_cluster_mean_distance(
    coreset: np.ndarray, cluster_indices: list[np.ndarray]
) -> np.ndarray:
    """Return each coreset point's minimum mean distance to another cluster.

    The mean distance lies between the distance to the cluster's centroid and the root mean square
    distance. These bounds prune all but the nearest few clusters before distances are summed.
    """

    def compute_distance_bounds(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centroid = np.average(coreset[:2, indices], axis=1, weights=coreset[2, indices])
        squared_dist = squared_distances(centroid[:, None], coreset[:2])[0]
        variance = np.average(squared_dist[indices], weights=coreset[2, indices])
        squared_dist[indices] = np.inf
        return np.sqrt(squared_dist), np.sqrt(squared_dist + variance)

    min_dist = np.full(coreset.shape[1], np.inf)
    for indices in cluster_indices:
        min_dist = np.minimum(min_dist, compute_distance_bounds(indices)[1])
    for indices in cluster_indices:
        candidates = np.flatnonzero(compute_distance_bounds(indices)[0] < min_dist)
        sums = direct_sums(coreset[:2, candidates], coreset[:, indices])
        min_dist[candidates] = np.minimum(
            min_dist[candidates], sums / coreset[2, indices].sum()
        )
    return min_dist
