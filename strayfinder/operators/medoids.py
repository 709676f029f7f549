"""Find each cluster's medoid, its most central data point."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from strayfinder.model import AXES
from strayfinder.operators.pairwise import sum_location_distances
from strayfinder.operators.thresholds import collect_by_cluster, with_cluster_values
from strayfinder.operators.tiling import join_location_scores

# Distance sums within this relative tolerance count as equal.
TIE_TOLERANCE = 1e-9

# Prune a location only if it is worse by this relative margin, which is far larger than the tie
# tolerance or any rounding error.
_PRUNING_MARGIN = 1e-7
_MAX_PROBES = 60


def cluster_medoids(assigned: DataFrame, id_column: str = "point_id") -> DataFrame:
    """Return the point with the smallest distance sum per cluster, breaking ties by lowest id."""
    locations = sum_location_distances(assigned, shortlist=_find_medoid_candidates)
    min_scores = collect_by_cluster(
        locations.groupBy("cluster_no").agg(F.min("score").alias("least"))
    )
    is_tied = col("score") <= col("least") * (1 + TIE_TOLERANCE)
    tied_locations = with_cluster_values(locations, min_scores, "least").filter(is_tied)
    lowest_id_point = F.min(struct(id_column, *AXES, "score")).alias("medoid")
    medoids = (
        join_location_scores(tied_locations, assigned)
        .groupBy("cluster_no")
        .agg(lowest_id_point)
    )
    return medoids.select("cluster_no", "medoid.*")


def _find_medoid_candidates(targets: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Return the indices of the locations that could have the smallest distance sum in a tile.

    The sum is convex, so its tangent plane at any probe is a global lower bound. Probing near the
    centroid of the remaining candidates prunes about half of them.
    """
    indices = np.arange(targets.shape[1])
    min_sum = np.inf
    for _ in range(_MAX_PROBES):
        if len(indices) <= _MAX_PROBES:
            break
        candidates = targets.take(indices, axis=1)
        centered = candidates - candidates.mean(axis=1, keepdims=True)
        probe = candidates[:, [(centered**2).sum(axis=0).argmin()]]
        offsets = probe - weighted[:2]
        distances = np.sqrt((offsets * offsets).sum(axis=0))
        probe_sum = distances @ weighted[2]
        gradient = offsets @ (weighted[2] / np.where(distances > 0, distances, np.inf))
        min_sum = min(min_sum, probe_sum)
        # The gradient is undefined for points that coincide with the probe, so use exact distances.
        coincident_term = weighted[2, distances == 0].sum() * np.hypot(
            *(candidates - probe)
        )
        indices = indices[
            probe_sum + gradient @ (candidates - probe) + coincident_term
            <= min_sum * (1 + _PRUNING_MARGIN)
        ]
        if len(indices) == candidates.shape[1]:
            break
    return indices
