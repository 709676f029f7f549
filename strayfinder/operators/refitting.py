"""Deterministic k-means from given initial centres, so fits are reproducible and resumable."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, shiftright, xxhash64

from strayfinder.functions.moments import sigma_threshold
from strayfinder.model import DEFAULT_MAX_ITER, DEFAULT_N_SIGMA, SCALED_AXES, Model
from strayfinder.operators.kmeans import Clustering, TrainingSet, cache_training_set
from strayfinder.operators.scaling import minmax_normalize
from strayfinder.operators.thresholds import collect_by_cluster, merge_stats
from strayfinder.sources.files import CommitLog
from strayfinder.sources.tables import create_local_df

# Convergence tolerance: a fit stops when no centre moves farther than this, in scaled units.
MIN_MOVE = 1e-4


def lloyd_iterations(
    training_set: TrainingSet,
    initial_centers: np.ndarray,
    max_iter: int = DEFAULT_MAX_ITER,
    min_move: float = MIN_MOVE,
    progress: str | None = None,
) -> Iterator[Clustering]:
    """Yield each iteration's centres and sums. The last result's ``means`` are the final centres.

    Stops after an iteration that moves no centre more than ``min_move``. If a ``progress``
    directory is given, each completed iteration is checkpointed there, and a later call with the
    same points and initial centres reads the checkpoints instead of recomputing them.
    """
    journal = (
        _open_fit_journal(training_set, initial_centers, progress) if progress else None
    )
    last_checkpoint = journal.last_no() if journal else 0
    centers = initial_centers
    for iteration in range(1, max_iter + 1):
        if iteration <= last_checkpoint:
            clustering = Clustering(centers, np.array(journal.read(iteration)))
        else:
            clustering = training_set.measure(centers)
            if journal:
                journal.write(iteration, clustering.sums.tolist())
        yield clustering
        if np.linalg.norm(clustering.means - centers, axis=1).max() <= min_move:
            return
        centers = clustering.means


def get_first_points(points: DataFrame, order_by: Sequence[str], k: int) -> np.ndarray:
    """Return the first ``k`` scaled points by ``order_by``, as deterministic initial centres."""
    rows = points.orderBy(*order_by).limit(k).select(*SCALED_AXES).collect()
    return np.array(rows, dtype=float).reshape(-1, len(SCALED_AXES))


def kmeans_without_outliers(
    points: DataFrame,
    model: Model,
    iterations: int = 10,
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Update each centre to the mean of its cluster's inliers, ``iterations`` times.

    Every iteration reclassifies all points. Returns ``cluster_no``, the final ``cx`` and ``cy``,
    and the last iteration's ``n_kept`` and ``n_outliers``.
    """
    centers = model.centers
    sizes = np.zeros(model.k, dtype=int)
    inlier_counts = [0] * model.k
    with cache_training_set(minmax_normalize(points, model.bounds)) as training_set:
        for _ in range(iterations):
            sizes[:], thresholds = 0, np.zeros(model.k)
            moments = merge_stats(training_set.score_moments(centers), ["cluster_no"])
            stats = moments.withColumn("threshold", sigma_threshold(n_sigma))
            for index, row in collect_by_cluster(stats).items():
                sizes[index], thresholds[index] = row.n, row.threshold
            clustering = training_set.measure(centers, thresholds)
            centers, inlier_counts = clustering.means, clustering.sizes
    rows = zip(
        model.cluster_nos,
        *centers.T.tolist(),
        inlier_counts,
        (sizes - inlier_counts).tolist(),
    )
    schema = "cluster_no int, cx double, cy double, n_kept bigint, n_outliers bigint"
    return create_local_df(points.sparkSession, rows, schema)


def _open_fit_journal(
    training_set: TrainingSet, initial_centers: np.ndarray, progress: str
) -> CommitLog:
    """Open the commit log keyed by the initial centres and an order-independent hash of the points."""
    axes = training_set.rows.columns
    points_df = training_set.map_points(
        lambda blocks: (pa.record_batch(list(points), axes) for points in blocks),
        ", ".join(f"{axis} double" for axis in axes),
    )
    row_hash = xxhash64(*axes)
    checksums = points_df.agg(
        count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 48))
    )
    fingerprint = hashlib.sha256(
        repr((tuple(checksums.collect()[0]), initial_centers.tolist())).encode()
    )
    return CommitLog(
        training_set.rows.sparkSession, f"{progress}/{fingerprint.hexdigest()[:24]}"
    )
