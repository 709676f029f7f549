"""Distributed k-means on scaled points of any dimension.

Each iteration is one pass over all points that returns a few sums per centre. To keep the number
of passes low, centres are initialized and first refined on a bounded, weighted sample, and are
accepted only once a full pass confirms the sample's cost estimate. Iterations on the sample and on
the full dataset share one budget. Several fits can share passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from strayfinder.functions.moments import MOMENT_COLUMNS
from strayfinder.kernels.arrays import batch_to_points, iter_group_indices
from strayfinder.kernels.kmeans import (
    center_scores,
    cluster_sums,
    mean_shifts,
    nearest_center,
    init_centers,
)
from strayfinder.model import DEFAULT_K, DEFAULT_MAX_ITER, MAX_CENTERS, SCALED_AXES
from strayfinder.operators.vectors import assemble_features
from strayfinder.sources.scratch import cached

SOLVERS = ("lloyd", "mllib")

# A fit has converged when updating its centres would reduce its cost by less than this fraction.
TOLERANCE = 1e-3

# Resample the initial centres if the full cost exceeds the sample's estimate by this factor.
_MAX_SAMPLE_COST_RATIO = 1.1
_MAX_SAMPLE_ATTEMPTS = 6

# Up to this many partial sums are collected and added on the driver; more require a shuffle.
DIRECT_SUMS = 50_000

# A relative difference between two costs below this value indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-9

PointTask = Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and their aggregates from one pass over the points."""

    centers: np.ndarray
    sums: np.ndarray

    @property
    def sizes(self) -> list[int]:
        """The number of points nearest to each centre."""
        return self.sums[:, 0].astype(int).tolist()

    @property
    def n_points(self) -> int:
        """The number of points."""
        return int(self.sums[:, 0].sum())

    @property
    def costs(self) -> list[float]:
        """The sum of squared distances within each cluster."""
        return self.sums[:, 1].tolist()

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their nearest centre."""
        return float(self.sums[:, 1].sum())

    @property
    def means(self) -> np.ndarray:
        """The centres for the next iteration. Empty clusters keep their current centre."""
        return self.centers + mean_shifts(self.sums)

    @property
    def saving(self) -> float:
        """The cost reduction from moving each centre to its cluster mean."""
        return float((mean_shifts(self.sums) * self.sums[:, 2:]).sum())

    def rows(self) -> list[tuple]:
        """Return one ``(cluster_no, *coordinates, size, cost)`` tuple per centre."""
        return list(
            zip(
                range(len(self.centers)),
                *self.centers.T.tolist(),
                self.sizes,
                self.costs,
            )
        )


class TrainingSet:
    """Point coordinates for iterative fitting. Create one with :func:`cache_training_set`.

    They are cached as packed blocks, so that a pass copies bytes instead of converting rows.
    """

    def __init__(self, rows: DataFrame, blocks: DataFrame) -> None:
        self.rows = rows
        self.n_axes = len(rows.columns)
        self._blocks = blocks
        self._n_partitions = blocks.rdd.getNumPartitions()

    @cached_property
    def whole(self) -> Clustering:
        """The single-cluster solution, centred on the global mean."""
        origin_clustering = self.measure(np.zeros((1, self.n_axes)))
        sums = np.zeros_like(origin_clustering.sums)
        sums[0, :2] = (
            origin_clustering.n_points,
            origin_clustering.cost - origin_clustering.saving,
        )
        if sums[0, 1] < _CANCELLATION_TOLERANCE * origin_clustering.cost:
            return self.measure(origin_clustering.means)
        return Clustering(origin_clustering.means, sums)

    @property
    def size(self) -> int:
        """The number of points."""
        return self.whole.n_points

    def map_points(self, task: PointTask, schema: str) -> DataFrame:
        """Run ``task`` on each partition's blocks, given as arrays with one row per axis."""
        n_axes = self.n_axes

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            return task(np.frombuffer(block).reshape(n_axes, -1) for block in blocks)

        return self._blocks.mapInArrow(map_partition, schema)

    def score_moments(self, centers: np.ndarray) -> DataFrame:
        """Compute distance ``MOMENT_COLUMNS`` per partition and ``cluster_no`` (centre index)."""

        def compute_moments(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            scored = [center_scores(points, centers) for points in blocks]
            if not scored:
                return
            labels, scores = map(np.concatenate, zip(*scored))
            rows = []
            for cluster_no, indices in iter_group_indices(labels):
                min_score = scores[indices].min()
                max_score = scores[indices].max()
                shifted = scores[indices] - min_score
                rows.append(
                    (
                        cluster_no,
                        len(indices),
                        min_score + shifted.mean(),
                        shifted.std(),
                        min_score,
                        max_score,
                    )
                )
            yield pa.record_batch(
                list(map(np.array, zip(*rows))), ["cluster_no", *MOMENT_COLUMNS]
            )

        moment_fields = (f"{name} double" for name in MOMENT_COLUMNS[1:])
        return self.map_points(
            compute_moments, ", ".join(["cluster_no long, n long", *moment_fields])
        )

    def measure(
        self, centers: np.ndarray, limits: np.ndarray | None = None
    ) -> Clustering:
        """Assign each point to its nearest centre (the first on ties) and aggregate by cluster.

        With ``limits``, a point counts only if its distance is within its centre's limit.
        """
        return self.measure_each({0: centers}, limits)[0]

    def measure_each(
        self, centers_by_fit: Mapping[int, np.ndarray], limits: np.ndarray | None = None
    ) -> dict[int, Clustering]:
        """Like :meth:`measure`, but evaluate several sets of centres in one pass."""
        sum_columns = ["n", "cost", *(f"offset_{axis}" for axis in range(self.n_axes))]
        end_offsets = np.cumsum([len(centers) for centers in centers_by_fit.values()])
        shape = (end_offsets[-1], len(sum_columns))

        def compute_partial_sums(
            blocks: Iterator[np.ndarray],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for points in blocks:
                total += np.vstack(
                    [
                        cluster_sums(points, c, limits=limits)
                        for c in centers_by_fit.values()
                    ]
                )
            yield pa.record_batch(
                [np.arange(len(total)), *total.T], ["center", *sum_columns]
            )

        schema = ", ".join(
            ["center long", *(f"{column} double" for column in sum_columns)]
        )
        partial_sums = self.map_points(compute_partial_sums, schema)
        if self._n_partitions * end_offsets[-1] > DIRECT_SUMS:
            partial_sums = partial_sums.groupBy("center").sum(*sum_columns)
        sums = np.zeros(shape)
        for center, *values in partial_sums.collect():
            sums[center] += values
        return {
            fit_id: Clustering(centers_by_fit[fit_id], fit_sums)
            for fit_id, fit_sums in zip(centers_by_fit, np.split(sums, end_offsets))
        }


@contextmanager
def cache_training_set(
    points: DataFrame, columns: Sequence[str] = SCALED_AXES
) -> Iterator[TrainingSet]:
    """Cache the coordinates in ``columns``, which must be finite, until the context exits."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [[batch_to_points(batch, columns).tobytes()]], ["block"]
            )

    rows = points.select(*columns)
    with cached(rows.mapInArrow(pack_blocks, "block binary")) as blocks:
        yield TrainingSet(rows, blocks)


def kmeans_fit(
    training: TrainingSet,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = 0,
    solver: str = "lloyd",
) -> Clustering:
    """Fit ``k`` centres, capped at the number of distinct points. Raises on empty input."""
    return kmeans_fit_each(training, [k], max_iter, seed, solver)[0]


def kmeans_best_of(
    training: TrainingSet,
    runs: int,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = 0,
    solver: str = "lloyd",
) -> Clustering:
    """Return the lowest-cost fit from ``runs`` independent initializations."""
    return select_best_fit(
        kmeans_fit_each(training, [k] * runs, max_iter, seed, solver)
    )


def select_best_fit(fits: Sequence[Clustering]) -> Clustering:
    """Return the fit with the lowest cost, taking the first on ties."""
    return min(fits, key=lambda fit: fit.cost)


def kmeans_fit_each(
    training: TrainingSet,
    ks: Sequence[int],
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = 0,
    solver: str = "lloyd",
) -> list[Clustering]:
    """Run one independent fit for each entry of ``ks``.

    The ``lloyd`` solver updates all fits in shared passes. The ``mllib`` solver runs Spark ML's
    k-means once per fit and may return slightly fewer centres than requested. Results are
    reproducible for a given seed as long as the input's partitioning and order are unchanged.
    """
    if solver not in SOLVERS:
        raise ValueError(f"solver must be one of {', '.join(SOLVERS)}, not {solver!r}")
    if not ks or not all(1 <= k <= MAX_CENTERS for k in ks):
        raise ValueError(f"need at least one fit, each with 1 to {MAX_CENTERS} centres")
    if not training.size:
        raise ValueError("cannot fit k-means without points")
    if solver == "mllib":
        centers_by_fit = {
            fit_id: _fit_mllib_centers(training, k, max_iter, seed + fit_id)
            for fit_id, k in enumerate(ks)
        }
        return list(training.measure_each(centers_by_fit).values())
    fits = _find_validated_initial_centers(
        training, ks, max_sample_iterations(max_iter), seed
    )
    for _ in range(max_iter - max_sample_iterations(max_iter)):
        next_centers = {
            fit_id: fit.means
            for fit_id, fit in fits.items()
            if fit.saving > TOLERANCE * fit.cost
        }
        if not next_centers:
            break
        fits |= training.measure_each(next_centers)
    return list(fits.values())


def max_sample_iterations(max_iter: int) -> int:
    """Return the iteration budget for the sample. The rest is reserved for the full dataset."""
    return max_iter * 3 // 5


def _fit_mllib_centers(
    training: TrainingSet, k: int, max_iter: int, seed: int
) -> np.ndarray:
    if k == 1:
        return training.whole.centers
    features = assemble_features(training.rows, training.rows.columns)
    # The default block solver fails when there are fewer distinct points than centres.
    estimator = KMeans(k=k, maxIter=max_iter, seed=seed, solver="row")
    return np.array(estimator.fit(features).clusterCenters())


def _find_validated_initial_centers(
    training: TrainingSet, ks: Sequence[int], max_iter: int, seed: int
) -> dict[int, Clustering]:
    """Sample initial centres and validate them on the full dataset, retrying if needed.

    Each retry oversamples the points that the previous attempt fitted poorly.
    """
    fits = dict.fromkeys(range(len(ks)), training.whole)
    pending_fits = dict(fits)
    for attempt in range(1, _MAX_SAMPLE_ATTEMPTS + max(ks)):
        candidates = _sample_initial_centers(
            training, pending_fits, ks, max_iter, [seed, attempt]
        )
        evaluated = training.measure_each(
            {fit_id: centers for fit_id, (centers, _) in candidates.items()}
        )
        pending_fits = {}
        for fit_id, fit in evaluated.items():
            fits[fit_id] = fit if attempt == 1 else select_best_fit([fit, fits[fit_id]])
            lacks_centers = (
                len(fits[fit_id].centers) < ks[fit_id] and fits[fit_id].cost > 0
            )
            exceeds_estimate = fit.cost > _MAX_SAMPLE_COST_RATIO * candidates[fit_id][1]
            if lacks_centers or (exceeds_estimate and attempt < _MAX_SAMPLE_ATTEMPTS):
                pending_fits[fit_id] = fit
        if not pending_fits:
            break
    return fits


def _sample_initial_centers(
    training: TrainingSet,
    reference_fits: Mapping[int, Clustering],
    ks: Sequence[int],
    max_iter: int,
    seeds: list[int],
) -> dict[int, tuple[np.ndarray, float]]:
    """Return each fit's initial centres and estimated cost, computed from an importance sample.

    A point's sampling probability grows with its distance from the reference centres and is higher
    in smaller clusters (Bachem, Lucic and Krause, "Practical coreset constructions", 2017). The
    expected sample size depends only on ``k``.
    """
    columns = [f"axis_{axis}" for axis in range(training.n_axes)]

    def sample_partition(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([*seeds, 0, TaskContext.get().partitionId()])
        for points in blocks:
            for fit_id, reference_fit in reference_fits.items():
                probabilities = np.minimum(
                    max(1000, 50 * ks[fit_id])
                    * _importance_weights(points, reference_fit),
                    1.0,
                )
                is_sampled = rng.random(len(probabilities)) < probabilities
                values = [
                    np.full(is_sampled.sum(), fit_id),
                    1 / probabilities[is_sampled],
                    *points[:, is_sampled],
                ]
                yield pa.record_batch(values, ["fit", "weight", *columns])

    def fit_sample(sample: pa.Table) -> pa.Table:
        fit_id = sample["fit"][0].as_py()
        weighted = batch_to_points(sample, [*columns, "weight"])
        # Row order is nondeterministic after a shuffle; sort to keep seeded results reproducible.
        weighted = weighted.take(np.lexsort(weighted), axis=1)
        rng = np.random.default_rng([*seeds, 1, fit_id])
        centers, cost = init_centers(
            weighted[:-1], weighted[-1], ks[fit_id], max_iter, rng
        )
        return pa.table(
            {"fit": [fit_id], "centers": [centers.tolist()], "cost": [cost]}
        )

    sample_schema = ", ".join(
        ["fit long, weight double", *(f"{column} double" for column in columns)]
    )
    samples = training.map_points(sample_partition, sample_schema).repartition(
        2 * len(reference_fits) - 1, "fit"
    )
    result_schema = "fit long, centers array<array<double>>, cost double"
    initial_centers = samples.groupBy("fit").applyInArrow(fit_sample, result_schema)
    return {
        row.fit: (np.array(row.centers), row.cost)
        for row in sorted(initial_centers.collect())
    }


def _importance_weights(points: np.ndarray, reference_fit: Clustering) -> np.ndarray:
    """Return importance sampling weights, which sum to at most 3 over the full dataset."""
    labels, offsets = nearest_center(points, reference_fit.centers)
    sizes = reference_fit.sums[:, 0]
    distance_term = (
        (offsets * offsets).sum(axis=0) / reference_fit.cost
        if reference_fit.cost
        else 0.0
    )
    return 1 / sizes.sum() + 1 / (len(sizes) * sizes[labels]) + distance_term
