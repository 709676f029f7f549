"""Test the solvers against a reference k-means on datasets sensitive to initialization."""

from __future__ import annotations

from itertools import islice, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from strayfinder.operators import grouped_kmeans, joins, kmeans
from strayfinder.operators.farthest_first import farthest_first_centers
from strayfinder.operators.kmeans import TrainingSet, kmeans_fit, cache_training_set
from strayfinder.operators.refitting import lloyd_iterations
from tests.helpers import (
    assert_good_fit,
    kmeans_cost,
    to_sorted_pandas,
    lloyd_step,
    make_points_df,
    minmax_scale,
    squared_distances,
    reference_thresholds,
)

RNG = np.random.default_rng(0)
BLOBS = np.vstack(
    [center + RNG.normal(0, 0.02, (1000, 2)) for center in RNG.random((12, 2))]
)

POINT_LAYOUTS = {
    "blobs": BLOBS,
    "rare strays around a tight spot": np.vstack(
        [RNG.normal(0.5, 1e-5, (40_000, 2)), RNG.random((8, 2))]
    ),
    "squeezed by extreme points": np.vstack(
        [BLOBS * 1e-12, [(1, 1), (1e-4, 0), (0, 1e-8)]]
    ),
    "nearly all stuck": np.vstack([np.full((40_000, 2), 0.3), RNG.random((30, 2))]),
    "fewer distinct points than centres": np.vstack(
        [np.full((40_000, 2), 0.3), RNG.random((6, 2))]
    ),
    "one distinct point": np.full((50, 2), 0.1),
}


def make_training_set(spark, points, partitions=4):
    return cache_training_set(make_points_df(spark, points, partitions), ["x", "y"])


@pytest.mark.parametrize("layout", POINT_LAYOUTS)
def test_fit_converges_and_computes_cost_over_all_points(spark, layout):
    points = POINT_LAYOUTS[layout]
    with make_training_set(spark, points) as training_set:
        fit = kmeans_fit(training_set, k=20)
    assert_good_fit(points, fit.centers, 20)
    assert fit.cost == pytest.approx(kmeans_cost(points, fit.centers))
    assert fit.n_points == len(points)


def test_mllib_solver_converges(spark):
    with make_training_set(spark, BLOBS) as training_set:
        fit = kmeans_fit(training_set, k=12, solver="mllib")
    assert fit.cost == pytest.approx(kmeans_cost(BLOBS, fit.centers))
    assert kmeans_cost(BLOBS, lloyd_step(BLOBS, fit.centers)) >= 0.99 * fit.cost


def test_mllib_solver_handles_fewer_distinct_points_than_centers(spark):
    with make_training_set(spark, [(0, 0), (1, 1)] * 5) as training_set:
        assert kmeans_fit(training_set, k=5, solver="mllib").sizes == [5, 5]


def test_best_of_selects_lowest_cost_from_independent_reproducible_runs(spark):
    with make_training_set(spark, BLOBS) as training_set:
        costs = [
            fit.cost for fit in kmeans.kmeans_fit_each(training_set, [30] * 3, seed=5)
        ]
        assert kmeans.kmeans_best_of(training_set, runs=3, k=30, seed=5).cost == min(
            costs
        )
    assert len(set(costs)) == 3


@pytest.mark.parametrize(
    ("points", "options", "message"),
    [
        ([], {}, "without points"),
        (BLOBS, {"k": 0}, "centres"),
        (BLOBS, {"solver": "?"}, "solver"),
    ],
)
def test_fit_rejects_invalid_input(spark, points, options, message):
    with make_training_set(spark, points) as training_set, pytest.raises(
        ValueError, match=message
    ):
        kmeans_fit(training_set, **options)


@pytest.mark.parametrize(("partitions", "direct_sums"), [(1, 10**6), (7, 0)])
def test_lloyd_iterations_match_reference_regardless_of_partitioning(
    spark, monkeypatch, partitions, direct_sums
):
    monkeypatch.setattr(kmeans, "DIRECT_SUMS", direct_sums)
    centers = np.vstack([BLOBS[:5], [(9.0, 9.0)]])
    with make_training_set(spark, BLOBS, partitions) as training_set:
        steps = list(lloyd_iterations(training_set, centers, max_iter=5))
    for step in steps:
        centers = lloyd_step(BLOBS, centers)
        np.testing.assert_allclose(step.means, centers, rtol=1e-12)
    assert all(current.cost <= previous.cost for previous, current in pairwise(steps))


def test_clearing_cache_between_iterations_preserves_results(spark):
    centers = BLOBS[:5]
    with make_training_set(spark, BLOBS) as training_set:
        for step in lloyd_iterations(training_set, centers, max_iter=3):
            spark.catalog.clearCache()
            centers = lloyd_step(BLOBS, centers)
            np.testing.assert_allclose(step.means, centers, rtol=1e-12)


def test_fit_resumes_from_checkpoint_only_for_same_points(spark, tmp_path, monkeypatch):
    passes, original_measure = [], TrainingSet.measure
    monkeypatch.setattr(
        TrainingSet,
        "measure",
        lambda *args: passes.append(1) or original_measure(*args),
    )

    def run_fit(points, partitions, stop_after, checkpoint_dir):
        passes.clear()
        with make_training_set(spark, points, partitions) as training_set:
            steps = lloyd_iterations(
                training_set, BLOBS[:5], max_iter=6, progress=checkpoint_dir
            )
            return list(islice(steps, stop_after))[-1].means, len(passes)

    expected_centers, _ = run_fit(BLOBS, 4, None, None)
    run_fit(BLOBS, 4, 4, str(tmp_path))
    resumed_centers, n_passes = run_fit(BLOBS[::-1], 3, None, str(tmp_path))
    np.testing.assert_allclose(resumed_centers, expected_centers, rtol=1e-12)
    assert n_passes == 2
    assert run_fit(BLOBS[1:], 4, None, str(tmp_path))[1] == 6


def test_sample_iterations_count_towards_max_iter(spark):
    with make_training_set(
        spark, np.random.default_rng(1).random((3000, 2))
    ) as training_set:
        initial_fit, one_iter_fit, final_fit = (
            kmeans_fit(training_set, 20, max_iter) for max_iter in (0, 1, 50)
        )
    np.testing.assert_allclose(one_iter_fit.centers, initial_fit.means)
    assert initial_fit.cost > one_iter_fit.cost > final_fit.cost


@pytest.mark.parametrize(
    "task_rows", [200, 20_000], ids=["a large group", "a small group"]
)
def test_grouped_fit_respects_max_iter(spark, monkeypatch, task_rows):
    monkeypatch.setattr(grouped_kmeans, "TASK_ROWS", task_rows)
    points = np.random.default_rng(1).random((2000, 2))
    keyed_df = make_points_df(spark, points).withColumn("key", lit("only"))

    def fit_centers(max_iter):
        scored_df = grouped_kmeans.per_group_outliers(
            keyed_df, "key", "point_id", max_iter=max_iter
        )
        return (
            to_sorted_pandas(scored_df, "point_id")
            .groupby("cluster_no")[["cx", "cy"]]
            .first()
            .to_numpy()
        )

    np.testing.assert_allclose(
        fit_centers(1), lloyd_step(minmax_scale(points), fit_centers(0))
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 1])
def test_groups_exceeding_task_row_limit_are_fitted_on_all_points(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(grouped_kmeans, "TASK_ROWS", 200)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    skewed_points = np.vstack(
        [np.zeros((2994, 2)), RNG.random((5, 2)) * 1e-6, [(1, 1)]]
    )
    groups = [
        BLOBS[:3000] * (7, 1000),
        skewed_points,
        np.full((3000, 2), 4.0),
        RNG.random((3, 2)),
    ]
    points_df = make_points_df(spark, np.vstack(groups))
    keyed_df = points_df.withColumn(
        "key", nullif(floor(col("point_id") / 3000), lit(0))
    )
    scored_pdf = to_sorted_pandas(
        grouped_kmeans.per_group_outliers(keyed_df, "key", "point_id"), "point_id"
    )
    for group_index, group in enumerate(groups):
        actual = scored_pdf[scored_pdf.point_id // 3000 == group_index].reset_index()
        scaled = minmax_scale(group)
        centers = actual.groupby("cluster_no")[["cx", "cy"]].first().to_numpy()
        np.testing.assert_array_equal(actual[["x_norm", "y_norm"]], scaled)
        np.testing.assert_array_equal(
            actual.cluster_no, squared_distances(scaled, centers).argmin(axis=1)
        )
        np.testing.assert_allclose(
            actual.threshold, reference_thresholds(actual.score, actual.cluster_no)
        )
        assert_good_fit(scaled, centers, 5)


@pytest.mark.parametrize(
    "points",
    [RNG.random((30_000, 2)), np.array(list(product(np.arange(4) / 4, repeat=2)) * 3)],
    ids=["more points than the pool", "ties and repeats"],
)
def test_farthest_first_matches_sequential_reference(spark, points):
    center_ids = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(center_ids) < 25 and min_sq_distances.any():
        center_ids.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points, points[center_ids[-1:]])[:, 0]
        )
    scaled_df = make_points_df(spark, points).toDF("point_id", "x_norm", "y_norm")
    assert (
        to_sorted_pandas(
            farthest_first_centers(scaled_df, 25), "pick_no"
        ).point_id.tolist()
        == center_ids
    )
