"""Sketches, samples and summaries match exact results within their stated error bounds."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from strayfinder.model import Model
from strayfinder.operators import condensing, silhouette
from strayfinder.operators.comparison import merge_clusters
from strayfinder.plans import (
    clusters,
    clusters_sql,
    distances,
    outliers,
    outliers_sql,
    points,
)
from strayfinder.plans.inputs import read_scored_points, load_sweep_models
from tests.helpers import (
    UNIT_BOUNDS,
    kmeans_cost,
    to_sorted_pandas,
    make_points_df,
    minmax_scale,
    run_sql,
    scale_by_model_bounds,
    squared_distances,
    read_finite_points,
)


@pytest.fixture(params=["typical", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assigned(data_dir):
    return run_sql(clusters_sql.KMEANS_ASSIGN, data_dir).to_pandas()


def assert_quantile(estimate, values, p):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(ranks - p * len(values)).min() <= 0.001 * len(values) + 1


def exact_silhouette(scaled, centers):
    _, labels, sizes = np.unique(
        squared_distances(scaled, centers).argmin(axis=1), False, True, True
    )
    membership = np.eye(len(sizes))[labels]
    sums = np.vstack(
        [
            np.sqrt(squared_distances(chunk, scaled)) @ membership
            for chunk in np.array_split(scaled, 200)
        ]
    )
    intra_dist = (sums * membership).sum(axis=1) / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    ).mean()


def assert_good_summary(summary, scaled):
    locations = summary[["x_norm", "y_norm"]].to_numpy()
    rng = np.random.default_rng(0)
    assert len(np.unique(locations, axis=0)) == len(locations) <= 5000
    assert ((locations >= 0) & (locations <= 1)).all() and (summary.weight > 0).all()
    assert summary.weight.sum() == len(scaled) == summary.n_points[0]
    for k in (5, 10, 20, 50, 100) * 4:
        centers = rng.choice(scaled, k)
        estimate = squared_distances(locations, centers).min(axis=1) @ summary.weight
        assert estimate == pytest.approx(kmeans_cost(scaled, centers), rel=0.05)


def test_score_quantiles(spark, data_dir):
    actual = to_sorted_pandas(
        clusters.approx_score_quantiles(spark, data_dir), "cluster_no"
    )
    groups = assigned(data_dir).groupby("cluster_no").score
    for row, (cluster_no, scores) in zip(actual.itertuples(), groups, strict=True):
        assert (row.cluster_no, row.n) == (cluster_no, len(scores))
        for estimate, p in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_quantile(estimate, scores, p)


def test_source_profiles(spark, data_dir):
    actual = to_sorted_pandas(points.approx_point_profile(spark, data_dir), "source_id")
    groups = read_finite_points(data_dir).groupby("source_id", dropna=False)
    for (_, row), (_, rows) in zip(actual.iterrows(), groups, strict=True):
        assert row.n == len(rows)
        assert row.n_distinct == pytest.approx(
            len(set(zip(rows.x, rows.y))), rel=0.05, abs=2
        )
        for axis in "xy":
            assert_quantile(row[f"{axis}_low"], rows[axis], 0.01)
            assert_quantile(row[f"{axis}_high"], rows[axis], 0.99)


def test_sweep_model_silhouettes(spark, data_dir):
    actual = to_sorted_pandas(clusters.approx_silhouette(spark, data_dir), "model_name")
    stored_points = read_finite_points(data_dir)[["x", "y"]].to_numpy()
    exact = [
        exact_silhouette(scale_by_model_bounds(m, stored_points), m.centers)
        for m in load_sweep_models(spark, data_dir)
    ]
    assert (actual.n_points == len(stored_points)).all()
    np.testing.assert_allclose(actual.silhouette, exact, atol=0.005)


def test_silhouette_of_dense_blob_on_cluster_boundary(spark):
    rng = np.random.default_rng(0)
    coordinates = np.vstack([rng.normal(0.5, 1e-6, (3000, 2)), [(9.0, 9.0)]])
    split_model = Model("cut", UNIT_BOUNDS, [(0.0, 0.5), (1.0, 0.5), (8.0, 8.0)])
    unsplit_model = Model("whole", UNIT_BOUNDS, [(0.0, 0.0), (99.0, 99.0)])
    actual = to_sorted_pandas(
        silhouette.approx_silhouette(
            make_points_df(spark, coordinates), [split_model, unsplit_model]
        ),
        "model_name",
    )
    np.testing.assert_allclose(
        actual.silhouette,
        [exact_silhouette(coordinates, split_model.centers), np.nan],
        atol=0.005,
    )


def test_weighted_summary_approximates_kmeans_cost(spark, data_dir):
    summary = to_sorted_pandas(points.weighted_point_summary(spark, data_dir), "weight")
    assert_good_summary(
        summary, minmax_scale(read_finite_points(data_dir)[["x", "y"]].to_numpy())
    )


def test_weighted_summary_of_uniform_points(spark):
    uniform_points = np.random.default_rng(0).random((60_000, 2))
    scaled_df = make_points_df(spark, uniform_points).toDF(
        "point_id", "x_norm", "y_norm"
    )
    assert_good_summary(
        to_sorted_pandas(condensing.weighted_point_summary(scaled_df), "weight"),
        uniform_points,
    )


def test_scatter_sample_keeps_outliers_and_is_stratified_by_cluster(spark, data_dir):
    sample = to_sorted_pandas(outliers.scatter_sample(spark, data_dir), "point_id")
    outlier_ids = run_sql(outliers_sql.CENTER_DISTANCE_OUTLIERS, data_dir)[
        "point_id"
    ].to_pylist()
    assignments = assigned(data_dir)
    inlier_counts = (
        assignments[~assignments.point_id.isin(outlier_ids)]
        .groupby("cluster_no")
        .size()
    )
    assert sample.point_id[sample.is_outlier].tolist() == sorted(outlier_ids)
    assert (sample.weight[sample.is_outlier] == 1).all()
    sampled_inliers = sample[~sample.is_outlier].groupby("cluster_no")
    assert sampled_inliers.size().equals(inlier_counts.clip(upper=50))
    np.testing.assert_allclose(sampled_inliers.weight.sum(), inlier_counts)
    assert to_sorted_pandas(
        outliers.scatter_sample(spark, data_dir), "point_id"
    ).equals(sample)


@pytest.mark.parametrize("n_groups", [3, 10])
def test_merging_clusters_follows_wards_criterion(spark, data_dir, n_groups):
    members = {
        cluster_no: rows[["x_norm", "y_norm"]].to_numpy()
        for cluster_no, rows in assigned(data_dir).groupby("cluster_no")
    }
    group_ids = {cluster_no: cluster_no for cluster_no in members}
    while len(members) > n_groups:
        means = {cluster_no: rows.mean(axis=0) for cluster_no, rows in members.items()}
        _, a, b = min(
            (
                ((means[a] - means[b]) ** 2).sum()
                / (1 / len(members[a]) + 1 / len(members[b])),
                a,
                b,
            )
            for a, b in combinations(members, 2)
        )
        members[a] = np.vstack([members[a], members.pop(b)])
        group_ids = {
            cluster_no: a if group_id == b else group_id
            for cluster_no, group_id in group_ids.items()
        }
    actual = (
        merge_clusters(read_scored_points(spark, data_dir), n_groups)
        .drop("n")
        .collect()
    )
    assert actual == [
        (cluster_no, group_id, len(members[group_id]))
        for cluster_no, group_id in group_ids.items()
    ]


@pytest.mark.parametrize(
    "query",
    [
        clusters.approx_score_quantiles,
        clusters.merge_clusters,
        distances.approx_pairwise_outliers,
        outliers.scatter_sample,
        outliers.write_outliers,
        points.approx_point_profile,
        points.weighted_point_summary,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_empty_input_returns_null_silhouette(spark, empty):
    silhouette_df = clusters.approx_silhouette(spark, empty).select(
        "n_points", "silhouette"
    )
    assert silhouette_df.collect() == [(0, None)] * 4
