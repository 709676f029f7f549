"""Randomly initialised queries, verified by recomputing their output from the fitted centres."""

from __future__ import annotations

import numpy as np
import pytest

from strayfinder.operators.detection import (
    DetectionSettings,
    fit_models,
    outlier_stability,
)
from strayfinder.plans import fitting, lines_sql, points_sql
from strayfinder.plans.inputs import read_stored_points
from tests.helpers import (
    assert_good_fit,
    kmeans_cost,
    to_sorted_pandas,
    lloyd_step,
    minmax_scale,
    run_sql,
    scale_by_model_bounds,
    squared_distances,
    reference_kmeans_cost,
    reference_thresholds,
    read_finite_points,
)


@pytest.fixture(params=["typical", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def stored(data_dir):
    return read_finite_points(data_dir)[["x", "y"]].to_numpy()


def parsed(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()[["x", "y"]].to_numpy()


def extract_centers(rows):
    centers = rows.groupby("cluster_no")[["cx", "cy"]].first()
    assert centers.index.tolist() == list(range(len(centers)))
    return centers.to_numpy()


def assign_to_nearest_center(scaled, centers):
    sq_distances = squared_distances(scaled, centers)
    return sq_distances.argmin(axis=1), np.sqrt(sq_distances.min(axis=1))


def assert_sizes_and_costs(rows, scaled):
    labels, scores = assign_to_nearest_center(scaled, extract_centers(rows))
    np.testing.assert_array_equal(rows.n, np.bincount(labels, minlength=len(rows)))
    np.testing.assert_allclose(rows.cost, np.bincount(labels, scores**2, len(rows)))


@pytest.mark.parametrize(
    "query", [fitting.detect_outliers, fitting.detect_outliers_pairwise]
)
def test_detect_outliers_reports_all_centers_and_their_outliers(spark, data_dir, query):
    report = to_sorted_pandas(query(spark, data_dir), "cluster_no")
    points = parsed(lines_sql.PARSE_POINTS, data_dir)
    scaled = minmax_scale(points)
    centers = extract_centers(report)
    assert_good_fit(scaled, centers, 100)
    labels, scores = assign_to_nearest_center(scaled, centers)
    if query is fitting.detect_outliers_pairwise:
        for cluster_mask in (labels == cluster_no for cluster_no in set(labels)):
            scores[cluster_mask] = np.sqrt(
                squared_distances(scaled[cluster_mask], scaled[cluster_mask])
            ).sum(axis=1)
    thresholds = reference_thresholds(scores, labels)
    expected = np.column_stack([labels, points, scores, thresholds])[
        scores > thresholds
    ]
    actual = report.dropna(subset="x")[
        ["cluster_no", "x", "y", "score", "threshold"]
    ].to_numpy()
    np.testing.assert_allclose(
        sorted(actual.tolist()), sorted(expected.tolist()), rtol=1e-9
    )
    assert report[report.x.isna()].cluster_no.tolist() == sorted(
        set(range(100)) - set(expected[:, 0])
    )


def test_detect_and_report_scores_all_points_with_one_model(spark, data_dir):
    actual = to_sorted_pandas(fitting.detect_and_report(spark, data_dir), "x", "y")
    points = actual[["x", "y"]].to_numpy()
    assert points.tolist() == sorted(parsed(lines_sql.PARSE_POINTS, data_dir).tolist())
    assert_good_fit(minmax_scale(points), extract_centers(actual), 100)
    labels, scores = assign_to_nearest_center(
        minmax_scale(points), extract_centers(actual)
    )
    np.testing.assert_array_equal(actual[["cluster_no", "score"]].T, [labels, scores])
    np.testing.assert_allclose(actual.threshold, reference_thresholds(scores, labels))
    np.testing.assert_array_equal(
        actual.is_outlier, scores > reference_thresholds(scores, labels)
    )


def test_kmeans_sweep_fits_each_k_to_strictly_parsed_points(spark, data_dir):
    actual = to_sorted_pandas(fitting.kmeans_sweep(spark, data_dir), "k", "cluster_no")
    scaled = minmax_scale(parsed(lines_sql.PARSE_POINTS_STRICT, data_dir))
    assert actual.k.unique().tolist() == [5, 10, 20, 50]
    assert (actual.n_points == len(scaled)).all()
    for k, rows in actual.groupby("k"):
        assert_good_fit(scaled, extract_centers(rows), k)
        assert_sizes_and_costs(rows, scaled)


@pytest.mark.parametrize("query", [fitting.kmeans_fit, fitting.kmeans_fit_sampled])
def test_kmeans_fit_is_evaluated_on_all_stored_points(spark, data_dir, query):
    actual = to_sorted_pandas(query(spark, data_dir), "cluster_no")
    scaled = minmax_scale(stored(data_dir))
    assert len(actual) == 100
    assert_sizes_and_costs(actual, scaled)
    assert actual.cost.sum() <= 1.25 * reference_kmeans_cost(scaled, 100)
    if query is fitting.kmeans_fit_sampled:
        assert actual.n_sampled[0] == pytest.approx(min(len(scaled), 10_000), rel=0.05)


def test_mllib_fit_is_evaluated_on_all_points(spark, data_dir):
    actual = to_sorted_pandas(fitting.kmeans_fit_mllib(spark, data_dir), "cluster_no")
    scaled = minmax_scale(stored(data_dir))
    assert 95 <= len(
        actual
    ) <= 100 and actual.cost.sum() <= 1.5 * reference_kmeans_cost(scaled, 100)
    assert_sizes_and_costs(actual, scaled)


def test_centers_are_reported_in_scaled_and_original_units(spark, data_dir):
    actual = to_sorted_pandas(fitting.kmeans_centers(spark, data_dir), "cluster_no")
    points = stored(data_dir)
    assert_good_fit(minmax_scale(points), extract_centers(actual), 100)
    expected = extract_centers(actual) * np.ptp(points, axis=0) + points.min(axis=0)
    np.testing.assert_allclose(actual[["center_x", "center_y"]], expected)


def test_kmeans_best_of_selects_lowest_cost_run(spark, data_dir):
    actual = to_sorted_pandas(fitting.kmeans_best_of(spark, data_dir), "run_no")
    scaled = minmax_scale(stored(data_dir))
    runs = actual.groupby("run_no").first()
    assert runs.index.tolist() == [1, 2, 3]
    assert runs.index[runs.is_best].tolist() == [runs.run_cost.idxmin()]
    for run_no, rows in actual.groupby("run_no"):
        assert runs.run_cost[run_no] == pytest.approx(
            kmeans_cost(scaled, extract_centers(rows))
        )
    assert_good_fit(
        scaled, extract_centers(actual[actual.run_no == runs.run_cost.idxmax()]), 100
    )


def test_saved_model_round_trips_bounds_and_thresholds(spark, data_dir):
    actual = to_sorted_pandas(
        fitting.train_and_save_model(spark, data_dir), "cluster_no"
    )
    points = stored(data_dir)
    labels, scores = assign_to_nearest_center(
        minmax_scale(points), extract_centers(actual)
    )
    assert_good_fit(minmax_scale(points), extract_centers(actual), 100)
    bounds = actual[["x_min", "y_min", "x_max", "y_max"]].drop_duplicates()
    np.testing.assert_array_equal(bounds, [[*points.min(axis=0), *points.max(axis=0)]])
    np.testing.assert_array_equal(actual.n, np.bincount(labels, minlength=100))
    np.testing.assert_allclose(
        actual.threshold[labels], reference_thresholds(scores, labels)
    )


def test_each_source_is_scored_by_its_own_model(spark, data_dir):
    actual = to_sorted_pandas(fitting.per_source_outliers(spark, data_dir), "point_id")
    points = read_finite_points(data_dir)
    assert actual.point_id.tolist() == points.point_id.tolist()
    reference_cost = next_iteration_cost = 0.0
    for _, rows in actual.groupby("source_id", dropna=False):
        scaled = minmax_scale(points.loc[rows.index, ["x", "y"]].to_numpy())
        labels, scores = assign_to_nearest_center(scaled, extract_centers(rows))
        assert rows.cluster_no.nunique() == min(5, len(np.unique(scaled, axis=0)))
        np.testing.assert_array_equal(rows[["cluster_no", "score"]].T, [labels, scores])
        np.testing.assert_array_equal(
            rows.is_outlier, scores > reference_thresholds(scores, labels)
        )
        reference_cost += reference_kmeans_cost(scaled, 5)
        next_iteration_cost += kmeans_cost(
            scaled, lloyd_step(scaled, extract_centers(rows))
        )
    assert (actual.score**2).sum() <= min(
        1.25 * reference_cost, next_iteration_cost / 0.99
    )


def test_vectors_are_scored_on_all_dimensions(spark, data_dir):
    actual = to_sorted_pandas(fitting.vector_outliers(spark, data_dir), "vector_id")
    vectors = run_sql(
        f"{points_sql.VECTOR_NORMALIZE} ORDER BY vector_id", data_dir
    ).to_pandas()
    scaled = np.stack(vectors.scaled)
    centers = np.stack(actual.groupby("cluster_no").center.first())
    labels, scores = assign_to_nearest_center(scaled, centers)
    assert_good_fit(scaled, centers, 20)
    np.testing.assert_array_equal(
        actual[["vector_id", "cluster_no"]].T, [vectors.vector_id, labels]
    )
    np.testing.assert_allclose(actual.score, scores)
    np.testing.assert_array_equal(
        actual.is_outlier, scores > reference_thresholds(scores, labels)
    )


def test_outlier_stability_counts_runs_that_flag_each_point(spark, data_dir):
    settings = DetectionSettings(k=8, runs=5)
    points_df = read_stored_points(spark, data_dir)
    points = read_finite_points(data_dir)
    flag_counts = np.zeros(len(points), dtype=int)
    for model, _ in fit_models(points_df, [settings.k] * settings.runs, settings):
        labels, scores = assign_to_nearest_center(
            scale_by_model_bounds(model, stored(data_dir)), model.centers
        )
        flag_counts += scores > reference_thresholds(scores, labels)
    actual = to_sorted_pandas(
        outlier_stability(points_df, "point_id", settings), "point_id"
    )
    assert actual.point_id.tolist() == points.point_id[flag_counts > 0].tolist()
    np.testing.assert_array_equal(actual.n_flagged, flag_counts[flag_counts > 0])
    np.testing.assert_array_equal(actual.is_firm, actual.n_flagged >= 4)


@pytest.mark.parametrize(
    "query",
    [
        fitting.detect_outliers,
        fitting.detect_outliers_pairwise,
        fitting.vector_outliers,
        fitting.per_source_outliers,
        fitting.outlier_stability,
        fitting.train_and_save_model,
        fitting.kmeans_fit,
        fitting.kmeans_fit_mllib,
        fitting.kmeans_centers,
        fitting.kmeans_best_of,
        fitting.kmeans_sweep,
        fitting.kmeans_fit_sampled,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
