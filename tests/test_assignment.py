"""Pruned nearest-centre searches match a brute-force search exactly."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import timestamp_micros

from strayfinder.kernels.candidates import AxisBins, find_cell_candidates
from strayfinder.kernels.kmeans import nearest_center
from strayfinder.model import MAX_CENTERS, Model
from strayfinder.operators.assignment import (
    assign_by_deployed_model,
    assign_per_model,
    kmeans_assign,
)
from tests.helpers import (
    UNIT_BOUNDS,
    assert_same_rows,
    to_sorted_pandas,
    make_points_df,
    squared_distances,
)

RNG = np.random.default_rng(0)
ANGLES = np.linspace(0, 2 * np.pi, 60, endpoint=False)

CENTER_LAYOUTS = {
    "scattered": RNG.random((100, 2)),
    "many": RNG.random((1000, 2)),
    "single": np.array([[0.3, 0.3]]),
    "lattice": np.array(list(product(np.arange(9) / 8, repeat=2))),
    "ring": 0.5 + 0.4 * np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "huddled": np.vstack(
        [0.5 + 1e-7 * RNG.random((40, 2)), [[0.0, 0.0], [900.0, -40.0]]]
    ),
    "coinciding": np.tile(RNG.random((5, 2)), (3, 1)),
    "in a line": np.column_stack([np.full(30, 0.25), np.arange(30) / 16]),
}

POINTS = np.vstack(
    [
        RNG.random((2000, 2)),
        RNG.normal(0.5, 30, (500, 2)),
        0.5 + 1e-7 * RNG.random((300, 2)),
        [(1e100, 0.5), (0.5, -1e30), (-1e50, 1e50)],
        list(product(np.arange(-2, 19) / 16, repeat=2)),
    ]
)


@pytest.mark.parametrize("layout", CENTER_LAYOUTS)
def test_assignment_is_exact_and_breaks_ties_by_lowest_cluster_no(spark, layout):
    centers = CENTER_LAYOUTS[layout]
    assigned_df = kmeans_assign(
        make_points_df(spark, POINTS), Model("m", UNIT_BOUNDS, centers)
    )
    actual = to_sorted_pandas(assigned_df, "point_id")
    sq_distances = squared_distances(POINTS, centers)
    np.testing.assert_array_equal(actual.cluster_no, sq_distances.argmin(axis=1))
    np.testing.assert_array_equal(actual.score, np.sqrt(sq_distances.min(axis=1)))
    np.testing.assert_array_equal(actual[["cx", "cy"]], centers[actual.cluster_no])
    np.testing.assert_array_equal(
        nearest_center(POINTS.T, centers)[0], actual.cluster_no
    )


def test_assign_per_model_returns_nearest_and_runner_up_distances(spark):
    names = ["coinciding", "lattice", "ring", "scattered"]
    models = [Model(name, UNIT_BOUNDS, CENTER_LAYOUTS[name]) for name in names]
    assigned_df = assign_per_model(
        make_points_df(spark, POINTS), models, runner_up=True
    )
    actual = to_sorted_pandas(assigned_df, "model_name", "point_id")
    nearest_two = [
        np.sort(squared_distances(POINTS, model.centers))[:, :2] for model in models
    ]
    np.testing.assert_array_equal(
        actual[["score", "runner_up"]], np.sqrt(np.vstack(nearest_two))
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.data(), st.integers(1, 5))
def test_single_precision_prefilter_does_not_change_labels(data, n_dims):
    coordinates = (
        st.floats(-1e30, 1e30) | st.integers(-3, 3).map(float) | st.floats(0, 1e-20)
    )
    shapes = st.tuples(st.integers(1, 12), st.just(n_dims))
    points, centers = (
        data.draw(arrays(float, shapes, elements=coordinates)) for _ in range(2)
    )
    labels, _ = nearest_center(points.T, centers)
    np.testing.assert_array_equal(
        labels, squared_distances(points, centers).argmin(axis=1)
    )


def test_model_takes_effect_at_deployment_time(spark):
    first_model = Model("b", UNIT_BOUNDS, [[0.0, 0.0]], deployed_at=1)
    models = [
        first_model,
        replace(first_model, name="z", deployed_at=3),
        replace(first_model, name="a", deployed_at=3),
    ]
    points_df = make_points_df(spark, np.ones((5, 2))).withColumn(
        "at", timestamp_micros("point_id")
    )
    actual = to_sorted_pandas(
        assign_by_deployed_model(points_df, models, "at"), "point_id"
    )
    assert actual.model_name.tolist() == [None, "b", "b", "a", "a"]
    assert actual.score.isna().tolist() == [True, False, False, False, False]

    unassigned_df = assign_by_deployed_model(
        points_df, [replace(first_model, deployed_at=None)], "at"
    )
    assert unassigned_df.select("model_name", "score").collect() == [(None, None)] * 5


def test_reassignment_overwrites_previous_assignment(spark):
    points_df = make_points_df(spark, POINTS[:50])
    first_model, second_model = (
        Model(name, UNIT_BOUNDS, CENTER_LAYOUTS[name])
        for name in ("single", "scattered")
    )
    reassigned_df = kmeans_assign(
        assign_per_model(points_df, [first_model]), second_model
    )
    assert_same_rows(reassigned_df, kmeans_assign(points_df, second_model))


@pytest.mark.parametrize("squeeze", [1.0, 1e-7])
def test_cells_have_few_candidates_even_with_skewed_centers(squeeze):
    centers = np.vstack([CENTER_LAYOUTS["scattered"] * squeeze, [(1.0, 1.0)]])
    cells = find_cell_candidates(
        centers, *(AxisBins(values, 30) for values in centers.T), rank=1
    )
    assert np.mean([len(cell) for cell in cells]) < 3


def test_rejects_model_too_large_to_broadcast():
    with pytest.raises(ValueError, match="centres"):
        Model("m", UNIT_BOUNDS, np.zeros((MAX_CENTERS + 1, 2)))
