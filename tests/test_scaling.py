"""Tests for column bounds, min-max normalization and denormalization."""

from __future__ import annotations

import math

import numpy as np
import pytest

from strayfinder.model import Bounds
from strayfinder.operators import scaling
from strayfinder.operators.vectors import assemble_features
from tests.helpers import to_sorted_pandas, make_points_df


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(-10, 100), (0, 300), (30, 500)], [(0, 0), (0.25, 0.5), (1, 1)]),
        ([(1, 5), (2, 5), (3, 5)], [(0, 0), (0.5, 0), (1, 0)]),
        ([(-1.5e308, 0), (0, 0), (1.5e308, 5e-324)], [(0, 0), (0.5, 0), (1, 1)]),
    ],
    ids=["ordinary", "constant axis", "extreme spans"],
)
def test_minmax_normalize_scales_to_unit_range_and_round_trips(spark, points, expected):
    df = make_points_df(spark, points)
    scaled_df = scaling.minmax_normalize(df).drop("x", "y")
    restored_pdf = to_sorted_pandas(
        scaling.minmax_denormalize(scaled_df, scaling.compute_bounds(df)), "point_id"
    )
    np.testing.assert_array_equal(restored_pdf[["x_norm", "y_norm"]], expected)
    np.testing.assert_array_equal(restored_pdf[["x", "y"]], points)


def test_explicit_bounds_do_not_clip_values(spark):
    scaled_df = scaling.minmax_normalize(
        make_points_df(spark, [(-5, 30)]), Bounds((0.0, 0.0), (10.0, 10.0))
    )
    assert scaled_df.select("x_norm", "y_norm").collect() == [(-0.5, 3.0)]


def test_column_bounds_exclude_rows_with_any_non_finite_coordinate(spark):
    df = make_points_df(spark, [(1, 2), (3, 4), (99, math.nan), (-math.inf, -99)])
    assert scaling.column_bounds(df).collect() == [(2, 2, 1.0, 3.0, 2.0, 4.0)]


def test_assemble_features_returns_spark_ml_vectors(spark):
    features = (
        assemble_features(make_points_df(spark, [(1, 2)]), ["x", "y"]).first().features
    )
    assert features.toArray().tolist() == [1.0, 2.0]
