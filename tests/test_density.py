"""Density-based clustering of alerts matches a brute-force pairwise reference."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from strayfinder.model import Model
from strayfinder.operators.density import find_emerging_groups
from strayfinder.plans import outliers, streams_sql
from strayfinder.sources.models import load_model
from tests.helpers import (
    UNIT_BOUNDS,
    to_sorted_pandas,
    make_points_df,
    run_sql,
    scale_by_model_bounds,
    squared_distances,
)

RNG = np.random.default_rng(0)
# Without thresholds, this model flags every point.
UNCALIBRATED_MODEL = Model("m", UNIT_BOUNDS, [[0.0, 0.0]])

POINT_LAYOUTS = {
    "about as dense as is needed": RNG.random((3000, 2)) * 0.9 - 0.3,
    "a hot spot, a stuck value, a chain and far strays": np.vstack(
        [
            RNG.normal(0.5, 0.004, (3000, 2)),
            np.full((2500, 2), -0.25),
            np.column_stack([np.arange(500) * 0.006, np.full(500, 2.0)]),
            np.full((7, 2), 1e30),
            [(1e30, 0), (-1e12, 3)],
        ]
    ),
    "exactly one radius apart": np.array(list(product(np.arange(25) * 0.02, repeat=2))),
}


def brute_force_clusters(
    ids: np.ndarray, alerts: np.ndarray, n_points: int
) -> np.ndarray:
    adjacency = np.sqrt(squared_distances(alerts, alerts)) <= 0.02
    unvisited_core = adjacency.sum(axis=1) >= max(5, n_points / 1000)
    expected = np.full((len(alerts), 4), np.nan)
    while unvisited_core.any():
        component = frontier = np.arange(len(alerts)) == unvisited_core.argmax()
        while (
            frontier := adjacency[frontier].any(axis=0) & unvisited_core & ~component
        ).any():
            component = component | frontier
        expected[component] = (
            ids[component].min(),
            component.sum(),
            *alerts[component].mean(axis=0),
        )
        unvisited_core &= ~component
    return np.column_stack([ids, expected])


@pytest.mark.parametrize("layout", POINT_LAYOUTS)
def test_emerging_groups_match_brute_force(spark, layout):
    points = POINT_LAYOUTS[layout]
    groups_df = find_emerging_groups(
        make_points_df(spark, points), UNCALIBRATED_MODEL, "point_id"
    )
    expected = brute_force_clusters(np.arange(len(points)), points, len(points))
    assert 0 < np.isnan(expected[:, 1]).sum() < len(points)
    np.testing.assert_allclose(
        to_sorted_pandas(groups_df, "point_id"), expected, rtol=1e-11, atol=1e-14
    )


def test_emerging_clusters_query_groups_stream_alerts(spark, typical):
    alerts = (
        run_sql(streams_sql.STREAM_OUTLIER_ALERTS, typical)
        .sort_by("message_id")
        .to_pandas()
    )
    scaled = scale_by_model_bounds(
        load_model(spark, typical), alerts[["x", "y"]].to_numpy()
    )
    n_messages = sum(
        run_sql(streams_sql.STREAM_RUNNING_BOUNDS, typical)["n"].to_pylist()
    )
    actual = to_sorted_pandas(outliers.emerging_clusters(spark, typical), "message_id")
    assert actual.group_id.notna().any()
    expected = brute_force_clusters(alerts.message_id.to_numpy(), scaled, n_messages)
    np.testing.assert_allclose(actual, expected, rtol=1e-13)


def test_empty_input_returns_no_rows(spark, empty):
    assert outliers.emerging_clusters(spark, empty).collect() == []
