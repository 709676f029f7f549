"""Distance sums and nearest neighbours across many tiles match a brute-force reference."""

from __future__ import annotations

import tracemalloc
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from strayfinder.kernels.distance_sums import direct_sums, distance_sums
from strayfinder.kernels.tiles import BoundingBox, TileTree
from strayfinder.model import Model
from strayfinder.operators import condensing, joins, tiling
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.medoids import TIE_TOLERANCE, cluster_medoids
from strayfinder.operators.neighbors import score_locations_by_neighbors
from strayfinder.operators.pairwise import (
    detector_agreement,
    pairwise_distance_outliers,
    pairwise_distance_sum,
)
from strayfinder.plans import distances, distances_sql
from strayfinder.sources.scratch import cached
from tests import odd_tables
from tests.helpers import (
    UNIT_BOUNDS,
    to_sorted_pandas,
    make_points_df,
    run_sql,
    squared_distances,
    reference_thresholds,
)

TWO_CLUSTER_MODEL = Model("m", UNIT_BOUNDS, [[0.3, 0.5], [1.3, 0.5]])


def make_point_layouts(size: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    angles = rng.random(size) * 2 * np.pi
    outliers = rng.normal(0.5, 3, (40, 2))
    return {
        "tight spot and strays": np.vstack(
            [rng.normal(0.3, 1e-4, (size, 2)), outliers]
        ),
        "stuck value": np.vstack([rng.random((size, 2)), np.full((size // 2, 2), 0.4)]),
        "ring": 0.5 + 0.4 * np.column_stack([np.cos(angles), np.sin(angles)]),
        "line": np.column_stack([rng.random(size), np.full(size, 0.5)]),
        "lattice": np.array(list(product(np.arange(int(size**0.5)) / 64, repeat=2))),
    }


POINT_LAYOUTS = make_point_layouts(3000)


@pytest.fixture
def small_tiles(monkeypatch):
    """Lower the tile and join limits so a few thousand points exercise the large-scale code paths."""
    monkeypatch.setattr(tiling, "MIN_TILE_SPOTS", 150)
    monkeypatch.setattr(tiling, "MAX_TILE_SPOTS", 150)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", 100)


def exact_distance_sums(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    labels = squared_distances(points, TWO_CLUSTER_MODEL.centers).argmin(axis=1)
    return (
        np.sqrt(squared_distances(points, points)) * (labels[:, None] == labels)
    ).sum(axis=1), labels


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_distance_sums_include_all_cluster_members(spark, shape):
    sums, labels = exact_distance_sums(POINT_LAYOUTS[shape])
    actual = to_sorted_pandas(
        pairwise_distance_sum(
            make_points_df(spark, POINT_LAYOUTS[shape]), TWO_CLUSTER_MODEL
        ),
        "point_id",
    )
    np.testing.assert_allclose(actual.score, sums, rtol=1e-10)
    np.testing.assert_allclose(
        actual.threshold, reference_thresholds(sums, labels), rtol=1e-10
    )
    np.testing.assert_array_equal(actual.n, np.bincount(labels)[labels])
    assert (actual.groupby(["x", "y"]).score.nunique() == 1).all()


def test_distance_sums_peak_memory_is_bounded_for_deeply_split_tile():
    rng = np.random.default_rng(0)
    outliers = np.tile(0.5 ** np.arange(30), (2, 1))
    points = np.hstack([outliers, rng.normal(0, 1e-10, (2, 60_000))])
    weighted = np.vstack([points, rng.integers(1, 4, points.shape[1])])
    original = weighted.copy()
    tracemalloc.start()
    try:
        sums = distance_sums(points, weighted)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * weighted.nbytes
    np.testing.assert_array_equal(weighted, original)
    np.testing.assert_allclose(
        sums[:200], direct_sums(points[:, :200], weighted), rtol=1e-10
    )


@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_distance_sums_in_large_tile_are_within_tolerance(shape):
    points, weights = np.unique(
        make_point_layouts(20_000)[shape], axis=0, return_counts=True
    )
    sums = distance_sums(points.T, np.vstack([points.T, weights]))
    expected = np.sqrt(squared_distances(points[::23], points)) @ weights
    np.testing.assert_allclose(sums[::23], expected, rtol=1e-10)


@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_medoids_match_brute_force_including_ties(spark, monkeypatch, shape):
    monkeypatch.setattr(tiling, "MIN_TILE_SPOTS", 1000)
    sums, labels = exact_distance_sums(POINT_LAYOUTS[shape])
    is_tied = sums <= np.array(
        [sums[labels == cluster_no].min() for cluster_no in (0, 1)]
    )[labels] * (1 + TIE_TOLERANCE)
    medoids_df = cluster_medoids(
        kmeans_assign(make_points_df(spark, POINT_LAYOUTS[shape]), TWO_CLUSTER_MODEL)
    )
    expected = [
        np.flatnonzero(is_tied & (labels == cluster_no))[0] for cluster_no in (0, 1)
    ]
    assert to_sorted_pandas(medoids_df, "cluster_no").point_id.tolist() == expected


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_finds_neighbors_across_tiles_and_clusters(spark, shape):
    points = POINT_LAYOUTS[shape]
    assigned_df = kmeans_assign(make_points_df(spark, points), TWO_CLUSTER_MODEL)
    actual = to_sorted_pandas(
        tiling.join_location_scores(
            score_locations_by_neighbors(assigned_df, 10), assigned_df
        ),
        "point_id",
    )
    expected = np.sqrt(np.sort(squared_distances(points, points))[:, :11]).sum(axis=1)
    np.testing.assert_allclose(actual.score, expected, rtol=1e-12)


@pytest.mark.parametrize(
    ("points", "scores"),
    [
        ([(0, 0)], [0]),
        ([(0, 0), (0, 0), (3, 4)], [5, 10]),
    ],
    ids=["one", "three"],
)
def test_score_uses_all_neighbors_when_fewer_than_k(spark, points, scores):
    locations_df = score_locations_by_neighbors(
        kmeans_assign(make_points_df(spark, points), TWO_CLUSTER_MODEL), 10
    )
    assert to_sorted_pandas(locations_df, "x_norm").score.tolist() == scores


@pytest.mark.usefixtures("small_tiles")
@pytest.mark.parametrize("shape", ["tight spot and strays", "stuck value", "line"])
@pytest.mark.parametrize("one_pass_tiles", [1000, 1], ids=["in one pass", "in several"])
def test_tiles_do_not_exceed_max_size(spark, monkeypatch, shape, one_pass_tiles):
    monkeypatch.setattr(tiling, "ONE_PASS_TILES", one_pass_tiles)
    locations_df = tiling.distinct_locations(
        kmeans_assign(make_points_df(spark, POINT_LAYOUTS[shape]), TWO_CLUSTER_MODEL)
    )
    with cached(locations_df) as locations_df:
        tiled_df = tiling.plan_tiles(locations_df, col("cluster_no")).place(
            locations_df
        )
        sizes = to_sorted_pandas(tiled_df, "tile").tile.value_counts()
    assert (
        tiling.MAX_TILE_SPOTS / 8 < sizes.mean()
        and sizes.max() <= tiling.MAX_TILE_SPOTS
    )


def test_bounding_boxes_are_not_split_below_float_precision():
    points = 0.5 + np.spacing(0.5) * np.array([[0, 1, 4], [0, 0, 4]])
    tree, _ = TileTree.build({0: BoundingBox.around(points)}, set(), capacity=1)
    counts = tree.count_below(
        tree.leaves, np.zeros(3, dtype=int), points, depth=20, least=0
    )
    assert counts.shape[1] < 32


def make_uniform_ring(size: int) -> np.ndarray:
    angles = np.arange(size) * 2 * np.pi / size
    return 0.1 * np.column_stack([np.cos(angles), np.sin(angles)])


@pytest.mark.parametrize("tile_spots", [25_000, 1500], ids=["in one tile", "in many"])
def test_uniform_rings_have_no_outliers_at_any_size(
    spark, monkeypatch, tmp_path, tile_spots
):
    monkeypatch.setattr(tiling, "MAX_TILE_SPOTS", tile_spots)
    centers_by_size = {
        4000: (0.25, 0.25),
        4001: (0.75, 0.25),
        6000: (0.25, 0.75),
        20_000: (0.75, 0.75),
    }
    rings = np.vstack(
        [make_uniform_ring(size) + center for size, center in centers_by_size.items()]
    ) * (128, 1024)
    points = [
        (point_id, 1, None, x, y) for point_id, (x, y) in enumerate(rings.tolist())
    ]
    data_dir = odd_tables.write(tmp_path, odd_tables.catalog() | {"points": points})
    assert distances.pairwise_distance_outliers(spark, data_dir).collect() == []
    assert distances.detector_agreement(spark, data_dir).collect() == []


@pytest.mark.parametrize("side", [-1, 1], ids=["just below", "just above"])
def test_outlier_flag_near_threshold_matches_brute_force(spark, monkeypatch, side):
    monkeypatch.setattr(tiling, "MAX_TILE_SPOTS", 1500)
    inliers = np.random.default_rng(0).random((4100, 2))
    inlier_sums = np.sqrt(squared_distances(inliers, inliers)).sum(axis=1)
    x, step = 1.5, 0.5
    for _ in range(55):
        candidate_distances = np.hypot(*(inliers - (x, 0.5)).T)
        sums = np.append(inlier_sums + candidate_distances, candidate_distances.sum())
        relative_margin = sums[-1] / (sums.mean() + 4 * sums.std()) - 1
        x = x - np.sign(relative_margin - side * 3e-12) * step
        step = step / 2
    points_df = make_points_df(spark, np.vstack([inliers, (x, 0.5)]))
    flagged = pairwise_distance_outliers(
        points_df, Model("m", UNIT_BOUNDS, [[0.5, 0.5]])
    ).collect()
    assert [row.point_id for row in flagged] == [len(inliers)] * (side > 0)
    assert all(row.score == pytest.approx(sums[-1], rel=1e-14) for row in flagged)


def test_both_detectors_count_duplicate_points(spark):
    points_df = make_points_df(spark, [(0, 0)] * 19 + [(3, 4)])
    (flagged,) = detector_agreement(
        points_df, Model("m", UNIT_BOUNDS, [[0.15, 0.2]])
    ).collect()
    assert (flagged.point_id, flagged.by_center, flagged.by_pairwise) == (
        19,
        True,
        True,
    )
    assert (flagged.center_score, flagged.pairwise_score) == pytest.approx((4.75, 95))


@pytest.mark.parametrize("shape", POINT_LAYOUTS)
def test_approx_sums_are_within_tolerance_after_tree_aggregation(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(condensing, "FAN_IN", 2)
    sums, _ = exact_distance_sums(POINT_LAYOUTS[shape])
    approx_df = condensing.approx_distance_sum(
        make_points_df(spark, POINT_LAYOUTS[shape], 5), TWO_CLUSTER_MODEL
    )
    actual = to_sorted_pandas(approx_df, "point_id")
    np.testing.assert_allclose(actual.score, sums, rtol=0.01)
    assert (actual.score <= sums * (1 + 1e-12)).all()
    assert (actual.groupby(["x", "y"]).score.nunique() == 1).all()


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_approx_sums_are_within_tolerance_and_determine_thresholds(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = (
        run_sql(distances_sql.PAIRWISE_DISTANCE_SUM, data_dir)
        .sort_by("point_id")
        .to_pandas()
    )
    actual = to_sorted_pandas(
        distances.approx_pairwise_outliers(spark, data_dir), "point_id"
    )
    np.testing.assert_array_equal(
        actual[["point_id", "cluster_no"]], exact[["point_id", "cluster_no"]]
    )
    np.testing.assert_allclose(actual.score, exact.score, rtol=0.01)
    np.testing.assert_allclose(
        actual.threshold, reference_thresholds(actual.score, actual.cluster_no)
    )
    np.testing.assert_array_equal(actual.is_outlier, actual.score > actual.threshold)
