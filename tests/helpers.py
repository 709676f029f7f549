"""Table comparison helpers and NumPy reference implementations of the Spark algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from strayfinder.model import Bounds, Model
from strayfinder.sources.files import CommitLog
from strayfinder.sources.tables import SCHEMAS, table_path

UNIT_BOUNDS = Bounds((0.0, 0.0), (1.0, 1.0))


def run_sql(sql: str, data_dir: str, extra_tables: Sequence[str] = ()) -> pa.Table:
    """Run DuckDB SQL with all numeric input tables and any ``extra_tables`` registered as views."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, *extra_tables):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def crash_at_commit(after: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just ``after``, the first commit of the job in the block."""
    original_write = CommitLog.write

    def failing_write(*args: object) -> None:
        if after:
            original_write(*args)
        raise OSError("stopped by the test")

    with patch.object(CommitLog, "write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def make_points_df(
    spark: SparkSession, points: np.ndarray | Sequence, n_partitions: int = 4
) -> DataFrame:
    """Create a DataFrame with a zero-based ``point_id`` and ``x`` and ``y`` columns."""
    x, y = np.asarray(points, dtype=float).reshape(-1, 2).T
    table = pa.table({"point_id": np.arange(len(x)), "x": x, "y": y})
    return spark.createDataFrame(table).repartition(n_partitions)


def read_finite_points(data_dir: str) -> pd.DataFrame:
    """Read the rows of ``points`` with finite coordinates, ordered by ``point_id``."""
    sql = "SELECT point_id, source_id, x, y FROM points WHERE isfinite(x + y) ORDER BY point_id"
    return run_sql(sql, data_dir).to_pandas()


def to_sorted_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def minmax_scale(points: np.ndarray) -> np.ndarray:
    data_range = np.ptp(points, axis=0)
    return (points - points.min(axis=0)) / np.where(data_range > 0, data_range, 1)


def scale_by_model_bounds(model: Model, points: np.ndarray) -> np.ndarray:
    return (points - model.bounds.lows) / np.subtract(
        model.bounds.highs, model.bounds.lows
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distance matrix, with one row per point in ``points``."""
    return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(points.T, other_points.T))


def kmeans_cost(points: np.ndarray, centers: np.ndarray) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def lloyd_step(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels = squared_distances(points, centers).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centers)
        ]
    )


def reference_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 3) -> float:
    """Return the median k-means cost over ``n_runs`` standard k-means++ initializations."""
    costs = []
    for rng in map(np.random.default_rng, range(n_runs)):
        centers = points[[rng.integers(len(points))]]
        min_sq_dists = squared_distances(points, centers)[:, 0]
        while len(centers) < k and min_sq_dists.any():
            centers = np.vstack(
                [centers, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
            min_sq_dists = np.minimum(
                min_sq_dists, squared_distances(points, centers[-1:])[:, 0]
            )
        for _ in range(50):
            centers, prev_centers = lloyd_step(points, centers), centers
            if np.array_equal(centers, prev_centers):
                break
        costs.append(kmeans_cost(points, centers))
    return float(np.median(costs))


def assert_good_fit(points: np.ndarray, centers: np.ndarray, k: int) -> None:
    """Check the center count, cost against the reference, and convergence to within 1%."""
    assert len(centers) == min(k, len(np.unique(points, axis=0)))
    cost = kmeans_cost(points, centers)
    assert cost <= 1.25 * reference_kmeans_cost(points, k) + 1e-25
    assert kmeans_cost(points, lloyd_step(points, centers)) >= 0.99 * cost


def reference_thresholds(scores: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Group the scores by ``keys`` and return the group threshold for each score."""
    groups = pd.Series(scores).groupby(list(keys), dropna=False)
    return groups.transform(_exact_threshold).to_numpy()


def _exact_threshold(scores: pd.Series) -> float:
    """Return a four-sigma threshold that flags the same scores as exact rational arithmetic."""
    values = [Fraction(score) for score in scores]
    mean = sum(values) / len(values)
    max_sq_deviation = 16 * sum((value - mean) ** 2 for value in values) / len(values)
    max_inlier = max(
        value
        for value in values
        if value <= mean or (value - mean) ** 2 <= max_sq_deviation
    )
    return max(float(mean) + math.sqrt(max_sq_deviation), float(max_inlier))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]

    def sort_key(row: tuple) -> tuple:
        rounded = [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
        return [
            repr(row[i]) for i in non_float_indices if not isinstance(row[i], list)
        ], rounded

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b
