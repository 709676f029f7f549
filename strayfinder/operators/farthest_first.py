"""Farthest-first traversal (Gonzalez, 1985) using far fewer passes than centres.

The traversal first runs on a small candidate set. One pass over all points then finds the true
farthest point for every prefix of that traversal, and those points are added to the candidates.
This repeats until a pass finds no new candidates, so the result matches the sequential algorithm
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from strayfinder.functions.numeric import grid_bin, squared_distance
from strayfinder.kernels.arrays import batch_to_points, squared_distances
from strayfinder.model import MAX_CENTERS, SCALED_AXES
from strayfinder.sources.scratch import cached
from strayfinder.sources.tables import create_local_df

# Bins per axis of the grid that provides the initial candidates, one per cell.
_POOL_BINS = 64


class _Pick(NamedTuple):
    point_id: int
    x: float
    y: float
    gap: float | None


def farthest_first_centers(
    scaled: DataFrame, k: int = 50, id_column: str = "point_id"
) -> DataFrame:
    """Select the point with the lowest id, then repeatedly the one farthest from those selected.

    Ties are broken by the lowest id, and selection stops early once every point coincides with a
    centre. Returns ``pick_no``, the id, ``x_norm``, ``y_norm`` and ``gap``, the distance to the
    nearest previously selected centre.
    """
    if not 1 <= k <= MAX_CENTERS:
        raise ValueError(f"k must be from 1 to {MAX_CENTERS}, not {k}")
    centers: list[_Pick] = []
    with cached(
        scaled.select(col(id_column).cast("long").alias("id"), *SCALED_AXES)
    ) as points:
        candidates: set[tuple] = set()
        new_candidates = _find_extreme_points_per_cell(points)
        while not new_candidates <= candidates:
            candidates |= new_candidates
            centers = _traverse_farthest_first(sorted(candidates), k)
            new_candidates = _find_farthest_per_prefix(points, centers[: k - 1])
    schema = (
        f"pick_no int, `{id_column}` bigint, x_norm double, y_norm double, gap double"
    )
    return create_local_df(
        scaled.sparkSession,
        [(pick_no, *center) for pick_no, center in enumerate(centers, 1)],
        schema,
    )


def _find_extreme_points_per_cell(points: DataFrame) -> set[tuple]:
    midpoint_sq_distance = squared_distance(SCALED_AXES, [lit(0.5), lit(0.5)])
    cells = points.groupBy(*(grid_bin(axis, _POOL_BINS) for axis in SCALED_AXES))
    outermost_exprs = [
        max_by(column, midpoint_sq_distance) for column in points.columns
    ]
    min_id_exprs = [min_by(column, "id") for column in points.columns]
    rows = cells.agg(*outermost_exprs, *min_id_exprs).collect()
    return {row[2:5] for row in rows} | set(sorted(row[5:] for row in rows)[:1])


def _traverse_farthest_first(candidates: list[tuple], k: int) -> list[_Pick]:
    """Run farthest-first traversal on ``candidates``, which must be sorted by id."""
    points = np.array([point[1:] for point in candidates]).T
    min_sq_distances = np.full(len(candidates), np.inf)
    centers: list[_Pick] = []
    while len(centers) < k and min_sq_distances.any():
        index = int(min_sq_distances.argmax())
        centers.append(
            _Pick(
                *candidates[index],
                math.sqrt(min_sq_distances[index]) if centers else None,
            )
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points[:, [index]], points)[0]
        )
    return centers


def _find_farthest_per_prefix(points: DataFrame, centers: list[_Pick]) -> set[tuple]:
    """Find the farthest point in the full dataset for every prefix of ``centers``."""
    center_coordinates = np.array([(center.x, center.y) for center in centers]).reshape(
        -1, 2, 1
    )

    def find_farthest_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        farthest_by_step: dict[int, tuple] = {}
        for batch in batches:
            batch = batch.sort_by("id")
            ids = batch["id"].to_numpy()
            coordinates = batch_to_points(batch, SCALED_AXES)
            min_sq_distances = np.full(len(ids), np.inf)
            for step, center in enumerate(center_coordinates):
                min_sq_distances = np.minimum(
                    min_sq_distances, squared_distances(center, coordinates)[0]
                )
                index = min_sq_distances.argmax()
                candidate = (
                    -min_sq_distances[index],
                    ids[index],
                    *coordinates[:, index],
                    step,
                )
                farthest_by_step[step] = min(
                    farthest_by_step.get(step, candidate), candidate
                )
        if farthest_by_step:
            yield pa.record_batch(
                list(zip(*farthest_by_step.values())),
                ["nearness", "id", "x", "y", "step"],
            )

    partition_farthest = points.mapInArrow(
        find_farthest_in_partition,
        "nearness double, id long, x double, y double, step long",
    )
    global_farthest = partition_farthest.groupBy("step").agg(
        F.min(struct("nearness", "id", "x", "y")).alias("best")
    )
    return {row.best[1:] for row in global_farthest.collect() if row.best.nearness < 0}
