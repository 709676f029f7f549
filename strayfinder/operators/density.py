"""Density-based clustering of outliers, to find new patterns for which a model has no centre.

Neighbours are counted between grid cells to avoid an all-pairs comparison. A pair of cells whose
points are all within the radius of each other, or all beyond it, is resolved in one step. Other
cells are subdivided only while they can affect the result, down to single locations if necessary.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from strayfinder.functions.moments import is_alert
from strayfinder.model import SCALED_AXES, Model
from strayfinder.operators.thresholds import score_points
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import create_local_df

# A point's neighbourhood spans 25 level-0 cells, so at most 25 * MAX_ONE_IN can hold a dense point.
MAX_ONE_IN = 4000

# Side of a level-0 (coarsest) cell relative to the radius, so that all its points are neighbours.
_CELL_SIDE_RATIO = 0.7
_NEIGHBOR_CELL_RANGE = math.ceil(1 / _CELL_SIDE_RATIO)
# Number of subdivisions per axis at each refinement level.
_CELL_SUBDIVISIONS = 8


def find_emerging_groups(
    points: DataFrame,
    model: Model,
    id_column: str,
    radius: float = 0.02,
    min_points: int = 5,
    one_in: int = 1000,
) -> DataFrame:
    """Return one row per finite point flagged by a calibrated model, with its dense group.

    An alert is dense if the number of alerts within ``radius`` of it in scaled units, including
    itself, is at least ``min_points`` and at least ``1 / one_in`` of all points. Groups are the
    connected components of dense alerts within ``radius`` of each other. Each row has ``group_id``
    (the group's lowest id), ``group_size`` and the group's scaled mean ``cx``, ``cy``. All four are
    null for alerts that are not dense.
    """
    if radius <= 0 or not 1 <= one_in <= MAX_ONE_IN:
        raise ValueError(
            f"the radius must be positive, and one_in from 1 to {MAX_ONE_IN}"
        )
    observation = Observation()
    scored = score_points(points.observe(observation, F.count("*").alias("n")), model)
    alerts = materialize(scored.filter(is_alert()).select(id_column, *SCALED_AXES))
    min_neighbors = (
        min_points
        if alerts.isEmpty()
        else max(min_points, -(-observation.get["n"] // one_in))
    )

    labelled = alerts.withColumn("is_dense", lit(False))
    for level, dense_cells in enumerate(
        _iter_qualifying_keys(alerts, radius, min_neighbors, col("own.cell"))
    ):
        labelled = labelled.join(
            dense_cells, _grid_cell(level, radius) == col("question"), "left"
        )
        is_dense = col("is_dense") | col("question").isNotNull()
        labelled = labelled.select(*alerts.columns, is_dense.alias("is_dense"))
    labelled = materialize(
        labelled.withColumn("home", when(col("is_dense"), _grid_cell(0, radius)))
    )

    dense_alerts = labelled.filter("is_dense")
    edge_key = array("own.home", "other.home")
    edges = (
        row.question
        for edges_df in _iter_qualifying_keys(dense_alerts, radius, 1, edge_key)
        for row in edges_df.collect()
    )
    schema = "home struct<i: double, j: double>, group int"
    cell_groups = create_local_df(
        points.sparkSession, _label_connected_components(edges).items(), schema
    )
    groups = dense_alerts.join(broadcast(cell_groups), "home").groupBy("group")
    group_stats = groups.agg(
        F.min(id_column).alias("group_id"),
        F.count("*").alias("group_size"),
        avg("x_norm").alias("cx"),
        avg("y_norm").alias("cy"),
    )
    enriched = labelled.join(
        broadcast(cell_groups.join(group_stats, "group")), "home", "left"
    )
    return enriched.select(id_column, "group_id", "group_size", "cx", "cy")


def _grid_cell(level: int, radius: float) -> Column:
    """Return a point's cell at ``level``. Indices are doubles because outliers are unbounded."""

    def cell_index(axis: str) -> Column:
        position = (
            col(axis) / (_CELL_SIDE_RATIO * radius) * float(_CELL_SUBDIVISIONS**level)
        )
        return when(
            F.abs(position) < 2.0**52, floor(position).cast("double")
        ).otherwise(position)

    return struct(cell_index("x_norm").alias("i"), cell_index("y_norm").alias("j"))


def _cell_bounding_boxes(points: DataFrame, level: int, radius: float) -> DataFrame:
    """Return the bounding ``box`` of each cell's points and its ``parent`` cell one level up."""
    cell_levels = {"home": 0, "parent": max(level - 1, 0), "cell": level}
    bound_exprs = [
        agg_func(axis).alias(f"{name}_{axis}")
        for axis in SCALED_AXES
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    grouped = points.groupBy(
        *(
            _grid_cell(cell_level, radius).alias(name)
            for name, cell_level in cell_levels.items()
        )
    )
    cell_stats = grouped.agg(F.count("*").alias("n"), *bound_exprs)
    return cell_stats.select("parent", struct("*").alias("box"))


def _iter_qualifying_keys(
    points: DataFrame, radius: float, min_neighbors: int, group_key: Column
) -> Iterator[DataFrame]:
    """Yield the keys confirmed to reach ``min_neighbors`` at each grid level, coarsest first.

    Pairs of ``own`` and ``other`` boxes are grouped by ``group_key``, returned as ``question``.
    All points of an ``other`` box count towards the key if that box is entirely within the radius
    of the ``own`` box.
    """
    boxes = _cell_bounding_boxes(points, 0, radius)
    offsets = range(-_NEIGHBOR_CELL_RANGE, _NEIGHBOR_CELL_RANGE + 1)
    neighbor_cells = [
        expr(f"struct(parent.i + {i} AS i, parent.j + {j} AS j)")
        for i in offsets
        for j in offsets
    ]
    query_boxes = boxes.select(
        col("box").alias("own"),
        explode(array_distinct(array(*neighbor_cells))).alias("parent"),
        lit(0).alias("sure"),
    )
    min_distance, max_distance = _box_distance_bounds()
    for level in count(1):
        candidate_pairs = query_boxes.join(
            boxes.withColumnRenamed("box", "other"), "parent"
        )
        pairs = materialize(
            candidate_pairs.filter(min_distance <= radius).select(
                group_key.alias("question"),
                col("own.cell").alias("own_cell"),
                col("other.cell").alias("other_cell"),
                col("sure").alias("before"),
                "other.n",
                (max_distance <= radius).alias("is_within"),
            )
        )
        count_bounds = pairs.groupBy("question").agg(
            expr("max(before) + sum(if(is_within, n, 0)) AS sure"),
            expr("max(before) + sum(n) AS possible"),
        )
        yield count_bounds.filter(col("sure") >= min_neighbors).select("question")
        unresolved = count_bounds.filter(
            (col("sure") < min_neighbors) & (col("possible") >= min_neighbors)
        )
        if unresolved.isEmpty():
            return
        boxes = _cell_bounding_boxes(points, level, radius)
        query_boxes = (
            pairs.filter("NOT is_within")
            .join(unresolved, "question")
            .join(boxes.toDF("own_cell", "own"), "own_cell")
            .select("own", col("other_cell").alias("parent"), "sure")
        )


def _box_distance_bounds() -> tuple[Column, Column]:
    """Return the minimum and maximum distance between the ``own`` and ``other`` boxes."""
    min_squared = max_squared = lit(0.0)
    for axis in SCALED_AXES:
        gap_above = col(f"own.low_{axis}") - col(f"other.high_{axis}")
        gap_below = col(f"other.low_{axis}") - col(f"own.high_{axis}")
        gap = greatest(gap_above, gap_below, lit(0.0))
        span = least(gap_above, gap_below)
        min_squared = min_squared + gap * gap
        max_squared = max_squared + span * span
    return sqrt(min_squared), sqrt(max_squared)


def _label_connected_components(edges: Iterable[list[tuple]]) -> dict[tuple, int]:
    """Map each cell in ``edges`` to the label of its connected component."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[tuple(source)].append(tuple(target))
    labels: dict[tuple, int] = {}
    for label, start in enumerate(adjacency):
        stack = [start]
        while stack:
            cell = stack.pop()
            if cell not in labels:
                labels[cell] = label
                stack += adjacency[cell]
    return labels
