"""Spatial partitioning that co-locates nearby points and limits the load on each task.

Points are first deduplicated into *locations* with a ``weight``, which removes skew from repeated
values. Locations are then partitioned into rectangular tiles. Tasks count the locations per box,
and only boxes over capacity are split, so tile size stays bounded regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, when

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier, score_moments, sigma_threshold
from strayfinder.kernels.arrays import batch_to_points
from strayfinder.kernels.tiles import BoundingBox, TileTree
from strayfinder.model import MAX_CENTERS, SCALED_AXES
from strayfinder.operators.joins import GroupSummary
from strayfinder.operators.thresholds import (
    collect_by_cluster,
    merge_stats,
    with_cluster_values,
)
from strayfinder.sources.tables import collect_at_most

LOCATION_KEY = ("cluster_no", *SCALED_AXES)
WEIGHTED_POINT_COLUMNS = (*SCALED_AXES, "weight")

# Tiles are sized to use every core, within these limits on the number of locations per tile.
MIN_TILE_SPOTS = 25_000
MAX_TILE_SPOTS = 500_000

# Fraction of a tile's locations that may go uncounted because tasks do not report small counts.
_MIN_REPORTED_SHARE = 1 / 8
_LOCATION_BATCH_SIZE = 200_000
# Up to this many tiles, a task has enough locations in each oversized box to split it fully in one
# pass. Above it, tasks would track individual locations, so each pass descends only a few levels.
ONE_PASS_TILES = 1000
_ALL_HALVINGS, _FEW_HALVINGS = 60, 8


@dataclass(frozen=True)
class Tiling:
    """The tile layout for each ``group`` of locations, and the number of tasks to process it."""

    tree: TileTree
    group: Column
    n_tasks: int

    def place(self, locations: DataFrame) -> DataFrame:
        """Add each location's ``tile`` and repartition by it."""
        tree = self.tree

        @arrow_udf("long")
        def locate(group: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
            return pa.array(tree.locate(np.asarray(group), np.stack([x, y])))

        if tree.is_split:
            return self.partition(
                locations.withColumn("tile", locate(self.group, *SCALED_AXES))
            )
        group_tile = lookup_by_cluster(
            {group: tile_no for tile_no, group in enumerate(tree.groups.tolist())},
            self.group,
        )
        return self.partition(locations.withColumn("tile", group_tile.cast("long")))

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition by ``tile``, with a fixed partition count because CPU cost per byte is high."""
        return df.repartition(self.n_tasks, "tile")


def distinct_locations(assigned_df: DataFrame) -> DataFrame:
    """Deduplicate points into one row per location, with the point count as ``weight``."""
    return assigned_df.groupBy(*LOCATION_KEY).agg(count("*").alias("weight"))


def plan_tiles(locations: DataFrame, group: Column) -> Tiling:
    """Plan tiles per ``group``, an integer column with at most ``MAX_CENTERS`` distinct values."""
    min_max_exprs = [*map(F.min, SCALED_AXES), *map(F.max, SCALED_AXES)]
    group_stats = (
        locations.withColumn("group", group)
        .groupBy("group")
        .agg(count("*"), *min_max_exprs)
    )
    groups = collect_at_most(group_stats, MAX_CENTERS, "groups")
    total = sum(row[1] for row in groups)
    cores = locations.sparkSession.sparkContext.defaultParallelism
    tile_size = min(max(total / (2 * cores), MIN_TILE_SPOTS), MAX_TILE_SPOTS)

    extents = {row[0]: BoundingBox(row[2:4], row[4:6]) for row in groups}
    capacity = math.floor(tile_size * (1 - _MIN_REPORTED_SHARE))
    depth_per_pass = (
        _ALL_HALVINGS if total <= ONE_PASS_TILES * tile_size else _FEW_HALVINGS
    )
    oversized, frontier = set(), {(row[0], 1) for row in groups if row[1] > tile_size}
    tree, node_keys = TileTree.build(extents, oversized, capacity)
    while frontier:
        nodes = np.flatnonzero([node_key in frontier for node_key in node_keys])
        min_fraction = _MIN_REPORTED_SHARE * tile_size / total
        pending_df = locations.filter(
            group.isin(list({group_id for group_id, _ in frontier}))
        )
        counts = _count_points_per_box(
            pending_df, group, tree, nodes, depth_per_pass, min_fraction
        )
        frontier = set()
        for node, path, _ in counts.filter(col("n") > capacity).collect():
            (group_id, ancestor_path), depth = node_keys[node], path.bit_length() - 1
            node_key = group_id, ((ancestor_path - 1) << depth) + path
            (frontier if depth == depth_per_pass else oversized).add(node_key)
        tree, node_keys = TileTree.build(extents, oversized, capacity)
    n_tasks = min(2 * len(tree.leaves), max(cores, math.ceil(3 * total / tile_size)))
    return Tiling(tree, group, max(n_tasks, 1))


def _count_points_per_box(
    locations: DataFrame,
    group: Column,
    tree: TileTree,
    nodes: np.ndarray,
    depth: int,
    min_fraction: float,
) -> DataFrame:
    """Sum :meth:`TileTree.count_below` over all locations. Returns ``node``, ``path`` and ``n``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered_batches := _take_rows(batches, _LOCATION_BATCH_SIZE):
            batch = pa.concat_batches(buffered_batches)
            groups = np.asarray(batch["group"])
            points = batch_to_points(batch, SCALED_AXES)
            counts = tree.count_below(
                nodes, groups, points, depth, min_fraction * len(batch)
            )
            yield pa.record_batch(list(counts), ["node", "path", "n"])

    points_df = locations.select(group.alias("group"), *SCALED_AXES)
    partial_counts = points_df.mapInArrow(
        count_partition, "node long, path long, n long"
    )
    return partial_counts.groupBy("node", "path").agg(F.sum("n").alias("n"))


def _take_rows(batches: Iterator[pa.RecordBatch], n_rows: int) -> list[pa.RecordBatch]:
    buffered_batches = []
    while n_rows > 0 and (batch := next(batches, None)) is not None:
        buffered_batches.append(batch)
        n_rows -= len(batch)
    return buffered_batches


def location_score_stats(
    locations: DataFrame, n_sigma: float, rel_tol: float = 0.0
) -> dict[int, Row]:
    """Compute each cluster's score statistics and ``threshold``, weighting locations by ``weight``.

    A cluster's scores count as equal if all are within relative tolerance ``rel_tol`` of the maximum.
    """
    moments = locations.groupBy("cluster_no", "weight").agg(*score_moments())
    stats = merge_stats(
        moments.withColumn("n", col("n") * col("weight")), ["cluster_no"]
    )
    are_equal = col("score_min") >= col("score_max") * (1 - rel_tol)
    threshold = when(are_equal, col("score_max")).otherwise(sigma_threshold(n_sigma))
    return collect_by_cluster(stats.withColumn("threshold", threshold))


def join_location_scores(locations: DataFrame, assigned_df: DataFrame) -> DataFrame:
    """Join assigned points to scored locations on ``LOCATION_KEY``, keeping only matches.

    The distance to the centre is renamed to ``center_score``; ``score`` is the location's score.
    """
    points = assigned_df.withColumnRenamed("score", "center_score")
    return GroupSummary(locations, LOCATION_KEY, "weight").attach(points).drop("weight")


def join_outlier_locations(
    locations: DataFrame, assigned_df: DataFrame, stats: dict[int, Row]
) -> DataFrame:
    """Filter to locations scoring above their cluster's threshold, then join them to their points."""
    return join_location_scores(
        with_cluster_values(locations, stats, "threshold").filter(is_outlier()),
        assigned_df,
    )
