"""Score each point by the sum of distances to its nearest neighbours, regardless of cluster.

Each tile is first searched locally, which resolves every point whose neighbours are nearer than
the tile boundary. The remaining points query only the tiles that could contain a nearer neighbour,
however far away, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode, lit, row_number

from strayfinder.kernels.arrays import batch_to_points
from strayfinder.kernels.neighbors import nearest_distances
from strayfinder.kernels.tiles import TileTree
from strayfinder.model import DEFAULT_N_SIGMA, SCALED_AXES, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.tiling import (
    LOCATION_KEY,
    WEIGHTED_POINT_COLUMNS,
    Tiling,
    distinct_locations,
    join_outlier_locations,
    plan_tiles,
    location_score_stats,
)
from strayfinder.sources.scratch import cached, materialize

_LOCATION_COLUMNS = [*LOCATION_KEY, "weight"]
_LOCATION_SCHEMA = "cluster_no int, x_norm double, y_norm double, weight long"


def neighbor_distance_outliers(
    points: DataFrame,
    model: Model,
    n_neighbors: int = 10,
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Return the points whose nearest-neighbour distance sum exceeds their cluster's threshold."""
    assigned = kmeans_assign(points, model)
    locations = score_locations_by_neighbors(assigned, n_neighbors)
    return join_outlier_locations(
        locations, assigned, location_score_stats(locations, n_sigma)
    )


def score_locations_by_neighbors(assigned: DataFrame, n_neighbors: int) -> DataFrame:
    """Return the distinct locations with their nearest-neighbour distance sum as ``score``.

    Duplicates count as neighbours at distance 0. If there are fewer than ``n_neighbors`` other
    points, all of them are used.
    """
    # Each point matches itself at distance 0, which adds nothing to the sum.
    k = n_neighbors + 1
    with cached(distinct_locations(assigned)) as locations:
        tiling = plan_tiles(locations, lit(0))
        with cached(tiling.place(locations)) as tiles:
            local_results = materialize(_search_own_tile(tiles, tiling.tree, k))
            scored = local_results.filter(col("is_final")).select(
                *_LOCATION_COLUMNS, "score"
            )
            if not tiling.tree.is_split:
                return scored
            boundary_scores = _search_other_tiles(
                local_results.filter(~col("is_final")), tiles, tiling, k
            )
            return scored.unionByName(materialize(boundary_scores))


def _search_own_tile(tiles: DataFrame, tree: TileTree, k: int) -> DataFrame:
    """Score each location against the points in its own tile.

    Rows that are not ``is_final`` also keep their ``distances`` and tiles to query (``to_ask``).
    """

    def search_tile(tile_points: pa.Table) -> pa.Table:
        tile = tile_points["tile"][0].as_py()
        weighted = batch_to_points(tile_points, WEIGHTED_POINT_COLUMNS)
        distances = nearest_distances(weighted[:2], weighted, k)
        radii = np.minimum(distances[:, -1], tree.sure_radius(tile, k))
        row_indices, remote_tiles = tree.within_reach(tile, weighted[:2], radii)
        n_remote_tiles = np.bincount(row_indices, minlength=len(tile_points))
        is_final = n_remote_tiles == 0
        result_columns = {
            "score": distances.sum(axis=1, where=distances < math.inf),
            "is_final": is_final,
            "distances": _to_list_array(
                distances[~is_final].ravel(), np.where(is_final, 0, k)
            ),
            "to_ask": _to_list_array(remote_tiles, n_remote_tiles),
        }
        return pa.table(
            {name: tile_points[name] for name in _LOCATION_COLUMNS} | result_columns
        )

    result_fields = (
        "score double, is_final boolean, distances array<double>, to_ask array<long>"
    )
    return tiles.groupBy("tile").applyInArrow(
        search_tile, f"{_LOCATION_SCHEMA}, {result_fields}"
    )


def _search_other_tiles(
    boundary_locations: DataFrame, tiles: DataFrame, tiling: Tiling, k: int
) -> DataFrame:
    """Score boundary locations by their ``k`` smallest distances across local and remote tiles."""

    def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        targets = batch_to_points(tile_queries, SCALED_AXES)
        weighted = batch_to_points(tile_points, WEIGHTED_POINT_COLUMNS)
        distances = nearest_distances(targets, weighted, k)
        row_indices, ranks = np.nonzero(
            distances < np.asarray(tile_queries["radius"])[:, None]
        )
        candidate_distances = pa.array(distances[row_indices, ranks])
        return (
            tile_queries.select(_LOCATION_COLUMNS)
            .take(row_indices)
            .append_column("distance", candidate_distances)
        )

    radius = array_max("distances").alias("radius")
    queries = boundary_locations.select(
        explode("to_ask").alias("tile"), *_LOCATION_COLUMNS, radius
    )
    cogrouped = tiling.partition(queries).groupBy("tile").cogroup(tiles.groupBy("tile"))
    remote_distances = cogrouped.applyInArrow(
        search_tile, f"{_LOCATION_SCHEMA}, distance double"
    )
    local_distances = boundary_locations.select(
        *_LOCATION_COLUMNS, explode("distances").alias("distance")
    )
    rank = row_number().over(Window.partitionBy(*_LOCATION_COLUMNS).orderBy("distance"))
    return (
        local_distances.filter(col("distance") < math.inf)
        .unionByName(remote_distances)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.sum("distance").alias("score"))
    )


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
