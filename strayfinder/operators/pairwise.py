"""Score each point by the sum of distances to all points in its cluster, without a self-join.

Each cluster is partitioned into tiles, which exchange summaries of their points: exact points
along a shared boundary, and a few weighted proxy points for more distant regions. Each tile then
sums over its local points and the summaries it received. Every point contributes, and the work
scales almost linearly with cluster size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, xxhash64

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier
from strayfinder.kernels.arrays import batch_to_points, iter_group_indices
from strayfinder.kernels.distance_sums import (
    MAX_ERROR,
    direct_sums,
    distance_sums,
    iter_tile_summaries,
)
from strayfinder.kernels.tiles import TileTree
from strayfinder.model import DEFAULT_N_SIGMA, SCALED_AXES, Model
from strayfinder.operators.assignment import center_distance, kmeans_assign
from strayfinder.operators.thresholds import with_cluster_values
from strayfinder.operators.tiling import (
    LOCATION_KEY,
    WEIGHTED_POINT_COLUMNS,
    distinct_locations,
    join_outlier_locations,
    plan_tiles,
    join_location_scores,
    location_score_stats,
)
from strayfinder.sources.scratch import cached, materialize

_SCORED_LOCATION_SCHEMA = (
    "cluster_no int, x_norm double, y_norm double, weight long, score double"
)

# Target number of locations sent to every task in each exact recomputation pass.
_RECOMPUTE_BATCH_SIZE = 4096

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pairwise_distance_sum(
    points: DataFrame, model: Model, n_sigma: float = DEFAULT_N_SIGMA
) -> DataFrame:
    """Assign points and add their distance sum (``score``) and cluster ``n`` and ``threshold``.

    Each duplicate contributes to the sum, and points with equal coordinates get equal scores.
    """
    assigned = kmeans_assign(points, model)
    locations, stats = score_locations_with_stats(assigned, n_sigma)
    scored = with_cluster_values(
        join_location_scores(locations, assigned), stats, "n", "threshold"
    )
    return scored.withColumn("n", col("n").cast("long"))


def pairwise_distance_outliers(
    points: DataFrame, model: Model, n_sigma: float = DEFAULT_N_SIGMA
) -> DataFrame:
    """Return the outliers by within-cluster distance sum, with ``score`` and ``threshold``."""
    assigned = kmeans_assign(points, model)
    locations, stats = score_locations_with_stats(assigned, n_sigma)
    return join_outlier_locations(locations, assigned, stats)


def detector_agreement(
    points: DataFrame, model: Model, n_sigma: float = DEFAULT_N_SIGMA
) -> DataFrame:
    """Return the points flagged by either detector, with both scores and both outlier flags."""
    assigned = kmeans_assign(points, model)
    locations, stats = score_locations_with_stats(assigned, n_sigma)
    pairwise_scored = with_cluster_values(locations, stats, "threshold").select(
        *LOCATION_KEY,
        "weight",
        col("score").alias("pairwise_score"),
        is_outlier().alias("by_pairwise"),
    )
    center_scored = center_distance(pairwise_scored, model)
    labeled = with_cluster_values(
        center_scored, location_score_stats(center_scored, n_sigma), "threshold"
    ).select(*pairwise_scored.columns, is_outlier().alias("by_center"))
    return join_location_scores(
        labeled.filter(col("by_center") | col("by_pairwise")), assigned
    )


def score_locations_with_stats(
    assigned: DataFrame, n_sigma: float
) -> tuple[DataFrame, dict[int, Row]]:
    """Return :func:`sum_location_distances` scores and cluster statistics, safe for thresholding.

    Sums are assumed accurate only to ``MAX_ERROR``, however they were computed. A cluster whose
    sums are all within that tolerance is treated as having equal scores. Scores within that
    tolerance of their threshold are recomputed by direct summation.
    """
    locations = sum_location_distances(assigned)
    stats = location_score_stats(locations, n_sigma, 2 * MAX_ERROR)
    margins = {
        cluster_no: 2 * MAX_ERROR * row.score_max for cluster_no, row in stats.items()
    }
    recompute_margins = {
        cluster_no: margin
        for cluster_no, margin in margins.items()
        if stats[cluster_no].score_max
        > max(
            stats[cluster_no].score_min + margin, stats[cluster_no].threshold - margin
        )
    }
    thresholds = lookup_by_cluster(
        {cluster_no: stats[cluster_no].threshold for cluster_no in recompute_margins}
    )
    is_borderline = coalesce(
        F.abs(col("score") - thresholds) <= lookup_by_cluster(recompute_margins),
        lit(False),
    )
    n_passes = -(-locations.filter(is_borderline).count() // _RECOMPUTE_BATCH_SIZE)
    if not n_passes:
        return locations, stats
    bucket = pmod(xxhash64(*LOCATION_KEY), lit(n_passes))
    recomputed = (
        _recount(locations.filter(is_borderline & (bucket == i)), locations)
        for i in range(n_passes)
    )
    locations = reduce(
        DataFrame.unionByName, recomputed, locations.filter(~is_borderline)
    )
    return locations, location_score_stats(locations, n_sigma, 2 * MAX_ERROR)


def _recount(target_locations: DataFrame, locations: DataFrame) -> DataFrame:
    """Recompute the targets' exact within-cluster distance sums without shuffling ``locations``."""
    targets = target_locations.drop("score").toArrow()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        points = batch_to_points(targets, SCALED_AXES)
        sums = np.zeros(len(targets))
        target_indices = dict(iter_group_indices(targets["cluster_no"]))
        for batch in batches:
            weighted = batch_to_points(batch, WEIGHTED_POINT_COLUMNS)
            for cluster_no, source_indices in iter_group_indices(batch["cluster_no"]):
                sums[target_indices[cluster_no]] += direct_sums(
                    points[:, target_indices[cluster_no]], weighted[:, source_indices]
                )
        yield from targets.append_column("score", pa.array(sums)).to_batches()

    source_locations = locations.filter(
        col("cluster_no").isin(targets["cluster_no"].unique().to_pylist())
    )
    partial_sums = source_locations.mapInArrow(
        compute_partial_sums, _SCORED_LOCATION_SCHEMA
    )
    return materialize(
        partial_sums.groupBy(*LOCATION_KEY, "weight").agg(F.sum("score").alias("score"))
    )


def sum_location_distances(
    assigned: DataFrame, shortlist: CandidateFilter | None = None
) -> DataFrame:
    """Materialize the distinct locations in ``assigned`` with their distance sum as ``score``.

    The optional ``shortlist`` callback receives each tile's locations and the weighted points that
    represent their cluster, and returns the indices of the locations to score.
    """

    def score_tile(tile_points: pa.Table, *summaries: pa.Table) -> pa.Table:
        sources = np.hstack(
            [
                batch_to_points(table, WEIGHTED_POINT_COLUMNS)
                for table in (tile_points, *summaries)
            ]
        )
        if shortlist:
            tile_points = tile_points.take(
                shortlist(batch_to_points(tile_points, SCALED_AXES), sources)
            )
        sums = distance_sums(batch_to_points(tile_points, SCALED_AXES), sources)
        return tile_points.select([*LOCATION_KEY, "weight"]).append_column(
            "score", pa.array(sums)
        )

    with cached(distinct_locations(assigned)) as locations:
        tiling = plan_tiles(locations, col("cluster_no"))
        if not tiling.tree.is_split:
            grouped = tiling.place(locations).groupBy("tile")
            return materialize(
                grouped.applyInArrow(
                    lambda local: score_tile(local), _SCORED_LOCATION_SCHEMA
                )
            )
        with cached(tiling.place(locations)) as tiles:
            remote_summaries = tiling.partition(
                _build_remote_summaries(tiles, tiling.tree)
            )
            cogrouped = tiles.groupBy("tile").cogroup(remote_summaries.groupBy("tile"))
            return materialize(
                cogrouped.applyInArrow(
                    lambda local, remote: score_tile(local, remote),
                    _SCORED_LOCATION_SCHEMA,
                )
            )


def _build_remote_summaries(tiles: DataFrame, tree: TileTree) -> DataFrame:
    """For each ``tile``, return the weighted points that approximate the rest of its cluster."""

    def summarize_tile(tile_points: pa.Table) -> pa.Table:
        summaries = list(
            iter_tile_summaries(
                tree,
                tile_points["tile"][0].as_py(),
                batch_to_points(tile_points, WEIGHTED_POINT_COLUMNS),
            )
        )
        nodes = np.array([node for node, _ in summaries], dtype=int)
        nodes = nodes.repeat([summary.shape[1] for _, summary in summaries])
        weighted = np.hstack(
            [
                np.empty((len(WEIGHTED_POINT_COLUMNS), 0)),
                *(summary for _, summary in summaries),
            ]
        )
        return pa.table(
            [*tree.tile_range(nodes), *weighted],
            ["first", "last", *WEIGHTED_POINT_COLUMNS],
        )

    schema = "first long, last long, x_norm double, y_norm double, weight double"
    return (
        tiles.groupBy("tile")
        .applyInArrow(summarize_tile, schema)
        .groupBy("first", "last", *SCALED_AXES)
        .agg(F.sum("weight").alias("weight"))
        .select(
            explode(sequence("first", "last")).alias("tile"), *WEIGHTED_POINT_COLUMNS
        )
    )
