"""Summary reports for points, clusters and their outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    xxhash64,
)

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier, mean, stddev
from strayfinder.model import AXES, DEFAULT_N_SIGMA, Model
from strayfinder.operators.assignment import (
    attach_centers,
    kmeans_assign,
    kmeans_centers,
)
from strayfinder.operators.ranking import count_before
from strayfinder.operators.thresholds import collect_by_cluster


def cluster_sizes(assigned_df: DataFrame) -> dict[int, int]:
    """Return the number of points in each non-empty cluster."""
    return {
        cluster_no: row[1]
        for cluster_no, row in collect_by_cluster(
            assigned_df.groupBy("cluster_no").count()
        ).items()
    }


def cluster_members(
    assigned_df: DataFrame,
    model: Model,
    id_column: str = "point_id",
    chunk_size: int = 1000,
) -> DataFrame:
    """List each cluster's points by ascending id, with up to ``chunk_size`` per row.

    Returns ``cluster_no``, a 0-based ``chunk_no``, the centre, the chunk length ``n`` and
    ``members``. Ids must be unique integers.
    """
    chunks = attach_centers(
        _collect_in_chunks(assigned_df, id_column, chunk_size, "members"), model
    )
    return chunks.select(
        "cluster_no", col("chunk_no").cast("int"), "cx", "cy", "n", "members"
    )


def outlier_chunks_by_cluster(
    outliers: DataFrame, id_column: str = "point_id", chunk_size: int = 25
) -> DataFrame:
    """List all of each cluster's outliers by ascending id, with up to ``chunk_size`` per row.

    Returns ``cluster_no``, a 0-based ``chunk_no``, the chunk length ``n`` and ``outliers``. Ids
    must be unique integers.
    """
    return _collect_in_chunks(outliers, id_column, chunk_size, "outliers")


def _collect_in_chunks(
    df: DataFrame, id_column: str, chunk_size: int, output_column: str
) -> DataFrame:
    points = df.select("cluster_no", id_column, *AXES)
    numbered_df = count_before(points, ["cluster_no"], id_column, lit(1))
    chunk_no = expr(f"n_before div {chunk_size:d}").alias("chunk_no")
    sorted_points = sort_array(collect_list(struct(id_column, *AXES))).alias(
        output_column
    )
    return numbered_df.groupBy("cluster_no", chunk_no).agg(
        count("*").cast("int").alias("n"), sorted_points
    )


def outliers_by_cluster(outliers: DataFrame, id_column: str = "point_id") -> DataFrame:
    """Return ``n_outliers`` and the ``outliers`` by ascending id for each cluster that has any.

    Row size is unbounded. Use :func:`outlier_chunks_by_cluster` for large datasets.
    """
    sorted_outliers = sort_array(collect_list(struct(id_column, *AXES))).alias(
        "outliers"
    )
    return outliers.groupBy("cluster_no").agg(
        count("*").alias("n_outliers"), sorted_outliers
    )


def flatten_outliers(df: DataFrame, column: str = "outliers") -> DataFrame:
    """Explode an array of points into ``x`` and ``y`` rows, keeping duplicates."""
    return df.select(inline(column)).select(*AXES)


def cluster_profiles(assigned_df: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's size, source count and unscaled axis statistics, even if it is empty."""
    agg_funcs = {"min": F.min, "max": F.max, "mean": mean, "stddev": stddev}
    profiles = assigned_df.groupBy("cluster_no").agg(
        count("*").alias("n"),
        count_distinct("source_id").alias("n_sources"),
        *(
            agg_func(axis).alias(f"{axis}_{name}")
            for axis in AXES
            for name, agg_func in agg_funcs.items()
        ),
    )
    clusters = kmeans_centers(assigned_df.sparkSession, model).select("cluster_no")
    return clusters.join(profiles, "cluster_no", "left").fillna(0, ["n", "n_sources"])


def repeated_points(points: DataFrame, id_column: str = "point_id") -> DataFrame:
    """Return duplicate coordinates with their row count, distinct source count and minimum id."""
    counts = points.groupBy(*AXES).agg(
        count("*").alias("n"),
        count_distinct("source_id").alias("n_sources"),
        F.min(id_column).alias(f"first_{id_column}"),
    )
    return counts.filter(col("n") > 1)


def point_profile(
    points: DataFrame, keys: Sequence[str], tail_fraction: float = 0.01
) -> DataFrame:
    """Return each group's size ``n``, approximate distinct count and trimmed range per axis.

    Uses mergeable sketches only, so the points are not shuffled. The distinct count has a standard
    error under 1%, and the ``_low`` and ``_high`` values are within ``n / 4000`` ranks.
    """
    approx_distinct = hll_sketch_estimate(hll_sketch_agg(xxhash64(*AXES), 14))
    quantile_exprs = [
        percentile_approx(axis, [tail_fraction, 1 - tail_fraction], 4000)[index].alias(
            f"{axis}_{name}"
        )
        for axis in AXES
        for index, name in enumerate(["low", "high"])
    ]
    n = count("*")
    return points.groupBy(*keys).agg(
        n.alias("n"), least(approx_distinct, n).alias("n_distinct"), *quantile_exprs
    )


def outlier_rates(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return counts, outlier rate and maximum score per group. Requires a ``threshold`` column."""
    n_points = count("*")
    n_outliers = count_if(is_outlier())
    return scored_df.groupBy(*keys).agg(
        n_points.alias("n_points"),
        n_outliers.alias("n_outliers"),
        (n_outliers / n_points).alias("outlier_rate"),
        F.max("score").alias("max_score"),
    )


def small_cluster_points(
    points: DataFrame,
    model: Model,
    n_sigma: float = DEFAULT_N_SIGMA,
    size_divisor: int = 1000,
) -> DataFrame:
    """Return points in small clusters with their distance to the nearest large cluster's centre.

    A cluster is small if it has at most ``n_sigma ** 2 + 1`` points, so the sigma rule cannot flag
    any of them (Samuelson, 1968), or if it has less than ``1 / size_divisor`` of all points. Adds
    ``cluster_no``, its size ``n``, ``large_cluster_no`` and ``distance``.
    """
    assigned_df = kmeans_assign(points, model)
    sizes = cluster_sizes(assigned_df)
    total = sum(sizes.values())
    samuelson_bound = math.floor(n_sigma**2 + 1)
    small_sizes = {
        cluster_no: n
        for cluster_no, n in sizes.items()
        if n <= samuelson_bound or n * size_divisor < total
    }
    original_cluster = col("cluster_no").alias("_own")
    cluster_size = lookup_by_cluster(small_sizes).cast("long").alias("n")
    small_cluster_df = assigned_df.select(
        *points.columns, original_cluster, cluster_size
    ).dropna(subset="n")

    if large_clusters := tuple(sorted(sizes.keys() - small_sizes.keys())):
        centers = model.centers[
            [cluster_no in large_clusters for cluster_no in model.cluster_nos]
        ]
        small_cluster_df = kmeans_assign(
            small_cluster_df,
            replace(model, centers=centers, cluster_nos=large_clusters),
        )
    else:
        small_cluster_df = small_cluster_df.withColumns(
            {"cluster_no": lit(None).cast("int"), "score": lit(None).cast("double")}
        )
    return small_cluster_df.select(
        *points.columns,
        col("_own").alias("cluster_no"),
        "n",
        col("cluster_no").alias("large_cluster_no"),
        col("score").alias("distance"),
    )
