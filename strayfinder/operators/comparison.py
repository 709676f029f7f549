"""Clustering quality metrics, model overlap, cluster drift and cluster merging."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
)

from strayfinder.functions.numeric import euclidean_distance, squared_distance
from strayfinder.kernels.arrays import squared_distances
from strayfinder.model import AXES, CENTER_AXES, SCALED_AXES, Model
from strayfinder.operators.assignment import (
    assign_per_model,
    kmeans_assign,
    kmeans_centers,
)
from strayfinder.operators.thresholds import collect_by_cluster
from strayfinder.sources.tables import create_local_df


def fill_missing_models(
    metrics: DataFrame, models: Sequence[Model], *fill_columns: str
) -> DataFrame:
    """Add ``k`` and a row for each missing model, filling nulls in ``fill_columns`` with 0."""
    rows = [(model.name, model.k) for model in models]
    models_df = create_local_df(metrics.sparkSession, rows, "model_name string, k int")
    return models_df.join(metrics, "model_name", "left").fillna(0, list(fill_columns))


def kmeans_cost(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``k``, ``n_points`` and ``cost`` (within-cluster sum of squares) for each model."""
    cost = F.sum(squared_distance(SCALED_AXES, CENTER_AXES)).alias("cost")
    totals = (
        assign_per_model(points, models)
        .groupBy("model_name")
        .agg(count("*").alias("n_points"), cost)
    )
    return fill_missing_models(totals, models, "n_points", "cost")


def cluster_quality(points: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each model's non-empty cluster count, ``n_clusters``, and two separation metrics.

    ``center_silhouette`` compares each point's two nearest centres, and higher is better.
    ``davies_bouldin`` compares each cluster with its most similar one, and lower is better.
    """
    silhouette = try_divide(col("runner_up") - col("score"), "runner_up")
    cluster_stats = (
        assign_per_model(points, models, runner_up=True)
        .groupBy("model_name", *CENTER_AXES)
        .agg(
            count("*").alias("n"),
            avg("score").alias("spread"),
            F.sum(coalesce(silhouette, lit(0.0))).alias("margins"),
        )
    )
    model_stats = cluster_stats.groupBy("model_name").agg(
        count("*").cast("int").alias("n_clusters"),
        (F.sum("margins") / F.sum("n")).alias("center_silhouette"),
        collect_list(struct(*CENTER_AXES, "spread")).alias("clusters"),
    )

    def similarity(a: Column, b: Column) -> Column:
        # Null when a cluster is compared with itself, the only pair at distance 0.
        center_distance = euclidean_distance([a["cx"], a["cy"]], [b["cx"], b["cy"]])
        return try_divide(a["spread"] + b["spread"], center_distance)

    def add_max_similarity(acc: Column, a: Column) -> Column:
        return acc + array_max(transform("clusters", lambda b: similarity(a, b)))

    davies_bouldin = aggregate("clusters", lit(0.0), add_max_similarity) / col(
        "n_clusters"
    )
    quality = model_stats.withColumn("davies_bouldin", davies_bouldin).drop("clusters")
    return fill_missing_models(quality, models, "n_clusters").drop("k")


def model_overlap(points: DataFrame, old: Model, new: Model) -> DataFrame:
    """Count the points that each old cluster shares with each new one, and mark its best match."""
    old_assigned = kmeans_assign(points, old).select(
        *AXES, col("cluster_no").alias("old_cluster_no")
    )
    overlap_counts = (
        kmeans_assign(old_assigned, new)
        .groupBy("old_cluster_no", col("cluster_no").alias("new_cluster_no"))
        .agg(count("*").alias("n"))
    )
    old_window = Window.partitionBy("old_cluster_no")
    new_window = Window.partitionBy("new_cluster_no")
    rank = row_number().over(old_window.orderBy(desc("n"), "new_cluster_no"))
    return overlap_counts.select(
        "*",
        (col("n") / F.sum("n").over(old_window)).alias("share_of_old"),
        (col("n") / F.sum("n").over(new_window)).alias("share_of_new"),
        (rank == 1).alias("is_best_match"),
    )


def cluster_drift(old: DataFrame, new: DataFrame, model: Model) -> DataFrame:
    """Return each cluster's count and share of the old and new points, and its mean's shift."""

    def compute_cluster_stats(points: DataFrame, suffix: str) -> DataFrame:
        agg_exprs = [count("*"), *map(avg, SCALED_AXES)]
        rows = collect_by_cluster(
            kmeans_assign(points, model).groupBy("cluster_no").agg(*agg_exprs)
        ).values()
        total = sum(row[1] for row in rows)
        double_fields = ", ".join(
            f"{name}_{suffix} double" for name in ("x", "y", "share")
        )
        schema = f"cluster_no int, n_{suffix} bigint, {double_fields}"
        return create_local_df(
            points.sparkSession, [(*row, row[1] / total) for row in rows], schema
        )

    size_columns = ["n_old", "n_new", "share_old", "share_new"]
    shift = euclidean_distance(["x_old", "y_old"], ["x_new", "y_new"])
    return (
        kmeans_centers(old.sparkSession, model)
        .join(compute_cluster_stats(old, "old"), "cluster_no", "left")
        .join(compute_cluster_stats(new, "new"), "cluster_no", "left")
        .select("cluster_no", *size_columns, shift.alias("mean_shift"))
        .fillna(0, size_columns)
    )


def merge_clusters(assigned: DataFrame, n_groups: int = 10) -> DataFrame:
    """Merge the non-empty clusters into ``n_groups`` by Ward's criterion, without refitting.

    The criterion needs only each cluster's size and mean, computed in one pass. Returns
    ``cluster_no``, ``n``, ``group_no`` (the group's lowest cluster number) and ``group_size``.
    """
    if n_groups < 1:
        raise ValueError(f"n_groups must be positive, not {n_groups}")
    cluster_stats = assigned.groupBy("cluster_no").agg(
        count("*"), *map(avg, SCALED_AXES)
    )
    clusters = sorted(collect_by_cluster(cluster_stats).values())
    sizes = np.array([row[1] for row in clusters], dtype=float)
    labels = _ward_cluster_labels(
        sizes.copy(), np.array([row[2:] for row in clusters]).T, n_groups
    )
    rows = [
        (*row[:2], clusters[label].cluster_no, int(sizes[labels == label].sum()))
        for row, label in zip(clusters, labels)
    ]
    schema = "cluster_no int, n bigint, group_no int, group_size bigint"
    return create_local_df(assigned.sparkSession, rows, schema)


def _ward_cluster_labels(
    sizes: np.ndarray, means: np.ndarray, n_groups: int
) -> np.ndarray:
    """Merge clusters by Ward linkage and label each with the lowest index in its group."""
    labels = np.arange(len(sizes))
    while len(active_labels := np.unique(labels)) > n_groups:
        n = sizes[active_labels]
        centers = means[:, active_labels]
        costs = (
            np.multiply.outer(n, n)
            / np.add.outer(n, n)
            * squared_distances(centers, centers)
        )
        row_indices, col_indices = np.triu_indices(len(active_labels), 1)
        best_pair = costs[row_indices, col_indices].argmin()
        a = active_labels[row_indices[best_pair]]
        b = active_labels[col_indices[best_pair]]
        means[:, a] = (sizes[a] * means[:, a] + sizes[b] * means[:, b]) / (
            sizes[a] + sizes[b]
        )
        sizes[a] += sizes[b]
        labels[labels == b] = a
    return labels
