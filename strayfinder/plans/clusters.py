"""Queries that assign stored points to the clusters of saved models and summarize the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayfinder.functions import numeric
from strayfinder.jobs.scoring import backfill_scores
from strayfinder.model import AXES, CENTER_AXES, SCALED_AXES
from strayfinder.operators import (
    assignment,
    comparison,
    grids,
    ranking,
    robust,
    scaling,
    silhouette,
    summaries,
    thresholds,
)
from strayfinder.plans.inputs import (
    read_new_points,
    read_scored_points,
    read_stored_points,
    load_sweep_models,
)
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.scratch import fresh_folder


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its nearest center and the distance to it."""
    scored = read_scored_points(spark, data_dir)
    return scored.select("point_id", *SCALED_AXES, "cluster_no", *CENTER_AXES, "score")


def attach_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by source and cluster, and look up each center by cluster number."""
    model = load_model(spark, data_dir)
    assigned = assignment.kmeans_assign(read_stored_points(spark, data_dir), model)
    counts = (
        assigned.groupBy("source_id", "cluster_no")
        .count()
        .withColumnRenamed("count", "n")
    )
    return assignment.attach_centers(counts, model).select(
        *counts.columns, *CENTER_AXES
    )


def center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score already assigned points by their scaled distance to the cluster center."""
    model = load_model(spark, data_dir)
    assigned = assignment.kmeans_assign(read_stored_points(spark, data_dir), model)
    unscored = assigned.drop(*CENTER_AXES, "score")
    return assignment.center_distance(unscored, model).select(
        "point_id", "cluster_no", "score"
    )


def minmax_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its cluster center (the model's expected value) in original units."""
    model = load_model(spark, data_dir)
    assigned = assignment.kmeans_assign(read_stored_points(spark, data_dir), model)
    center_cols = ["center_x", "center_y"]
    denormalized = scaling.minmax_denormalize(
        assigned, model.bounds, CENTER_AXES, center_cols
    )
    return denormalized.select("point_id", *AXES, "cluster_no", *center_cols)


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's Euclidean distance to its cluster center in original units."""
    distance = numeric.euclidean_distance(AXES, ["center_x", "center_y"]).alias(
        "distance"
    )
    return minmax_denormalize(spark, data_dir).select(
        "point_id", "cluster_no", distance
    )


def preview_assigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of cluster assignments for the 20 lowest point IDs."""
    first_points = ranking.preview(read_stored_points(spark, data_dir), ["point_id"])
    assigned = assignment.kmeans_assign(first_points, load_model(spark, data_dir))
    return assigned.select("point_id", *SCALED_AXES, "cluster_no")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 10 non-empty clusters with their centers and score statistics."""
    group_keys = ["cluster_no", *CENTER_AXES]
    stats = thresholds.cluster_score_stats(
        read_scored_points(spark, data_dir), group_keys
    )
    return ranking.preview(stats.drop("score_stddev", "threshold"), ["cluster_no"], 10)


def score_by_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill scores using the model that was active at each point's observation time."""
    points = read_stored_points(spark, data_dir)
    models = load_models(spark, data_dir)
    return backfill_scores(points, models, fresh_folder(spark, "scores")).drop(
        "observed_at"
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's center and member points, in chunks of up to 1,000 per row."""
    model = load_model(spark, data_dir)
    assigned = assignment.kmeans_assign(read_stored_points(spark, data_dir), model)
    return summaries.cluster_members(assigned, model)


def cluster_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, score mean and standard deviation, and outlier threshold."""
    stats = thresholds.cluster_score_stats(read_scored_points(spark, data_dir))
    return stats.drop("score_min", "score_max")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's p50, p90 and p99 scores for use as distribution-free thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return robust.score_quantiles(read_scored_points(spark, data_dir), quantiles)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cluster in original units: size, source count, bounds, mean and stddev."""
    model = load_model(spark, data_dir)
    assigned = assignment.kmeans_assign(read_stored_points(spark, data_dir), model)
    return summaries.cluster_profiles(assigned, model)


def cluster_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by grid cell and cluster for scatter plots of the four sweep models."""
    points = read_stored_points(spark, data_dir)
    models = load_sweep_models(spark, data_dir)
    assigned = assignment.assign_per_model(points, models)
    return grids.cluster_density_grid(assigned, keys=["model_name"])


def merge_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fine-grained clusters into 10 coarse groups."""
    return comparison.merge_clusters(read_scored_points(spark, data_dir))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's k-means cost (sum of squared distances)."""
    return comparison.kmeans_cost(
        read_stored_points(spark, data_dir), load_models(spark, data_dir)
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cluster compactness and separation for each saved model."""
    return comparison.cluster_quality(
        read_stored_points(spark, data_dir), load_models(spark, data_dir)
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the all-pairs silhouette score of the four sweep models to help choose k."""
    points = read_stored_points(spark, data_dir)
    models = load_sweep_models(spark, data_dir)
    return silhouette.approx_silhouette(points, models)


def model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the clusters of ``previous`` to those of ``main`` by the points they share."""
    main, previous = load_models(spark, data_dir, ["main", "previous"])
    return comparison.model_overlap(
        read_stored_points(spark, data_dir), old=previous, new=main
    )


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each cluster's share and mean position between stored and new points."""
    stored_points = read_stored_points(spark, data_dir)
    new_points = read_new_points(spark, data_dir)
    return comparison.cluster_drift(
        stored_points, new_points, load_model(spark, data_dir)
    )
