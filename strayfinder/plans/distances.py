"""Queries that score a point by its distances to other points rather than to a center."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayfinder.functions.moments import is_outlier
from strayfinder.operators import condensing, medoids, neighbors, pairwise
from strayfinder.plans.inputs import read_scored_points, read_stored_points
from strayfinder.sources.models import load_model

_OUTLIER_COLUMNS = ["point_id", "x", "y", "cluster_no", "score", "threshold"]


def pairwise_distance_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each point's distances to all points in its cluster."""
    scored = pairwise.pairwise_distance_sum(
        read_stored_points(spark, data_dir), load_model(spark, data_dir)
    )
    return scored.select("point_id", "cluster_no", "n", "score")


def pairwise_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose pairwise distance sum exceeds their cluster's threshold."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return pairwise.pairwise_distance_outliers(points, model).select(*_OUTLIER_COLUMNS)


def approx_pairwise_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's pairwise score (within 1%) and outlier flag without a shuffle."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    scored = condensing.approx_distance_sum(points, model)
    return scored.select(
        "point_id", "cluster_no", "score", "threshold", is_outlier().alias("is_outlier")
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points flagged by the center or pairwise detector, with both scores and flags."""
    flagged = pairwise.detector_agreement(
        read_stored_points(spark, data_dir), load_model(spark, data_dir)
    )
    return flagged.select(
        "point_id",
        "cluster_no",
        "center_score",
        "pairwise_score",
        "by_center",
        "by_pairwise",
    )


def cluster_medoids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's medoid, the point with the smallest pairwise distance sum."""
    return medoids.cluster_medoids(read_scored_points(spark, data_dir))


def neighbor_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by distance to their 10 nearest neighbors across all clusters."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return neighbors.neighbor_distance_outliers(points, model).select(*_OUTLIER_COLUMNS)
