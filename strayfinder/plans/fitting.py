"""Queries that fit k-means models and run end-to-end outlier detection on raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strayfinder.functions.properties import extract_json_number
from strayfinder.jobs.detect import detect_in_text
from strayfinder.jobs.report import report_outliers
from strayfinder.jobs.sweep import run_k_sweep
from strayfinder.jobs.training import refit_model, train_model
from strayfinder.model import AXES, CENTER_AXES, DEFAULT_K, SCALED_AXES
from strayfinder.operators import (
    assignment,
    detection,
    farthest_first,
    refitting,
    sampling,
)
from strayfinder.operators.detection import DetectionSettings
from strayfinder.operators.grouped_kmeans import per_group_outliers
from strayfinder.operators.kmeans import select_best_fit
from strayfinder.operators.scaling import (
    filter_finite_points,
    minmax_denormalize,
    minmax_normalize,
)
from strayfinder.operators.vectors import unpack_vectors
from strayfinder.plans.inputs import read_stored_points, restore_text_files
from strayfinder.sources.models import load_model
from strayfinder.sources.scratch import fresh_folder, materialize
from strayfinder.sources.tables import VECTOR_SIZE, create_local_df, read_table


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job on the text files and return each fitted center with its outliers."""
    input_dir = restore_text_files(spark, data_dir)
    output_dir = fresh_folder(spark, "detect")
    return detect_in_text(spark, input_dir, output_dir).report()


def detect_outliers_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detection job, scoring points by pairwise distances within their cluster."""
    input_dir = restore_text_files(spark, data_dir)
    output_dir = fresh_folder(spark, "detect")
    return detect_in_text(
        spark, input_dir, output_dir, DetectionSettings(detector="pairwise")
    ).report()


def detect_outliers_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the detection job from the ``main`` centers so it is reproducible and resumable."""
    input_dir = restore_text_files(spark, data_dir)
    output_dir = fresh_folder(spark, "detect")
    return detect_in_text(
        spark, input_dir, output_dir, start=load_model(spark, data_dir)
    ).outliers


def detect_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection, write the outliers as plain text and return each point's outlier status."""
    input_dir = restore_text_files(spark, data_dir)
    output_dir = fresh_folder(spark, "report")
    return report_outliers(spark, input_dir, output_dir).verdicts()


def event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events by value and JSON property ``k``, and return the outliers."""
    coordinates = [
        col("value").alias("x"),
        extract_json_number(col("props"), "k").alias("y"),
    ]
    events = materialize(
        read_table(spark, data_dir, "events").select("event_id", *coordinates)
    )
    order_by = ["event_id", *AXES]
    settings = DetectionSettings(k=5, max_iter=5)
    result = detection.detect_from_first_points(
        filter_finite_points(events), order_by, settings
    )
    return result.outliers.drop("threshold")


def vector_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on feature vectors with 20 clusters and return an outlier flag per vector."""
    vectors = read_table(spark, data_dir, "feature_vectors")
    points, feature_cols = unpack_vectors(vectors, "features", VECTOR_SIZE)
    scored = detection.score_vectors(points, feature_cols, DetectionSettings(k=20))
    return scored.select(
        "vector_id", "source_id", "cluster_no", "center", "score", "is_outlier"
    )


def per_source_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection separately for each source, with its own scaling and five centers."""
    scored = per_group_outliers(
        read_stored_points(spark, data_dir), "source_id", "point_id"
    )
    result_cols = ["cluster_no", *CENTER_AXES, "score", "is_outlier"]
    return scored.select("point_id", "source_id", *SCALED_AXES, *result_cols)


def outlier_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure outlier stability by counting how many of 10 randomly initialized runs flag a point."""
    return detection.outlier_stability(read_stored_points(spark, data_dir), "point_id")


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bounds, centers and thresholds on the stored points, save them and read them back."""
    return train_model(
        read_stored_points(spark, data_dir), fresh_folder(spark, "catalog")
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 clusters to the stored points and return each cluster's center, size and cost."""
    return _fit_centers_table(spark, data_dir, DetectionSettings())


def kmeans_fit_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with Spark ML's k-means, to compare cost and runtime against ``kmeans_fit``."""
    return _fit_centers_table(spark, data_dir, DetectionSettings(solver="mllib"))


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to the stored points and return its centers in scaled and original units."""
    model = detection.fit_model(read_stored_points(spark, data_dir))
    if model is None:
        schema = (
            "cluster_no int, cx double, cy double, center_x double, center_y double"
        )
        return create_local_df(spark, [], schema)
    centers = assignment.kmeans_centers(spark, model)
    return minmax_denormalize(
        centers, model.bounds, CENTER_AXES, ["center_x", "center_y"]
    )


def kmeans_best_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three independently initialized fits and mark the one with the lowest cost."""
    fits = [
        fit
        for _, fit in detection.fit_models(
            read_stored_points(spark, data_dir), [DEFAULT_K] * 3
        )
    ]
    rows = [
        (
            run_no,
            cluster_no,
            cx,
            cy,
            fit.n_points,
            fit.cost,
            fit is select_best_fit(fits),
        )
        for run_no, fit in enumerate(fits, 1)
        for cluster_no, (cx, cy) in enumerate(fit.centers.tolist())
    ]
    schema = (
        "run_no int, cluster_no int, cx double, cy double, "
        "n_points bigint, run_cost double, is_best boolean"
    )
    return create_local_df(spark, rows, schema)


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the k sweep job on the text files and return the centers for k = 5, 10, 20 and 50."""
    return run_k_sweep(
        spark, restore_text_files(spark, data_dir), fresh_folder(spark, "sweep")
    )


def kmeans_fit_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on a 10% sample, then evaluate the centers on all points."""
    return sampling.kmeans_fit_sampled(read_stored_points(spark, data_dir), "point_id")


def kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ``main`` on the stored points, save a new model and return its convergence history."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return refit_model(points, model, fresh_folder(spark, "catalog"), "main_refit")


def kmeans_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ``main`` for 10 iterations, excluding outliers so they do not bias the centers."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return refitting.kmeans_without_outliers(points, model)


def farthest_first_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 initial centers by deterministic farthest-first traversal.

    Each center is returned with its distance to the nearest previously selected center.
    """
    return farthest_first.farthest_first_centers(
        minmax_normalize(read_stored_points(spark, data_dir))
    )


def _fit_centers_table(
    spark: SparkSession, data_dir: str, settings: DetectionSettings
) -> DataFrame:
    fits = detection.fit_models(
        read_stored_points(spark, data_dir), [settings.k], settings
    )
    rows = [row for _, fit in fits for row in fit.rows()]
    return create_local_df(
        spark, rows, "cluster_no int, cx double, cy double, n bigint, cost double"
    )
