"""Queries that flag, rank and publish outliers by their distance to a saved model's centers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from strayfinder.functions.moments import is_outlier
from strayfinder.functions.times import utc_date
from strayfinder.jobs.publishing import (
    merge_outliers,
    publish_clean_points,
    publish_outlier_chunks,
    publish_outlier_lists,
)
from strayfinder.jobs.scoring import score_lines
from strayfinder.model import AXES, SCALED_AXES
from strayfinder.operators import (
    evaluation,
    ranking,
    robust,
    sampling,
    summaries,
    thresholds,
)
from strayfinder.operators.density import find_emerging_groups
from strayfinder.operators.scaling import filter_finite_points
from strayfinder.plans.inputs import (
    read_new_points,
    read_scored_points,
    read_stored_points,
)
from strayfinder.sources import text
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.scratch import fresh_folder
from strayfinder.sources.tables import read_table


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose value exceeds the sigma threshold for their event type."""
    events = filter_finite_points(
        read_table(spark, data_dir, "events").drop("props"), ["value"]
    )
    return thresholds.sigma_filter(events, ["event_type"], "value")


def center_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose distance to their cluster center exceeds the outlier threshold."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    outliers = thresholds.center_distance_outliers(points, model)
    return outliers.select("point_id", *AXES, "cluster_no", "score", "threshold")


def write_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outliers as ``(x,y)`` text files, and return their lines."""
    output_dir = fresh_folder(spark, "outlier-lines")
    text.write_outliers(center_distance_outliers(spark, data_dir), output_dir)
    return text.read_lines(spark, output_dir)


def outliers_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outlier list per cluster with outliers, and write their coordinates separately."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return publish_outlier_lists(points, model, fresh_folder(spark, "outlier-lists"))


def outlier_chunks_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each cluster's outliers in chunks of up to 25 to keep row size bounded."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    return publish_outlier_chunks(points, model, fresh_folder(spark, "outlier-chunks"))


def flatten_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored per-cluster chunks into one row of coordinates per outlier."""
    return summaries.flatten_outliers(outlier_chunks_by_cluster(spark, data_dir))


def emerging_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers among new points, with a group and center for those in dense regions."""
    model = thresholds.calibrate(
        load_model(spark, data_dir), read_stored_points(spark, data_dir)
    )
    return find_emerging_groups(read_new_points(spark, data_dir), model, "message_id")


def top_scores_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's 10 highest-scoring points, whether or not they exceed the threshold."""
    scored = _points_with_thresholds(spark, data_dir).withColumn(
        "is_outlier", is_outlier()
    )
    top_points = ranking.top_per_group(
        scored, ["cluster_no"], [desc("score"), "point_id"], 10
    )
    return top_points.select(
        "cluster_no", "rank_no", "point_id", *AXES, "score", "is_outlier"
    )


def outlier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all points by their z-score relative to their own cluster."""
    ranked = ranking.outlier_ranking(read_scored_points(spark, data_dir))
    return ranked.select("point_id", "cluster_no", "z_score", "rank_no")


def outlier_rate_by_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier rate by source and UTC date."""
    points_with_date = _points_with_thresholds(spark, data_dir).withColumn(
        "observed_date", utc_date("observed_at")
    )
    return summaries.outlier_rates(points_with_date, ["source_id", "observed_date"])


def small_cluster_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points in clusters too small for the sigma rule, with the distance to a large one."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    small_cluster_members = summaries.small_cluster_points(points, model)
    return small_cluster_members.select(
        "point_id", "cluster_no", "n", "large_cluster_no", "distance"
    )


def median_rule_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by median absolute deviation (MAD), which is robust to extreme values."""
    outliers = robust.median_rule_outliers(read_scored_points(spark, data_dir))
    return outliers.select(
        "point_id", "cluster_no", "score", "score_median", "score_mad", "threshold"
    )


def sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply iterative sigma clipping to also detect outliers masked by more extreme ones."""
    outliers = robust.sigma_clipping(read_scored_points(spark, data_dir))
    return outliers.select("point_id", "cluster_no", "score", "round_no", "threshold")


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample for plotting, with all outliers and up to 50 inliers per cluster."""
    sample = sampling.scatter_sample(
        _points_with_thresholds(spark, data_dir), "point_id"
    )
    return sample.select("point_id", "cluster_no", *AXES, "is_outlier", "weight")


def sigma_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers for each sigma multiplier from 2 to 6 in steps of 0.5."""
    multipliers = [step / 2 for step in range(4, 13)]
    return evaluation.sigma_sweep(read_scored_points(spark, data_dir), multipliers)


def tune_sigma(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = datetime(2024, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Tune the sigma multiplier (1 to 6) on reviewer labels with a time-based train/test split."""
    points = read_stored_points(spark, data_dir)
    model = load_model(spark, data_dir)
    multipliers = [step / 4 for step in range(4, 25)]
    return evaluation.tune_sigma(
        points, _read_latest_labels(spark, data_dir), model, multipliers, test_from
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's precision and recall against reviewer labels."""
    points = read_stored_points(spark, data_dir)
    models = load_models(spark, data_dir)
    return evaluation.detector_evaluation(
        points, _read_latest_labels(spark, data_dir), models
    )


def outlier_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the saved models that flag each point."""
    points = read_stored_points(spark, data_dir)
    models = load_models(spark, data_dir)
    return evaluation.outlier_votes(points, models, ["point_id"])


def score_lines_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines flagged by a saved model, with thresholds calibrated on stored points."""
    lines = read_table(spark, data_dir, "point_lines").select(
        "file_id", "line_no", "raw_line"
    )
    baseline = read_stored_points(spark, data_dir)
    output_dir = fresh_folder(spark, "flagged")
    return score_lines(lines, data_dir, "main", output_dir, baseline)


def clean_and_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers, rescale the remaining points using their own bounds, and publish them."""
    raw_points = read_table(spark, data_dir, "points")
    model = load_model(spark, data_dir)
    cleaned = publish_clean_points(raw_points, model, fresh_folder(spark, "cleaned"))
    return cleaned.select("point_id", *AXES, *SCALED_AXES)


def outlier_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial outlier table, then merge in the changes caused by new points."""

    def with_merge_keys(points: DataFrame, origin: str, id_col: str) -> DataFrame:
        return points.select(
            lit(origin).alias("origin"), col(id_col).alias("row_id"), *AXES
        )

    stored_points = with_merge_keys(
        read_stored_points(spark, data_dir), "points", "point_id"
    )
    new_points = with_merge_keys(
        read_new_points(spark, data_dir), "point_stream", "message_id"
    )
    merge_keys = ["origin", "row_id"]
    model = load_model(spark, data_dir)
    output_dir = fresh_folder(spark, "outliers")
    merge_outliers(stored_points, merge_keys, model, output_dir)
    return merge_outliers(
        stored_points.unionByName(new_points), merge_keys, model, output_dir
    ).drop(*AXES)


def _points_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return thresholds.with_threshold(read_scored_points(spark, data_dir))


def _read_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_latest_labels(read_table(spark, data_dir, "point_reviews"))
