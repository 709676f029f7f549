"""Evaluate outlier detection across sigma multipliers and models, and against review labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
)

from strayfinder.functions.moments import MOMENT_COLUMNS, is_outlier, sigma_threshold
from strayfinder.model import DEFAULT_N_SIGMA, Model
from strayfinder.operators.assignment import assign_per_model, kmeans_assign
from strayfinder.operators.comparison import fill_missing_models
from strayfinder.operators.thresholds import (
    collect_by_cluster,
    calibrate_each,
    cluster_score_stats,
    with_cluster_values,
    with_model_thresholds,
)
from strayfinder.sources.tables import create_local_df


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return each point's latest non-null ``is_faulty`` label and its ``reviewed_at``.

    Ties are broken by the highest ``review_id``.
    """
    latest_review = F.max(struct("reviewed_at", "review_id", "is_faulty")).alias("last")
    labelled = reviews.dropna(subset="is_faulty")
    return (
        labelled.groupBy("point_id")
        .agg(latest_review)
        .select("point_id", "last.reviewed_at", "last.is_faulty")
    )


def sigma_sweep(scored: DataFrame, multipliers: Sequence[float]) -> DataFrame:
    """Return ``n_outliers``, ``n_clusters`` with outliers, and ``n_points`` per ``n_sigma``."""
    stats = collect_by_cluster(cluster_score_stats(scored))
    with_moments = with_cluster_values(scored, stats, *MOMENT_COLUMNS)
    candidates = with_moments.filter(col("score") > sigma_threshold(min(multipliers)))
    flagged = _explode_multipliers(candidates, multipliers).filter(is_outlier())
    counts = flagged.groupBy("n_sigma").agg(
        count("*").alias("n_outliers"), count_distinct("cluster_no").alias("n_clusters")
    )
    multipliers_df = create_local_df(
        scored.sparkSession, zip(multipliers), "n_sigma double"
    )
    n_points = lit(sum(row.n for row in stats.values())).cast("long")
    return (
        multipliers_df.join(counts, "n_sigma", "left")
        .fillna(0)
        .withColumn("n_points", n_points)
    )


def tune_sigma(
    points: DataFrame,
    labels: DataFrame,
    model: Model,
    multipliers: Sequence[float],
    test_from: datetime,
) -> DataFrame:
    """Compute train and test F1 per ``n_sigma``, holding out labels from ``test_from`` onwards.

    ``is_chosen`` marks the best ``train_f1``; ties are broken by the larger multiplier.
    """
    stats = collect_by_cluster(cluster_score_stats(kmeans_assign(points, model)))
    scored = kmeans_assign(points.join(labels, "point_id"), model)
    with_thresholds = _explode_multipliers(
        with_cluster_values(scored, stats, *MOMENT_COLUMNS), multipliers
    )

    def f1_score(in_split: Column) -> Column:
        twice_tp = 2 * count_if(in_split & is_outlier() & col("is_faulty"))
        n_errors = count_if(in_split & (is_outlier() != col("is_faulty")))
        return coalesce(try_divide(twice_tp, twice_tp + n_errors), lit(0.0))

    is_test = col("reviewed_at") >= test_from
    metrics = with_thresholds.groupBy("n_sigma").agg(
        f1_score(~is_test), f1_score(is_test)
    )
    scores = dict.fromkeys(multipliers, (0.0, 0.0))
    scores |= {
        n_sigma: (train_f1, test_f1) for n_sigma, train_f1, test_f1 in metrics.collect()
    }
    best_n_sigma = max(scores, key=lambda n_sigma: (scores[n_sigma][0], n_sigma))
    rows = [
        (n_sigma, *f1_pair, n_sigma == best_n_sigma)
        for n_sigma, f1_pair in scores.items()
    ]
    schema = "n_sigma double, train_f1 double, test_f1 double, is_chosen boolean"
    return create_local_df(points.sparkSession, rows, schema)


def detector_evaluation(
    points: DataFrame,
    labels: DataFrame,
    models: Sequence[Model],
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Compute each model's confusion matrix, precision and recall on the labelled points.

    Thresholds are calibrated on all points, including unlabelled ones.
    """
    models = calibrate_each(models, points, n_sigma)
    with_thresholds = with_model_thresholds(
        assign_per_model(points.join(labels, "point_id"), models), models
    )
    is_flagged = is_outlier()
    is_faulty = col("is_faulty")
    outcomes = {
        "tp": is_flagged & is_faulty,
        "fp": is_flagged & ~is_faulty,
        "fn": ~is_flagged & is_faulty,
        "tn": ~is_flagged & ~is_faulty,
    }
    counts = with_thresholds.groupBy("model_name").agg(
        *(count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    return fill_missing_models(counts, models, *outcomes).select(
        "model_name",
        *outcomes,
        try_divide("tp", col("tp") + col("fp")).alias("precision_rate"),
        try_divide("tp", col("tp") + col("fn")).alias("recall_rate"),
    )


def outlier_votes(
    points: DataFrame,
    models: Sequence[Model],
    keys: Sequence[str],
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Return ``votes``, ``model_names`` and ``is_majority`` for each point flagged by any model.

    ``keys`` must uniquely identify a point. Only flagged points are shuffled.
    """
    models = calibrate_each(models, points, n_sigma)
    flagged = with_model_thresholds(assign_per_model(points, models), models).filter(
        is_outlier()
    )
    votes = count("*").cast("int")
    return flagged.groupBy(*keys).agg(
        votes.alias("votes"),
        array_join(sort_array(collect_list("model_name")), ",").alias("model_names"),
        (2 * votes > len(models)).alias("is_majority"),
    )


def _explode_multipliers(
    with_moments: DataFrame, multipliers: Sequence[float]
) -> DataFrame:
    """Return one row per point and ``n_sigma``, with the corresponding ``threshold``."""
    exploded = with_moments.withColumn(
        "n_sigma", explode(lit(list(map(float, multipliers))))
    )
    return exploded.withColumn("threshold", sigma_threshold("n_sigma"))
