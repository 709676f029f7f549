"""The sigma rule: flag scores more than ``n_sigma`` standard deviations above their group's mean.

Statistics are computed with partial aggregation and added to the points as literals. This avoids
shuffling the points by cluster, so skewed cluster sizes add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit, sort_array, struct

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import (
    MOMENT_COLUMNS,
    is_outlier,
    merge_moments,
    score_moments,
    sigma_threshold,
)
from strayfinder.model import DEFAULT_N_SIGMA, MAX_CENTERS, Model
from strayfinder.operators.assignment import assign_per_model, kmeans_assign
from strayfinder.operators.joins import GroupSummary
from strayfinder.sources.models import MAX_MODELS
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import collect_at_most, create_local_df

# Below this ratio of range to magnitude, summing values loses their spread to rounding error.
_MIN_RELATIVE_SPREAD = 1e-6


def cluster_score_stats(
    scored_df: DataFrame,
    keys: Sequence[str] = ("cluster_no",),
    score_column: str = "score",
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Return one row per group with the ``MOMENT_COLUMNS`` of its scores and its ``threshold``."""
    moments = scored_df.groupBy(*keys).agg(*score_moments(score_column))
    return moments.withColumn("threshold", sigma_threshold(n_sigma))


def merge_stats(
    partial_stats: DataFrame, keys: Sequence[str], *sum_columns: str
) -> DataFrame:
    """Merge a few rows of ``MOMENT_COLUMNS`` per key into one, summing ``sum_columns``."""
    merged_moments = merge_moments(sort_array(collect_list(struct(*MOMENT_COLUMNS))))
    sums = (F.sum(column).alias(column) for column in sum_columns)
    return (
        partial_stats.groupBy(*keys)
        .agg(merged_moments.alias("merged"), *sums)
        .select(*keys, "merged.*", *sum_columns)
    )


def collect_by_cluster(stats: DataFrame) -> dict[int, Row]:
    """Collect a DataFrame with one row per cluster into a dict keyed by ``cluster_no``."""
    return {
        row.cluster_no: row for row in collect_at_most(stats, MAX_CENTERS, "clusters")
    }


def with_cluster_values(
    df: DataFrame, stats: dict[int, Row], *stat_names: str
) -> DataFrame:
    """Add the named statistics of each row's cluster as double columns."""
    lookups = {
        name: {cluster_no: row[name] for cluster_no, row in stats.items()}
        for name in stat_names
    }
    return df.withColumns(
        {name: lookup_by_cluster(values) for name, values in lookups.items()}
    )


def with_threshold(scored_df: DataFrame, n_sigma: float = DEFAULT_N_SIGMA) -> DataFrame:
    """Add a ``threshold`` computed from the scores in each row's cluster."""
    stats = collect_by_cluster(cluster_score_stats(scored_df, n_sigma=n_sigma))
    return with_cluster_values(scored_df, stats, "threshold")


def center_distance_outliers(
    points: DataFrame, model: Model, n_sigma: float = DEFAULT_N_SIGMA
) -> DataFrame:
    """Return outliers by distance to their cluster's centre, with ``score`` and ``threshold``."""
    return with_threshold(kmeans_assign(points, model), n_sigma).filter(is_outlier())


def sigma_filter(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    n_sigma: float = DEFAULT_N_SIGMA,
) -> DataFrame:
    """Keep rows whose finite ``value_column`` is strictly above their group's ``threshold``.

    Supports any number of groups and treats a null key as its own group. Only groups that contain
    an outlier are joined. If any group's values are very large relative to their range, a second
    pass subtracts each group's minimum for numerical stability.
    """
    stats = materialize(cluster_score_stats(df, keys, value_column, n_sigma))
    low, high = col("score_min"), col("score_max")
    shifted_value = col(value_column) - col("_origin")
    if stats.filter(
        (low < high) & (high - low < _MIN_RELATIVE_SPREAD * F.abs(high))
    ).isEmpty():
        stats = stats.withColumn("_origin", lit(0.0))
    else:
        origins = stats.select(*keys, col("n").alias("_size"), low.alias("_origin"))
        shifted_df = (
            GroupSummary(origins, keys, "_size")
            .attach(df)
            .withColumn(value_column, shifted_value)
        )
        stats = materialize(
            cluster_score_stats(shifted_df, [*keys, "_origin"], value_column, n_sigma)
        )
    outlier_groups = stats.filter(high > col("threshold"))
    thresholds = outlier_groups.select(
        *keys, col("n").alias("_size"), "_origin", "threshold"
    )
    return (
        GroupSummary(thresholds, keys, "_size")
        .attach(df)
        .filter(shifted_value > col("threshold"))
        .withColumn("threshold", col("_origin") + col("threshold"))
        .drop("_size", "_origin")
    )


def calibrate(
    model: Model, baseline: DataFrame, n_sigma: float = DEFAULT_N_SIGMA
) -> Model:
    """Return the model with thresholds learned from the ``baseline`` points."""
    stats = collect_by_cluster(
        cluster_score_stats(kmeans_assign(baseline, model), n_sigma=n_sigma)
    )
    return model.with_baseline(stats)


def calibrate_each(
    models: Sequence[Model], baseline: DataFrame, n_sigma: float = DEFAULT_N_SIGMA
) -> list[Model]:
    """Calibrate multiple models in a single scan. See :func:`calibrate`."""
    scored_df = assign_per_model(baseline, models)
    stats = cluster_score_stats(
        scored_df, ["model_name", "cluster_no"], n_sigma=n_sigma
    )
    stats_by_model: dict[str, dict[int, Row]] = {model.name: {} for model in models}
    for row in collect_at_most(stats, MAX_MODELS * MAX_CENTERS, "clusters"):
        stats_by_model[row.model_name][row.cluster_no] = row
    return [model.with_baseline(stats_by_model[model.name]) for model in models]


def score_points(points: DataFrame, model: Model) -> DataFrame:
    """Assign batch or streaming points to clusters and add a calibrated model's ``threshold``."""
    return kmeans_assign(points, model).withColumn(
        "threshold", lookup_by_cluster(model.thresholds)
    )


def with_model_thresholds(assigned_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add the calibrated models' ``threshold``, joined on ``model_name`` and ``cluster_no``."""
    rows = [
        (model.name, *entry) for model in models for entry in model.thresholds.items()
    ]
    schema = "model_name string, cluster_no int, threshold double"
    thresholds = broadcast(create_local_df(assigned_df.sparkSession, rows, schema))
    return assigned_df.join(thresholds, ["model_name", "cluster_no"], "left")
