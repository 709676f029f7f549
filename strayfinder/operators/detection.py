"""End-to-end outlier detection on a DataFrame: scale, fit, score and apply thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, broadcast, col, expr, inline, lit

from strayfinder.functions.constants import array_sql, lookup_by_cluster
from strayfinder.functions.moments import is_outlier
from strayfinder.kernels.kmeans import center_scores
from strayfinder.model import AXES, DEFAULT_K, DEFAULT_MAX_ITER, DEFAULT_N_SIGMA, Model
from strayfinder.operators.assignment import kmeans_assign, kmeans_centers
from strayfinder.operators.evaluation import outlier_votes
from strayfinder.operators.kmeans import (
    Clustering,
    kmeans_best_of,
    kmeans_fit_each,
    cache_training_set,
)
from strayfinder.operators.pairwise import score_locations_with_stats
from strayfinder.operators.refitting import get_first_points, lloyd_iterations
from strayfinder.operators.scaling import (
    compute_bounds,
    minmax_normalize,
    scaled_column_names,
)
from strayfinder.operators.thresholds import calibrate, score_points, with_threshold
from strayfinder.operators.tiling import join_outlier_locations
from strayfinder.sources.tables import create_local_df

DETECTORS = ("center", "pairwise")

_DETECTION_SCHEMA = "cluster_no int, score double, threshold double"


@dataclass(frozen=True)
class DetectionSettings:
    """Settings for model fitting and outlier scoring.

    The lowest-cost fit out of ``runs`` is kept. The ``center`` detector scores a point by its
    distance to its centre, and ``pairwise`` by its summed distance to all points in its cluster.
    """

    k: int = DEFAULT_K
    max_iter: int = DEFAULT_MAX_ITER
    runs: int = 1
    seed: int = 0
    solver: str = "lloyd"
    detector: str = "center"
    n_sigma: float = DEFAULT_N_SIGMA

    def __post_init__(self) -> None:
        if self.detector not in DETECTORS:
            raise ValueError(
                f"detector must be one of {DETECTORS}, not {self.detector!r}"
            )


@dataclass(frozen=True)
class DetectionResult:
    """A calibrated model (None for empty input) and the points that exceed its thresholds.

    ``outliers`` has the input columns plus ``cluster_no``, ``score`` and ``threshold``.
    """

    model: Model | None
    outliers: DataFrame

    def clusters(self) -> DataFrame:
        """Return every centre with its ``threshold``, which is null for an empty cluster."""
        spark = self.outliers.sparkSession
        if self.model is None:
            return create_local_df(
                spark, [], "cluster_no int, cx double, cy double, threshold double"
            )
        threshold = lookup_by_cluster(self.model.thresholds)
        return kmeans_centers(spark, self.model).withColumn("threshold", threshold)

    def report(self) -> DataFrame:
        """Return each outlier with its cluster, plus a null-padded row per cluster with none."""
        # An outer join could not broadcast the clusters, and would shuffle the outliers by cluster.
        clusters = self.clusters()
        outliers = self.outliers.select("cluster_no", *AXES, "score")
        unmatched_clusters = clusters.join(
            outliers.select("cluster_no").distinct(), "cluster_no", "left_anti"
        )
        flagged = broadcast(clusters).join(outliers, "cluster_no")
        return flagged.unionByName(unmatched_clusters, allowMissingColumns=True)


def fit_scaled(
    scaled: DataFrame, columns: Sequence[str], settings: DetectionSettings
) -> Clustering | None:
    """The cheapest fit of the scaled ``columns``, or None without points."""
    with cache_training_set(scaled, columns) as training:
        if not training.size:
            return None
        return kmeans_best_of(
            training,
            settings.runs,
            settings.k,
            settings.max_iter,
            settings.seed,
            settings.solver,
        )


def fit_models(
    points: DataFrame,
    k_values: Sequence[int],
    settings: DetectionSettings = DetectionSettings(),
) -> list[tuple[Model, Clustering]]:
    """Scale 2-D points by their bounds and fit a model for each of ``ks``; none without points."""
    bounds = compute_bounds(points)
    with cache_training_set(minmax_normalize(points, bounds)) as training:
        if not training.size:
            return []
        fits = kmeans_fit_each(
            training, k_values, settings.max_iter, settings.seed, settings.solver
        )
    return [
        (Model(f"fit{fit_no}", bounds, fit.centers), fit)
        for fit_no, fit in enumerate(fits, 1)
    ]


def fit_model(
    points: DataFrame,
    settings: DetectionSettings = DetectionSettings(),
    name: str = "main",
) -> Model | None:
    """Learn bounds and centres from 2-D points, or None without points."""
    bounds = compute_bounds(points)
    fit = fit_scaled(
        minmax_normalize(points, bounds), scaled_column_names(AXES), settings
    )
    return None if fit is None else Model(name, bounds, fit.centers)


def detect_outliers(
    points: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DetectionResult:
    """Fit a model to finite 2-D points and detect the outliers in each cluster."""
    return detect_with_model(points, fit_model(points, settings), settings)


def detect_from_first_points(
    points: DataFrame, order_by: Sequence[str], settings: DetectionSettings
) -> DetectionResult:
    """Detect outliers deterministically, with ``max_iter`` iterations from the first ``k`` points."""
    bounds = compute_bounds(points)
    scaled = minmax_normalize(points, bounds)
    centers = get_first_points(scaled, order_by, settings.k)
    if not len(centers):
        return detect_with_model(points, None, settings)
    with cache_training_set(scaled) as training:
        for step in lloyd_iterations(
            training, centers, settings.max_iter, min_move=0.0
        ):
            centers = step.means
    return detect_with_model(points, Model("main", bounds, centers), settings)


def detect_with_model(
    points: DataFrame,
    model: Model | None,
    settings: DetectionSettings = DetectionSettings(),
) -> DetectionResult:
    """Calibrate a model's thresholds on the points and find the points that exceed them."""
    if model is None:
        return DetectionResult(None, _empty_result(points, _DETECTION_SCHEMA))
    if settings.detector == "center":
        model = calibrate(model, points, settings.n_sigma)
        outliers = score_points(points, model).filter(is_outlier())
    else:
        assigned = kmeans_assign(points, model)
        locations, stats = score_locations_with_stats(assigned, settings.n_sigma)
        model = model.with_baseline(stats)
        outliers = join_outlier_locations(locations, assigned, stats)
    return DetectionResult(
        model, outliers.select(*points.columns, "cluster_no", "score", "threshold")
    )


def verdicts(points: DataFrame, model: Model | None) -> DataFrame:
    """Add the assigned centre, ``score``, ``threshold`` and ``is_outlier`` to every point."""
    result_columns = ["cluster_no", "cx", "cy", "score", "threshold", "is_outlier"]
    if model is None:
        scored = _empty_result(
            points, f"{_DETECTION_SCHEMA}, cx double, cy double, is_outlier boolean"
        )
    else:
        scored = score_points(points, model).withColumn("is_outlier", is_outlier())
    return scored.select(*points.columns, *result_columns)


def score_vectors(
    points: DataFrame, columns: Sequence[str], settings: DetectionSettings
) -> DataFrame:
    """Run the centre detector on any number of finite coordinate ``columns``.

    Adds ``cluster_no``, ``score``, ``threshold``, the scaled ``center`` and ``is_outlier`` to
    every point.
    """
    if settings.detector != "center":
        raise ValueError("only the center detector works on more than two axes")
    scaled = minmax_normalize(points, columns=columns)
    scaled_columns = scaled_column_names(columns)
    fit = fit_scaled(scaled, scaled_columns, settings)
    if fit is None:
        return _empty_result(
            points, f"{_DETECTION_SCHEMA}, center array<double>, is_outlier boolean"
        )

    # A grid index cannot prune in high dimensions, and NumPy gives the fastest brute-force search.
    @arrow_udf("cluster_no int, score double")
    def find_nearest_center(*coordinates: pa.Array) -> pa.Array:
        assignments = center_scores(np.stack(coordinates), fit.centers)
        return pa.StructArray.from_arrays(assignments, ["cluster_no", "score"])

    scored = scaled.select(
        *points.columns, inline(array(find_nearest_center(*scaled_columns)))
    )
    center = expr(f"{array_sql(fit.centers.tolist(), 'array<double>')}[cluster_no]")
    with_thresholds = with_threshold(scored, settings.n_sigma)
    return with_thresholds.withColumns({"center": center, "is_outlier": is_outlier()})


def outlier_stability(
    points: DataFrame,
    id_column: str,
    settings: DetectionSettings = DetectionSettings(runs=10),
    stability_threshold: float = 0.8,
) -> DataFrame:
    """Measure how often each point is flagged in ``settings.runs`` independently initialised fits.

    Returns the points flagged at least once, with ``n_flagged``, ``n_runs``, ``flag_rate`` and
    ``is_firm``. All runs share the same passes over the data, for both fitting and scoring.
    """
    keys = [id_column, *AXES]
    models = [
        model for model, _ in fit_models(points, [settings.k] * settings.runs, settings)
    ]
    votes = outlier_votes(points, models, keys, settings.n_sigma)
    flag_rate = col("votes") / settings.runs
    return votes.select(
        *keys,
        col("votes").alias("n_flagged"),
        lit(settings.runs).alias("n_runs"),
        flag_rate.alias("flag_rate"),
        (flag_rate >= stability_threshold).alias("is_firm"),
    )


def _empty_result(points: DataFrame, extra_schema: str) -> DataFrame:
    """Return an empty DataFrame with the input columns plus those in ``extra_schema``."""
    return points.limit(0).select(
        "*", inline(lit(None).cast(f"array<struct<{extra_schema}>>"))
    )
