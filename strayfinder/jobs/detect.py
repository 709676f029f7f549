"""Main job that parses raw text lines, detects outliers and writes the results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strayfinder.model import AXES, Model
from strayfinder.operators.detection import (
    DetectionResult,
    DetectionSettings,
    fit_model,
    detect_with_model,
)
from strayfinder.operators.kmeans import cache_training_set
from strayfinder.operators.parsing import INCOMPLETE, classify_lines, is_point
from strayfinder.operators.refitting import lloyd_iterations
from strayfinder.operators.scaling import compute_bounds, minmax_normalize
from strayfinder.sources.store import TableStore
from strayfinder.sources.text import outlier_lines, read_lines

_TABLE_COLUMNS = {"points": AXES, "quarantine": ["raw_line"]}


def detect_in_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: DetectionSettings = DetectionSettings(),
    fail_fast: bool = False,
    start: Model | None = None,
) -> DetectionResult:
    """Detect outliers in headerless text files of ``x,y`` lines.

    Incomplete lines are dropped. Unparsable lines go to the ``quarantine`` table, or fail the job
    if ``fail_fast`` is set. The input is parsed once, into the ``points`` table. Results are
    written to ``clusters``, ``outliers`` and ``outlier_lines`` (one ``(x,y)`` line per outlier).

    If ``start`` is given, the fit is warm-started from that model's centers instead of random ones.
    Rerunning such a job with the same output path after an interruption resumes it from the last
    completed iteration.
    """
    lines_df = classify_lines(read_lines(spark, input_path), fail=fail_fast)
    complete_df = lines_df.filter(col("kind") != INCOMPLETE)
    target_table = when(is_point(), "points").otherwise("quarantine")
    with TableStore(spark, output_path).commit() as txn:
        txn.clear(*_TABLE_COLUMNS)
        points_df = txn.route(complete_df, target_table, _TABLE_COLUMNS)["points"]
        if start is None:
            model = fit_model(points_df, settings)
        else:
            model = _fit_from_initial_centers(
                start, points_df, settings, f"{output_path}/_progress"
            )
        detection = detect_with_model(points_df, model, settings)
        txn.replace("clusters", detection.clusters().coalesce(1))
        outliers_df = txn.replace("outliers", detection.outliers)
        txn.replace("outlier_lines", outlier_lines(outliers_df), "text")
    return replace(detection, outliers=outliers_df)


def _fit_from_initial_centers(
    start: Model,
    points_df: DataFrame,
    settings: DetectionSettings,
    checkpoint_path: str,
) -> Model:
    """Scale points by their own bounds and run Lloyd's algorithm from the stored centers as is."""
    bounds = compute_bounds(points_df)
    centers = start.centers
    with cache_training_set(minmax_normalize(points_df, bounds)) as training_set:
        for iteration in lloyd_iterations(
            training_set, centers, settings.max_iter, progress=checkpoint_path
        ):
            centers = iteration.means
    return Model(start.name, bounds, centers, start.cluster_nos)
