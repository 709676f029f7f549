"""Convenience wrapper for the detection job that writes outliers as text and previews the fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct, xxhash64

from strayfinder.jobs.detect import detect_in_text
from strayfinder.model import AXES, CENTER_AXES, SCALED_AXES
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.detection import DetectionResult, DetectionSettings, verdicts
from strayfinder.operators.ranking import preview, top_per_group
from strayfinder.sources.files import HadoopDirectory
from strayfinder.sources.store import TableStore
from strayfinder.sources.text import outlier_lines


@dataclass(frozen=True)
class OutlierReport:
    """The parsed points and detection result of a single run."""

    points: DataFrame
    detection: DetectionResult

    def verdicts(self) -> DataFrame:
        """Return every point with its center, the distance as ``score``, and ``is_outlier``."""
        return verdicts(self.points, self.detection.model)

    def show(
        self, n_points: int = 20, n_clusters: int = 10, n_members: int = 5
    ) -> None:
        """Print a sample of scaled points, and the first clusters with their farthest members."""
        model = self.detection.model
        if model is None:
            return
        assigned_df = kmeans_assign(self.points, model)
        sample_df = preview(assigned_df, [xxhash64(*AXES)], n_points)
        sample_df.select(*SCALED_AXES, "cluster_no").show(n_points, truncate=False)

        first_clusters_df = assigned_df.filter(
            col("cluster_no").isin(sorted(model.sizes)[:n_clusters])
        )
        farthest_df = top_per_group(
            first_clusters_df, ["cluster_no"], [desc("score"), *AXES], n_members
        )
        member = struct("rank_no", struct(*SCALED_AXES).alias("members"), "score")
        ranked_members = sort_array(collect_list(member))
        clusters_df = farthest_df.groupBy("cluster_no", *CENTER_AXES).agg(
            ranked_members["members"].alias("members"),
            ranked_members["score"].alias("distances"),
        )
        clusters_df.orderBy("cluster_no").show(
            n_clusters, truncate=False, vertical=True
        )


def report_outliers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings: DetectionSettings = DetectionSettings(),
    fail_fast: bool = False,
) -> OutlierReport:
    """Write one ``(x,y)`` line per outlier in the text files directly to ``output_path``.

    The directory must be new, so output from different runs is never mixed. The tables from
    :func:`detect_in_text`, including ``quarantine``, go in the ``_tables`` subdirectory, which
    Spark ignores when reading the text output.
    """
    if settings.detector != "center":
        raise ValueError(
            "a report gives each point's distance to its centre; use detect_in_text"
        )
    HadoopDirectory(spark, output_path).create()
    tables_path = f"{output_path}/_tables"
    detection = detect_in_text(spark, input_path, tables_path, settings, fail_fast)
    outlier_lines(detection.outliers).write.mode("append").text(output_path)
    return OutlierReport(TableStore(spark, tables_path).read("points"), detection)
