"""Exploratory job that fits k-means for several values of k and writes data for plotting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit

from strayfinder.model import SWEEP_KS
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.detection import DetectionSettings, fit_models
from strayfinder.operators.grids import cluster_density_grid
from strayfinder.operators.parsing import parse_points_strict
from strayfinder.operators.scaling import minmax_normalize
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import create_local_df
from strayfinder.sources.text import read_lines

_CENTERS_SCHEMA = "k int, cluster_no int, cx double, cy double, n bigint, cost double, n_points bigint"


def run_k_sweep(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k_values: Sequence[int] = SWEEP_KS,
    settings: DetectionSettings = DetectionSettings(),
    bins: int = 100,
) -> DataFrame:
    """Fit one model per k to the strictly parsed lines, and return the ``centers`` table.

    Also writes ``points`` and ``assignments``, which holds each point's cluster for each k in
    columns such as ``cluster_k5``. Cell counts for a ``bins`` by ``bins`` grid are written to
    ``point_grid`` and, broken down by k and cluster, to ``cluster_grid``.
    """
    k_values = sorted(set(k_values))
    with TableStore(spark, output_path).commit() as txn:
        points_df = txn.replace(
            "points", parse_points_strict(read_lines(spark, input_path))
        )
        fits_by_k = dict(zip(k_values, fit_models(points_df, k_values, settings)))

        labelled_df, bounds = (
            points_df.withColumns({f"cluster_k{k}": lit(0) for k in k_values}),
            None,
        )
        for k, (model, _) in fits_by_k.items():
            assigned_df = kmeans_assign(labelled_df, model).withColumn(
                f"cluster_k{k}", col("cluster_no")
            )
            labelled_df, bounds = assigned_df.select(*labelled_df.columns), model.bounds
        assignments_df = txn.replace("assignments", labelled_df)

        assignment_structs = array(
            *(expr(f"struct({k} AS k, cluster_k{k} AS cluster_no)") for k in k_values)
        )
        scaled_df = minmax_normalize(assignments_df, bounds).select(
            "*", inline(assignment_structs)
        )
        cluster_grid_df = txn.replace(
            "cluster_grid", cluster_density_grid(scaled_df, bins, ["k"])
        )
        cell_groups = cluster_grid_df.filter(col("k") == k_values[0]).groupBy(
            "x_bin", "y_bin"
        )
        txn.replace("point_grid", cell_groups.agg(F.sum("n").alias("n")))

        center_rows = [
            (k, *row, fit.n_points)
            for k, (_, fit) in fits_by_k.items()
            for row in fit.rows()
        ]
        return txn.replace(
            "centers", create_local_df(spark, center_rows, _CENTERS_SCHEMA).coalesce(1)
        )
