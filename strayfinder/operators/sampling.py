"""Deterministic sampling of points for model fitting and plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier
from strayfinder.functions.numeric import squared_distance, uniform_hash
from strayfinder.model import CENTER_AXES, DEFAULT_K, SCALED_AXES, Bounds, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.kmeans import kmeans_fit, cache_training_set
from strayfinder.operators.ranking import top_per_group
from strayfinder.operators.scaling import column_bounds, minmax_normalize
from strayfinder.operators.summaries import cluster_sizes
from strayfinder.operators.thresholds import collect_by_cluster
from strayfinder.sources.tables import create_local_df


def kmeans_fit_sampled(
    points: DataFrame,
    id_column: str,
    k: int = DEFAULT_K,
    fraction: float = 0.1,
    min_sample_size: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Fit on a uniform sample, then compute each centre's ``n`` and ``cost`` over all points.

    The sample depends only on the ids and the seed. Every row has ``n_sampled`` and ``n_points``.
    """
    extent = column_bounds(points).collect()[0]
    rows = []
    if extent.n_points:
        bounds = Bounds((extent.x_min, extent.y_min), (extent.x_max, extent.y_max))
        sample_rate = max(fraction, min_sample_size / extent.n_points)
        sample_df = points.filter(uniform_hash([id_column], seed) < sample_rate)
        with cache_training_set(minmax_normalize(sample_df, bounds)) as training_set:
            model = Model(
                "sampled", bounds, kmeans_fit(training_set, k, seed=seed).centers
            )
        agg_exprs = [count("*"), F.sum(squared_distance(SCALED_AXES, CENTER_AXES))]
        stats = collect_by_cluster(
            kmeans_assign(points, model).groupBy("cluster_no").agg(*agg_exprs)
        )
        rows = [
            (
                cluster_no,
                *center,
                *stats.get(cluster_no, (cluster_no, 0, 0.0))[1:],
                training_set.size,
                extent.n_points,
            )
            for cluster_no, center in enumerate(model.centers.tolist())
        ]
    schema = (
        "cluster_no int, cx double, cy double, n bigint, cost double, "
        "n_sampled bigint, n_points bigint"
    )
    return create_local_df(points.sparkSession, rows, schema)


def scatter_sample(
    scored_df: DataFrame, id_column: str, samples_per_cluster: int = 50, seed: int = 0
) -> DataFrame:
    """Return all outliers and a deterministic uniform sample of each cluster's inliers.

    Adds ``is_outlier`` and ``weight``, the number of points each row represents.
    """
    inliers = scored_df.filter(~is_outlier())
    weights = {
        cluster_no: n / min(n, samples_per_cluster)
        for cluster_no, n in cluster_sizes(inliers).items()
    }
    order_by = [uniform_hash([id_column], seed), id_column]
    sampled_inliers = top_per_group(
        inliers, ["cluster_no"], order_by, samples_per_cluster
    ).drop("rank_no")
    outliers = scored_df.filter(is_outlier()).withColumn("weight", lit(1.0))
    sample_df = outliers.unionByName(
        sampled_inliers.withColumn("weight", lookup_by_cluster(weights))
    )
    return sample_df.withColumn("is_outlier", is_outlier())
