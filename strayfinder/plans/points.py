"""Point profiling and scaling queries that do not require a model."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from strayfinder.jobs.publishing import publish_scaled_vectors
from strayfinder.operators import condensing, grids, scaling, summaries, vectors
from strayfinder.plans.inputs import read_stored_points
from strayfinder.sources.scratch import fresh_folder
from strayfinder.sources.tables import VECTOR_SIZE, read_table


def column_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each axis, with counts of valid and skipped rows."""
    return scaling.column_bounds(read_table(spark, data_dir, "points"))


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each point to the unit square using the global bounds."""
    scaled_df = scaling.minmax_normalize(read_stored_points(spark, data_dir))
    return scaled_df.select("point_id", "x_norm", "y_norm")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble scaled points into Spark ML feature vectors and return them as arrays."""
    features_df = vectors.assemble_features(minmax_normalize(spark, data_dir))
    return features_df.select("point_id", vector_to_array("features").alias("features"))


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each dimension of the valid feature vectors to [0, 1] and quarantine invalid ones."""
    vectors_df = read_table(spark, data_dir, "feature_vectors")
    scaled_df = publish_scaled_vectors(
        vectors_df, VECTOR_SIZE, fresh_folder(spark, "vectors")
    )
    return scaled_df.select("vector_id", "scaled")


def point_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scaled points per cell of a 100 x 100 grid, for plotting datasets of any size."""
    return grids.point_density_grid(minmax_normalize(spark, data_dir))


def dense_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its connected component of dense grid cells, if any."""
    regions_df = grids.dense_regions(minmax_normalize(spark, data_dir))
    return regions_df.select("point_id", "region_no", "region_size")


def repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate coordinates, which bias centroids and thresholds with each occurrence."""
    return summaries.repeated_points(read_stored_points(spark, data_dir))


def approx_point_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct point count and 1st and 99th percentiles per source."""
    return summaries.point_profile(read_stored_points(spark, data_dir), ["source_id"])


def weighted_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coreset of up to 5,000 weighted points that approximates the full clustering cost."""
    return condensing.weighted_point_summary(minmax_normalize(spark, data_dir))
