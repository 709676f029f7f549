"""Input readers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayfinder.model import SWEEP_KS, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.scaling import filter_finite_points
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.scratch import new_scratch_path
from strayfinder.sources.tables import read_table
from strayfinder.sources.text import write_lines


def read_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``points`` that have finite coordinates."""
    return filter_finite_points(read_table(spark, data_dir, "points"))


def read_scored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored points and add their cluster and score from the ``main`` model."""
    return kmeans_assign(
        read_stored_points(spark, data_dir), load_model(spark, data_dir)
    )


def read_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the ``point_stream`` messages that have finite coordinates."""
    return (
        filter_finite_points(read_table(spark, data_dir, "point_stream"))
        .select("message_id", "x", "y")
        .distinct()
    )


def load_sweep_models(spark: SparkSession, data_dir: str) -> list[Model]:
    """Load the saved k sweep models, ``k5`` through ``k50``."""
    return load_models(spark, data_dir, [f"k{k}" for k in SWEEP_KS])


def restore_text_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``point_lines`` as input files for the text jobs and return their directory."""
    output_dir = new_scratch_path(spark)
    write_lines(read_table(spark, data_dir, "point_lines"), output_dir)
    return output_dir
