"""Queries that replay an archived table through a streaming job and return the job's output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strayfinder.model import Model
from strayfinder.operators.thresholds import calibrate
from strayfinder.plans.inputs import read_stored_points
from strayfinder.sources.models import load_model
from strayfinder.sources.scratch import fresh_folder
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import read_table
from strayfinder.streaming import alerts, ingest, learning, monitoring
from strayfinder.streaming.feed import FileStreamSource
from strayfinder.streaming.replay import replay

_StreamingJob = Callable[[SparkSession, FileStreamSource, str, Model], StreamingQuery]


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store streamed lines, and return hourly line, point and defect counts."""
    lines_df = read_table(spark, data_dir, "point_lines")
    output_dir = fresh_folder(spark, "stream")
    replay(
        lines_df,
        "received_at",
        lambda source: ingest.start_line_ingest(spark, source, output_dir),
    )
    return TableStore(spark, output_dir).read("hourly_counts")


def stream_running_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's running bounds and count of points outside the model's scaling range."""
    output_dir = _replay_point_stream(
        spark, data_dir, monitoring.start_running_bounds, load_model(spark, data_dir)
    )
    return TableStore(spark, output_dir).read("source_bounds")


def stream_cluster_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and scores by cluster and hourly event-time window, excluding late data."""
    output_dir = _replay_point_stream(
        spark, data_dir, monitoring.start_cluster_windows, load_model(spark, data_dir)
    )
    return TableStore(spark, output_dir).read("cluster_hours")


def stream_cluster_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed points into the cluster statistics and thresholds of the stored points."""
    job = partial(
        monitoring.start_cluster_stats, baseline=read_stored_points(spark, data_dir)
    )
    output_dir = _replay_point_stream(spark, data_dir, job, load_model(spark, data_dir))
    stats_df = TableStore(spark, output_dir).read("cluster_stats")
    return stats_df.select(
        "cluster_no", "n", "n_streamed", "score_mean", "score_stddev", "threshold"
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per streamed point above the threshold calibrated on the stored points."""
    output_dir = _replay_point_stream(
        spark, data_dir, alerts.start_alerts, _load_calibrated_model(spark, data_dir)
    )
    return alerts.read_alerts(spark, output_dir).drop("arrived_at")


def stream_outlier_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's alerts into bursts, with a maximum gap of 30 minutes."""
    output_dir = _replay_point_stream(
        spark, data_dir, alerts.start_bursts, _load_calibrated_model(spark, data_dir)
    )
    return alerts.read_bursts(spark, output_dir)


def stream_adaptive_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed points above adaptive thresholds computed from the stream's previous days."""
    model = load_model(spark, data_dir)
    output_dir = _replay_point_stream(
        spark, data_dir, alerts.start_adaptive_alerts, model
    )
    return TableStore(spark, output_dir).read("alerts")


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of ``main`` after streaming k-means with a daily decay factor of 0.5."""
    model = load_model(spark, data_dir)
    output_dir = _replay_point_stream(
        spark, data_dir, learning.start_streaming_kmeans, model
    )
    return learning.read_current_centers(spark, output_dir, model)


def stream_refit_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's prediction and model version; a second query retrains on drift."""
    catalog_dir = fresh_folder(spark, "catalog")
    output_dir = fresh_folder(spark, "stream")
    history_df = read_stored_points(spark, data_dir)
    learning.seed_catalog(catalog_dir, load_model(spark, data_dir), history_df)
    replay(
        read_table(spark, data_dir, "point_stream"),
        "arrived_at",
        lambda source: learning.start_drift_trainer(
            spark, source, catalog_dir, history_df
        ),
        lambda source: learning.start_versioned_scorer(
            spark, source, output_dir, catalog_dir
        ),
    )
    return TableStore(spark, output_dir).read("scores")


def _load_calibrated_model(spark: SparkSession, data_dir: str) -> Model:
    return calibrate(load_model(spark, data_dir), read_stored_points(spark, data_dir))


def _replay_point_stream(
    spark: SparkSession, data_dir: str, job: _StreamingJob, model: Model
) -> str:
    """Replay ``point_stream`` through the job and return the job's output directory."""
    messages_df = read_table(spark, data_dir, "point_stream")
    output_dir = fresh_folder(spark, "stream")
    replay(
        messages_df, "arrived_at", lambda source: job(spark, source, output_dir, model)
    )
    return output_dir
