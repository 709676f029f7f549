"""Running aggregates over streaming points: per source, per hour and per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.moments import score_moments, sigma_threshold
from strayfinder.functions.times import MICROS_PER_HOUR, utc_hour
from strayfinder.model import DEFAULT_N_SIGMA, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.thresholds import cluster_score_stats, merge_stats
from strayfinder.sources.store import Transaction, TableStore
from strayfinder.streaming.feed import (
    FileStreamSource,
    merge_by_week,
    union_with_stored,
)


def start_running_bounds(
    spark: SparkSession, feed: FileStreamSource, output: str, model: Model
) -> StreamingQuery:
    """Upsert each source's point count, min/max and out-of-bounds count into ``source_bounds``."""
    (x_min, y_min), (x_max, y_max) = model.bounds.lows, model.bounds.highs
    is_in_bounds = col("x").between(x_min, x_max) & col("y").between(y_min, y_max)
    metrics = {
        "n": (F.sum, lit(1)),
        "x_min": (F.min, col("x")),
        "x_max": (F.max, col("x")),
        "y_min": (F.min, col("y")),
        "y_max": (F.max, col("y")),
        "n_outside": (F.sum, (~is_in_bounds).cast("int")),
    }
    batch_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in metrics.items()
    ]
    merge_aggs = [agg_fn(name).alias(name) for name, (agg_fn, _) in metrics.items()]

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        updates = batch.groupBy("source_id").agg(*batch_aggs)
        txn.upsert("source_bounds", updates, ["source_id"], *merge_aggs)

    return feed.start_once_each(
        feed.points(spark).drop("observed_at"), output, process_batch
    )


def start_cluster_windows(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    model: Model,
    max_delay: int = 2 * MICROS_PER_HOUR,
) -> StreamingQuery:
    """Aggregate counts and scores per cluster and UTC event-time hour into ``cluster_hours``.

    Messages with a null timestamp or an arrival delay above ``max_delay`` microseconds go to
    ``set_aside``. Lateness is computed from each message's event and arrival times rather than a
    watermark, so the result does not depend on ordering or batching.
    """
    messages = feed.points(spark)
    delay = unix_micros("arrived_at") - unix_micros("observed_at")
    reject_reason = when(delay.isNull(), "undated").when(delay > max_delay, "late")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        txn.append(
            "set_aside",
            batch.select(*messages.columns, "reason").dropna(subset="reason"),
        )
        on_time = batch.filter(col("reason").isNull()).select(
            utc_hour("observed_at").alias("hour_start"),
            "cluster_no",
            lit(1).alias("n"),
            col("score").alias("score_mean"),
            col("score").alias("score_max"),
        )
        merge_by_week(txn, "cluster_hours", on_time, "hour_start", _merge_hourly_stats)

    scored = kmeans_assign(messages, model).select(
        *messages.columns, "cluster_no", "score", reject_reason.alias("reason")
    )
    return feed.start_once_each(scored, output, process_batch)


def start_cluster_stats(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    model: Model,
    baseline: DataFrame | None = None,
    n_sigma: float = DEFAULT_N_SIGMA,
) -> StreamingQuery:
    """Incrementally update each cluster's score statistics and threshold in ``cluster_stats``.

    On the first run, the table is initialized from the finite ``baseline`` points, if given.
    """
    store = TableStore(spark, output)
    if baseline is not None and "cluster_stats" not in store.latest().tables:
        stats = cluster_score_stats(kmeans_assign(baseline, model), n_sigma=n_sigma)
        with store.commit() as init_txn:
            init_txn.replace(
                "cluster_stats", stats.withColumn("n_streamed", lit(0).cast("long"))
            )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        n_streamed = count("*").alias("n_streamed")
        batch_stats = batch.groupBy("cluster_no").agg(*score_moments(), n_streamed)
        partial_stats = union_with_stored(txn, "cluster_stats", batch_stats)
        merged = merge_stats(partial_stats, ["cluster_no"], "n_streamed")
        txn.replace(
            "cluster_stats", merged.withColumn("threshold", sigma_threshold(n_sigma))
        )

    scored = kmeans_assign(feed.points(spark), model)
    columns = ["message_id", "arrived_at", "cluster_no", "score"]
    return feed.start_once_each(scored.select(*columns), output, process_batch)


def _merge_hourly_stats(parts: DataFrame) -> DataFrame:
    return parts.groupBy("hour_start", "cluster_no").agg(
        F.sum("n").alias("n"),
        (F.sum(col("n") * col("score_mean")) / F.sum("n")).alias("score_mean"),
        F.max("score_max").alias("score_max"),
    )
