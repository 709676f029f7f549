"""Detect outliers in streaming points and sessionize the alerts into bursts."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.moments import (
    MOMENT_COLUMNS,
    is_alert,
    is_outlier,
    merge_moments,
    score_moments,
    sigma_threshold,
)
from strayfinder.functions.times import MICROS_PER_MINUTE, period_start, utc_date
from strayfinder.model import CENTER_AXES, DEFAULT_N_SIGMA, SCALED_AXES, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.joins import GroupSummary
from strayfinder.operators.thresholds import merge_stats, score_points
from strayfinder.sources.store import Transaction, TableStore
from strayfinder.streaming.feed import FileStreamSource, merge_by_week

_CLUSTER_DAY_KEYS = ["cluster_no", "day"]


def start_alerts(
    spark: SparkSession, feed: FileStreamSource, output: str, model: Model
) -> StreamingQuery:
    """Append each message flagged as an outlier by a calibrated model to ``alerts`` exactly once."""

    def process_batch(alerts: DataFrame, txn: Transaction) -> None:
        txn.append("alerts", alerts)

    return feed.start_once_each(
        _detect_alerts(spark, feed, model), output, process_batch
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts committed so far by :func:`start_alerts`."""
    return TableStore(spark, output).read("alerts")


def start_bursts(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    model: Model,
    max_gap: int = 30 * MICROS_PER_MINUTE,
) -> StreamingQuery:
    """Sessionize each source's alerts into bursts with gaps of at most ``max_gap`` microseconds.

    Bursts are never finalized: a late alert can extend one or merge it with the next. The
    ``weekly_bursts`` table stores them split at week boundaries; :func:`read_bursts` merges them.
    """

    def process_batch(alerts: DataFrame, txn: Transaction) -> None:
        # Alerts in the same max_gap-wide time bucket always share a burst, so pre-aggregating
        # bounds the number of rows per source per day regardless of alert volume.
        buckets = alerts.groupBy(
            "source_id", period_start("observed_at", max_gap).alias("slot")
        ).agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            count("*").alias("n_alerts"),
            F.max("score").alias("max_score"),
        )
        merge_fn = partial(_merge_bursts, max_gap=max_gap)
        merge_by_week(txn, "weekly_bursts", buckets.drop("slot"), "first_at", merge_fn)
        txn.notes["max_gap"] = max_gap

    valid_alerts = _detect_alerts(spark, feed, model).dropna(
        subset=["source_id", "observed_at"]
    )
    return feed.start_once_each(valid_alerts, output, process_batch)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the bursts detected so far by :func:`start_bursts`, including ongoing ones."""
    snapshot = TableStore(spark, output).latest()
    return _merge_bursts(snapshot.read("weekly_bursts"), snapshot.notes["max_gap"])


def start_adaptive_alerts(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    model: Model,
    n_sigma: float = DEFAULT_N_SIGMA,
) -> StreamingQuery:
    """Append messages to ``alerts`` when they exceed their cluster's threshold from prior days.

    Files should arrive in ``arrived_at`` order; late messages count toward the current day. The
    ``history`` table stores per-cluster statistics, with past days merged into one row. A cluster
    raises no alerts until its history has enough samples to contain an ``n_sigma`` outlier.
    """
    min_history = math.floor(n_sigma**2 + 1) + 1

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        batch = batch.withColumn("day", utc_date("arrived_at")).drop("arrived_at")
        history = (
            txn.read("history")
            if "history" in txn.tables
            else _aggregate_daily_moments(batch.limit(0))
        )
        current_day = lit(history.agg(F.max("day")).collect()[0][0]).cast("date")
        history = history.withColumn("day", greatest("day", date_sub(current_day, 1)))
        batch = batch.withColumn("day", greatest("day", current_day))
        daily_stats = txn.replace(
            "history",
            merge_stats(
                history.unionByName(_aggregate_daily_moments(batch)), _CLUSTER_DAY_KEYS
            ),
        )
        thresholds = _compute_prior_day_thresholds(daily_stats, n_sigma)
        valid_thresholds = GroupSummary(
            thresholds.filter(col("n_history") >= min_history), _CLUSTER_DAY_KEYS
        )
        txn.append(
            "alerts",
            valid_thresholds.attach(batch).filter(is_outlier()).drop("day", "n"),
        )

    scored = kmeans_assign(feed.points(spark), model)
    columns = ["message_id", "arrived_at", "cluster_no", "score"]
    return feed.start_once_each(scored.select(*columns), output, process_batch)


def _detect_alerts(
    spark: SparkSession, feed: FileStreamSource, model: Model
) -> DataFrame:
    """Return alerts, including duplicates. Other messages never reach a shuffle or dedup state."""
    flagged = score_points(feed.points(spark), model).filter(is_alert())
    return flagged.drop(*SCALED_AXES, *CENTER_AXES)


def _merge_bursts(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge each source's time intervals that overlap or are at most ``max_gap`` apart."""
    source_window = Window.partitionBy("source_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "is_new", unix_micros("first_at") - unix_micros(prev_max_end) > max_gap
        )
        .withColumn("burst_no", count_if("is_new").over(source_window))
        .groupBy("source_id", "burst_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_alerts").alias("n_alerts"),
            F.max("max_score").alias("max_score"),
        )
        .drop("burst_no")
    )


def _aggregate_daily_moments(scored: DataFrame) -> DataFrame:
    return scored.groupBy(*_CLUSTER_DAY_KEYS).agg(*score_moments())


def _compute_prior_day_thresholds(daily_stats: DataFrame, n_sigma: float) -> DataFrame:
    cluster_window = Window.partitionBy("cluster_no").orderBy("day")
    prior_days_window = cluster_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_moments = collect_list(struct(*MOMENT_COLUMNS)).over(prior_days_window)
    return (
        daily_stats.select(
            *_CLUSTER_DAY_KEYS, col("n").alias("n_today"), prior_moments.alias("parts")
        )
        .select(
            *_CLUSTER_DAY_KEYS, "n_today", inline(array(merge_moments(col("parts"))))
        )
        .select(
            *_CLUSTER_DAY_KEYS,
            col("n_today").alias("n"),
            col("n").alias("n_history"),
            sigma_threshold(n_sigma).alias("threshold"),
        )
    )
