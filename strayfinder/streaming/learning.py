"""Online learning and drift-triggered retraining. Files should arrive in ``arrived_at`` order."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.moments import is_alert
from strayfinder.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from strayfinder.model import AXES, SCALED_AXES, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.detection import DetectionSettings, fit_model
from strayfinder.operators.thresholds import collect_by_cluster, calibrate, score_points
from strayfinder.sources.models import load_model, save_model
from strayfinder.sources.scratch import cached
from strayfinder.sources.store import Transaction, TableStore
from strayfinder.sources.tables import create_local_df
from strayfinder.streaming.days import DailyTables
from strayfinder.streaming.feed import FileStreamSource

_CENTERS_SCHEMA = "cluster_no int, cx double, cy double, weight double"

_POINTS_PER_PARTITION = 500_000
_MAX_DUPLICATES_PER_ROW = 1000


@dataclass(frozen=True)
class RetrainingPolicy:
    """Settings for when and how to retrain a model.

    A model is stale when its daily alert rate significantly exceeds ``max_alert_rate``. The next
    version is trained on the ``window_days`` ending on that day. It takes effect ``lead_time``
    microseconds after the day ends, which gives the trainer time to publish it.
    """

    settings: DetectionSettings = DetectionSettings()
    max_alert_rate: float = 0.02
    window_days: int = 28
    lead_time: int = MICROS_PER_HOUR


def start_streaming_kmeans(
    spark: SparkSession,
    feed: FileStreamSource,
    output: str,
    model: Model,
    decay: float = 0.5,
) -> StreamingQuery:
    """Update the model's centers incrementally and store a daily snapshot in ``centers``.

    Each day's points are assigned using the centers from the start of that day. Each center then
    becomes the weighted mean of its new points and its previous position, whose weight is
    multiplied by ``decay`` each day. A day may span any number of micro-batches, and late messages
    count toward the current day.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        state = txn.notes.setdefault(
            "kmeans", {"day": "", "after": _zero_weight_centers(model)}
        )
        centers_by_day = {}
        for (day,) in sorted(batch.select("day").distinct().collect()):
            if day > state["day"]:
                decayed = [
                    [cx, cy, weight * decay] for cx, cy, weight in state["after"]
                ]
                state.update(day=day, before=state["after"], after=decayed)
            day_start_model = replace(model, centers=np.array(state["before"])[:, :2])
            state["after"] = _update_centers(
                state["after"], batch.filter(col("day") == day), day_start_model
            )
            centers_by_day[state["day"]] = state["after"]
        rows = [
            (day, cluster_no, *center)
            for day, centers in centers_by_day.items()
            for cluster_no, center in zip(model.cluster_nos, centers)
        ]
        centers_df = create_local_df(
            spark, rows, f"day string, {_CENTERS_SCHEMA}"
        ).coalesce(1)
        daily_centers = centers_df.withColumn("day", col("day").cast("date"))
        txn.replace_parts(
            "centers",
            daily_centers,
            col("day").cast("string"),
            centers_by_day.__contains__,
        )

    day_col = utc_date("arrived_at").cast("string").alias("day")
    messages = feed.points(spark).select("message_id", "arrived_at", *AXES, day_col)
    return feed.start_once_each(messages, output, process_batch)


def read_current_centers(spark: SparkSession, output: str, model: Model) -> DataFrame:
    """Read the latest centers and weights of :func:`start_streaming_kmeans`, seeded by ``model``."""
    state = (
        TableStore(spark, output)
        .latest()
        .notes.get("kmeans", {"after": _zero_weight_centers(model)})
    )
    rows = [
        (cluster_no, *center)
        for cluster_no, center in zip(model.cluster_nos, state["after"])
    ]
    return create_local_df(spark, rows, _CENTERS_SCHEMA)


def seed_catalog(
    catalog: str,
    model: Model,
    baseline: DataFrame,
    settings: DetectionSettings = DetectionSettings(),
) -> None:
    """If the catalog is empty, calibrate the model on finite ``baseline`` points and publish it."""
    store = TableStore(baseline.sparkSession, catalog)
    if not store.latest().labels("models"):
        with store.commit() as txn:
            _publish_model(txn, replace(model, deployed_at=None), baseline, settings)


def start_drift_trainer(
    spark: SparkSession,
    feed: FileStreamSource,
    catalog: str,
    history: DataFrame | None = None,
    refitting: RetrainingPolicy = RetrainingPolicy(),
) -> StreamingQuery:
    """Check the latest model in a seeded catalog daily, and publish a new version if it is stale.

    Each UTC day is evaluated once, on all its messages, when a message from a later day arrives,
    so the versions do not depend on micro-batch boundaries. Late messages for an evaluated day are
    still included in later training windows. The finite points in ``history`` are added to the
    training data as long as the window starts before the stream's first day.
    """

    def retrain_if_stale(day: int, window: DailyTables, txn: Transaction) -> None:
        latest_model = load_model(spark, txn, txn.labels("models")[-1])
        scored = score_points(window.read([day]), latest_model)
        n_messages, n_alerts = scored.agg(F.count("*"), count_if(is_alert())).collect()[
            0
        ]
        allowed_alerts = refitting.max_alert_rate * n_messages
        if n_alerts <= allowed_alerts + 2 * math.sqrt(allowed_alerts):
            return
        training_days = range(day + 1 - refitting.window_days, day + 1)
        points = window.read(window.days.intersection(training_days)).select(*AXES)
        if history is not None and training_days[0] < txn.notes["first_day"]:
            points = points.union(history.select(*AXES))
        with cached(_repartition_deterministically(points)) as points:
            model = fit_model(points, refitting.settings)
            scheduled_model = replace(
                model, deployed_at=(day + 1) * MICROS_PER_DAY + refitting.lead_time
            )
            _publish_model(txn, scheduled_model, points, refitting.settings)

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        window = DailyTables(txn, "window")
        window.append(batch)
        if not window.days:
            return
        *past_days, current_day = days = sorted(window.days)
        first_pending_day = txn.notes.get(
            "today", txn.notes.setdefault("first_day", days[0])
        )
        for day in past_days:
            if day >= first_pending_day:
                retrain_if_stale(day, window, txn)
        window.drop(
            day for day in past_days if day <= current_day - refitting.window_days
        )
        txn.notes["today"] = current_day

    messages = feed.points(spark).select("message_id", "arrived_at", *AXES)
    return feed.start_once_each(messages, catalog, process_batch)


def start_versioned_scorer(
    spark: SparkSession, feed: FileStreamSource, output: str, catalog: str
) -> StreamingQuery:
    """Score each message with the model version active at its arrival and append it to ``scores``.

    This query runs alongside :func:`start_drift_trainer` and never waits for it: each micro-batch
    loads the catalog versions that cover its time range, however old they are. To process a
    backlog, run the trainer first.
    """
    arrival_micros = unix_micros("arrived_at")
    score_columns = ["cluster_no", "score", "threshold", is_alert().alias("is_outlier")]

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        snapshot = TableStore(spark, catalog).latest()
        batch_start, end = (
            micros or 0
            for micros in batch.agg(
                F.min(arrival_micros), F.max(arrival_micros)
            ).collect()[0]
        )
        scored_dfs = []
        for name, deployed_at in sorted(
            snapshot.notes["deployments"].items(), reverse=True
        ):
            start = (
                batch_start if deployed_at is None else max(deployed_at, batch_start)
            )
            if start <= end:
                model = load_model(spark, snapshot, name)
                scored = score_points(
                    batch.filter(arrival_micros.between(start, end)), model
                )
                version_col = lit(name).alias("model_name")
                scored_dfs.append(
                    scored.select(*batch.columns, version_col, *score_columns)
                )
                end = start - 1
        txn.append("scores", reduce(DataFrame.union, scored_dfs))

    return feed.start_once_each(feed.points(spark), output, process_batch)


def _zero_weight_centers(model: Model) -> list[list[float]]:
    return [[*center, 0.0] for center in model.centers.tolist()]


def _update_centers(
    weighted_centers: list[list[float]], points: DataFrame, model: Model
) -> list[list[float]]:
    """Update each ``[x, y, weight]`` center with the points that ``model`` assigns to its cluster."""
    sums = (
        kmeans_assign(points, model)
        .groupBy("cluster_no")
        .agg(*map(F.sum, SCALED_AXES), F.count("*"))
    )
    sums_by_cluster = collect_by_cluster(sums)
    centers = np.array(weighted_centers)
    for center, cluster_no in zip(centers, model.cluster_nos):
        if cluster_no in sums_by_cluster:
            _, *coord_sums, count = sums_by_cluster[cluster_no]
            center[:2] = (center[2] * center[:2] + coord_sums) / (center[2] + count)
            center[2] += count
    return centers.tolist()


def _repartition_deterministically(points: DataFrame) -> DataFrame:
    """Repartition and sort the points by value so that training is reproducible.

    To avoid skew, duplicate points are shuffled as counts and salted across partitions.
    """
    point_counts = points.groupBy(*AXES).agg(F.count("*").alias("n"))
    chunk_offset = explode(sequence(lit(0), col("n") - 1, lit(_MAX_DUPLICATES_PER_ROW)))
    duplicate_indices = sequence(
        lit(1), least(col("n") - col("skipped"), lit(_MAX_DUPLICATES_PER_ROW))
    )
    return (
        point_counts.withColumn("skipped", chunk_offset)
        .repartition(points.count() // _POINTS_PER_PARTITION + 1, *AXES, "skipped")
        .sortWithinPartitions(*AXES)
        .select(*AXES, explode(duplicate_indices))
        .select(*AXES)
    )


def _publish_model(
    txn: Transaction, model: Model, baseline: DataFrame, settings: DetectionSettings
) -> None:
    """Calibrate the model's thresholds on ``baseline`` and save it as the next version."""
    versioned_model = replace(model, name=f"v{len(txn.labels('models')) + 1:06d}")
    save_model(
        baseline.sparkSession,
        txn,
        calibrate(versioned_model, baseline, settings.n_sigma),
    )
    txn.notes.setdefault("deployments", {})[
        versioned_model.name
    ] = versioned_model.deployed_at
