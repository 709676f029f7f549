"""Streaming jobs match the batch results despite restarts, redeliveries and batch boundaries."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from strayfinder.cli import main
from strayfinder.functions.times import MICROS_PER_HOUR
from strayfinder.operators.detection import DetectionSettings, fit_model
from strayfinder.operators.thresholds import calibrate
from strayfinder.plans import lines_sql, streams, streams_sql
from strayfinder.plans.inputs import read_stored_points
from strayfinder.sources.models import load_model, load_models
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import table_path
from strayfinder.streaming import alerts, days, learning, monitoring
from strayfinder.streaming.feed import FileStreamSource, await_all
from strayfinder.streaming.ingest import start_line_ingest
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    make_points_df,
    run_sql,
    scale_by_model_bounds,
    squared_distances,
    crash_at_commit,
    reference_thresholds,
    read_finite_points,
)
from tests.odd_tables import APRIL, make_arrow_table


class StreamInputDir:
    """A stream input directory whose files are written with increasing modification times."""

    def __init__(self, path):
        path.mkdir()
        self.folder = path
        self.feed = FileStreamSource(str(path), max_files=1)

    def deliver(self, table):
        file_index = len(os.listdir(self.folder))
        staging_path = self.folder / ".unfinished"
        pq.write_table(table, staging_path)
        os.utime(staging_path, (1e9 + file_index, 1e9 + file_index))
        staging_path.rename(self.folder / f"{file_index}.parquet")


@pytest.fixture
def inbox(tmp_path):
    return StreamInputDir(tmp_path / "inbox")


@pytest.fixture
def shuffled(inbox, odd):
    """A source of all messages in random order, so duplicates land in different micro-batches."""
    messages = pq.read_table(table_path(odd, "point_stream"))
    for indices in np.array_split(
        np.random.default_rng(0).permutation(len(messages)), 3
    ):
        inbox.deliver(messages.take(indices))
    return inbox.feed


@pytest.fixture
def ordered(inbox, odd):
    """A source in arrival order that splits days across batches and redelivers some messages."""
    messages = pq.read_table(table_path(odd, "point_stream")).sort_by("arrived_at")
    for batch in (messages[:200], messages[150:260], messages[260:500], messages):
        inbox.deliver(batch)
    return inbox.feed


@pytest.fixture(scope="module")
def model(spark, odd):
    return calibrate(load_model(spark, odd), read_stored_points(spark, odd))


def run_with_crashes(start_query):
    """Crash before a commit, then after one to force a batch replay, then run to completion."""
    for after_commit in (False, True):
        with crash_at_commit(after_commit):
            await_all([start_query()])
    await_all([start_query()])


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_line_ingest(spark, odd, inbox, output):
    lines = pq.read_table(table_path(odd, "point_lines"))
    inbox.deliver(lines[500:])
    inbox.deliver(lines[:500])
    run_with_crashes(partial(start_line_ingest, spark, inbox.feed, output))
    store = TableStore(spark, output)
    assert_matches_sql(
        store.read("hourly_counts"), streams_sql.STREAM_INGEST_LINES, odd
    )
    assert_matches_sql(store.read("points"), lines_sql.PARSE_POINTS, odd)
    assert store.read("points").count() + store.read("quarantine").count() == len(lines)


def test_running_bounds(spark, odd, shuffled, output, model):
    run_with_crashes(
        partial(monitoring.start_running_bounds, spark, shuffled, output, model)
    )
    assert_matches_sql(
        TableStore(spark, output).read("source_bounds"),
        streams_sql.STREAM_RUNNING_BOUNDS,
        odd,
    )


def test_cluster_windows_count_or_quarantine_every_message(
    spark, odd, shuffled, output, model
):
    run_with_crashes(
        partial(monitoring.start_cluster_windows, spark, shuffled, output, model)
    )
    hourly_df, quarantined_df = (
        TableStore(spark, output).read(table)
        for table in ("cluster_hours", "set_aside")
    )
    assert_matches_sql(hourly_df, streams_sql.STREAM_CLUSTER_WINDOWS, odd)
    n_messages = sum(run_sql(streams_sql.STREAM_RUNNING_BOUNDS, odd)["n"].to_pylist())
    assert hourly_df.agg(F.sum("n")).first()[0] + quarantined_df.count() == n_messages
    assert {row.reason for row in quarantined_df.collect()} == {"late", "undated"}


def test_cluster_stats(spark, odd, shuffled, output, model):
    baseline_df = read_stored_points(spark, odd)
    run_with_crashes(
        partial(
            monitoring.start_cluster_stats, spark, shuffled, output, model, baseline_df
        )
    )
    stats_df = TableStore(spark, output).read("cluster_stats")
    assert_matches_sql(stats_df, streams_sql.STREAM_CLUSTER_STATS_UPSERT, odd)


def test_alerts_are_not_duplicated_on_full_redelivery(
    spark, odd, inbox, shuffled, output
):
    command = ["stream", shuffled.inbox, output, "--job", "alerts", "--max-files", "1"]
    command += ["--catalog", odd, "--baseline", table_path(odd, "points")]
    main(command)
    inbox.deliver(pq.read_table(table_path(odd, "point_stream")))
    main(command)
    assert_matches_sql(
        alerts.read_alerts(spark, output), streams_sql.STREAM_OUTLIER_ALERTS, odd
    )


def test_bursts(spark, odd, shuffled, output, model):
    run_with_crashes(partial(alerts.start_bursts, spark, shuffled, output, model))
    assert_matches_sql(
        alerts.read_bursts(spark, output), streams_sql.STREAM_OUTLIER_BURSTS, odd
    )


def test_burst_can_span_weeks(spark, inbox, output, model):
    timestamps = [APRIL + timedelta(minutes=30 * i) for i in range(1000)]
    messages = [(i, 1, ts, ts, 384.0, -3072.0) for i, ts in enumerate(timestamps)]
    inbox.deliver(make_arrow_table("point_stream", messages[::2]))
    inbox.deliver(make_arrow_table("point_stream", messages[1::2]))
    await_all([alerts.start_bursts(spark, inbox.feed, output, model)])
    assert alerts.read_bursts(spark, output).select("n_alerts").collect() == [(1000,)]


def test_adaptive_alerts(spark, odd, ordered, output, model):
    run_with_crashes(
        partial(alerts.start_adaptive_alerts, spark, ordered, output, model)
    )
    assert_matches_sql(
        TableStore(spark, output).read("alerts"),
        streams_sql.STREAM_ADAPTIVE_OUTLIERS,
        odd,
    )


def test_streaming_kmeans_applies_and_saves_each_day_once(
    spark, odd, ordered, output, model
):
    run_with_crashes(
        partial(learning.start_streaming_kmeans, spark, ordered, output, model)
    )
    assert_matches_sql(
        learning.read_current_centers(spark, output, model),
        streams_sql.STREAM_KMEANS,
        odd,
    )
    centers_df = TableStore(spark, output).read("centers")
    counts_by_day = dict(centers_df.groupBy("day").count().collect())
    assert set(counts_by_day.values()) == {model.k} and len(counts_by_day) == 8
    assert_matches_sql(
        centers_df.where(col("day") == max(counts_by_day)),
        streams_sql.STREAM_KMEANS,
        odd,
    )


def test_late_and_duplicate_messages_are_counted_exactly_once(
    spark, monkeypatch, inbox, output, model
):
    monkeypatch.setattr(days, "MAX_DAY_PARTS", 1)
    days_per_read = []
    original_read = days.DailyTables.read
    monkeypatch.setattr(
        days.DailyTables,
        "read",
        lambda *args: days_per_read.append(len(args[1])) or original_read(*args),
    )
    timestamps = [APRIL.replace(year=year) for year in (2024, 1950, 1969, 1950)]
    messages = [(i, 1, ts, ts, 384.0, -3072.0) for i, ts in enumerate(timestamps)]
    for batch in (messages[:1], messages[1:3], messages[3:], messages[1::2]):
        inbox.deliver(make_arrow_table("point_stream", batch * 2))
    await_all([learning.start_streaming_kmeans(spark, inbox.feed, output, model)])
    total_weight_df = learning.read_current_centers(spark, output, model).agg(
        F.sum("weight")
    )
    assert total_weight_df.first()[0] == len(messages)
    assert days_per_read == [1, 1]


def make_drifting_batches(daily_means: list[float]) -> list[list[tuple]]:
    """Return one batch of messages per day, centered on that day's mean and arriving at noon."""
    rng, batches = np.random.default_rng(1), []
    for day, mean in enumerate(daily_means):
        ts, points = (
            APRIL + timedelta(day + 0.5),
            rng.normal(mean, 1, (250, 2)).tolist(),
        )
        batches.append(
            [(250 * day + i, 1, ts, ts, *point) for i, point in enumerate(points)]
        )
    return batches


def make_seeded_catalog(spark, catalog_dir) -> tuple[str, learning.RetrainingPolicy]:
    baseline_df = make_points_df(
        spark, np.random.default_rng(0).normal(0, 1, (2000, 2))
    )
    policy = learning.RetrainingPolicy(DetectionSettings(k=3), window_days=1)
    learning.seed_catalog(
        str(catalog_dir), fit_model(baseline_df, policy.settings), baseline_df
    )
    return str(catalog_dir), policy


def get_daily_versions_and_alert_rates(spark, output_dir) -> list[tuple[int, float]]:
    """Return the scoring model's version number and the alert rate for each day."""
    by_day = (
        TableStore(spark, output_dir).read("scores").groupBy("arrived_at", "model_name")
    )
    rows = sorted(by_day.agg(F.round(count_if("is_outlier") / 250, 1)).collect())
    return [(int(model_name[1:]), alert_rate) for _, model_name, alert_rate in rows]


def test_retrains_only_on_drift_and_scorer_uses_new_version(
    spark, inbox, tmp_path, output
):
    catalog, policy = make_seeded_catalog(spark, tmp_path / "catalog")
    source = FileStreamSource(inbox.feed.inbox, interval="100 milliseconds")
    scorer = learning.start_versioned_scorer(spark, source, output, catalog)
    trainer = learning.start_drift_trainer(spark, source, catalog, refitting=policy)
    # Each day is closed by a message that arrives at midnight, well before the next day's batch.
    day_end_messages = [
        (-day, 1, None, APRIL + timedelta(day), 0.0, 0.0) for day in range(1, 4)
    ]
    try:
        for messages, day_end_message in zip(
            make_drifting_batches([0, 50, 50]), day_end_messages
        ):
            inbox.deliver(
                make_arrow_table("point_stream", [*messages, day_end_message])
            )
            scorer.processAllAvailable()
            trainer.processAllAvailable()
    finally:
        scorer.stop()
        trainer.stop()
    assert [model.name for model in load_models(spark, catalog)] == [
        "v000001",
        "v000002",
    ]
    assert get_daily_versions_and_alert_rates(spark, output)[::2] == [
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_retraining_is_independent_of_batching_and_backlog_uses_point_in_time_versions(
    spark, inbox, tmp_path, output
):
    messages = sum(make_drifting_batches([50, 100, 150, 200, 250, 250]), [])
    for start in range(0, len(messages), 150):
        inbox.deliver(make_arrow_table("point_stream", messages[start : start + 150]))
    models_by_run = []
    for max_files in (10, 1):
        catalog, policy = make_seeded_catalog(spark, tmp_path / f"catalog{max_files}")
        source = FileStreamSource(inbox.feed.inbox, max_files=max_files)
        await_all(
            [learning.start_drift_trainer(spark, source, catalog, refitting=policy)]
        )
        models_by_run.append([vars(model) for model in load_models(spark, catalog)])
    np.testing.assert_equal(models_by_run[0][1:], models_by_run[1][1:])
    await_all(
        [
            learning.start_versioned_scorer(
                spark, FileStreamSource(inbox.feed.inbox), output, catalog
            )
        ]
    )
    assert get_daily_versions_and_alert_rates(spark, output) == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 0),
    ]


def test_retraining_scores_each_message_once_with_model_trained_on_earlier_data(
    spark, monkeypatch, tmp_path, typical
):
    monkeypatch.setattr(
        streams, "fresh_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    scores_df = streams.stream_refit_on_drift(spark, typical)
    valid_ids_sql = (
        "SELECT DISTINCT message_id FROM point_stream WHERE isfinite(x) AND isfinite(y)"
    )
    assert_matches_sql(scores_df, valid_ids_sql, typical)

    scores_pdf = to_sorted_pandas(
        scores_df.withColumn("arrival", unix_micros("arrived_at")), "arrival"
    )
    models = load_models(spark, str(tmp_path / "catalog"))
    start_times = [-np.inf, *(model.deployed_at for model in models[1:])]
    assert scores_pdf.model_name.nunique() == len(models) > 1
    for model, start, end in zip(models, start_times, [*start_times[1:], np.inf]):
        training_pdfs = [
            read_finite_points(typical),
            scores_pdf[scores_pdf.arrival < start - MICROS_PER_HOUR],
        ]
        training_points = np.vstack([pdf[["x", "y"]] for pdf in training_pdfs])
        distances = np.sqrt(
            squared_distances(
                scale_by_model_bounds(model, training_points), model.centers
            )
        )
        labels = distances.argmin(axis=1)
        thresholds = np.full(model.k, np.nan)
        thresholds[labels] = reference_thresholds(distances.min(axis=1), labels)

        version_pdf = scores_pdf[scores_pdf.arrival.between(start, end, "left")]
        distances = np.sqrt(
            squared_distances(
                scale_by_model_bounds(model, version_pdf[["x", "y"]].to_numpy()),
                model.centers,
            )
        )
        assert set(version_pdf.model_name) == {model.name}
        np.testing.assert_allclose(version_pdf.score, distances.min(axis=1))
        np.testing.assert_allclose(
            version_pdf.threshold, thresholds[distances.argmin(axis=1)]
        )
        np.testing.assert_array_equal(
            version_pdf.is_outlier, ~(version_pdf.score <= version_pdf.threshold)
        )


def test_retraining_on_empty_stream_returns_no_scores(spark, empty):
    assert streams.stream_refit_on_drift(spark, empty).collect() == []


@pytest.mark.parametrize(
    ("job", "table"),
    [("kmeans", "centers"), ("stats", "cluster_stats"), ("refit", "scores")],
)
def test_cli_starts_each_job_type(spark, odd, inbox, output, job, table):
    inbox.deliver(make_arrow_table("point_stream", [(1, 1, APRIL, APRIL, 30.0, 250.0)]))
    model_args = ["--catalog", odd, "--baseline", table_path(odd, "points")]
    main(["stream", inbox.feed.inbox, output, "--job", job, *model_args])
    assert TableStore(spark, output).read(table).count()


def test_query_leaves_session_config_unchanged(spark, inbox, output):
    original_conf = spark.conf.getAll
    await_all([start_line_ingest(spark, inbox.feed, output)])
    assert spark.conf.getAll == original_conf
