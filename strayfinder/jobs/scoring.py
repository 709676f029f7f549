"""Jobs that score points with saved models, without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from strayfinder.functions.moments import is_alert
from strayfinder.functions.times import utc_date
from strayfinder.model import Model
from strayfinder.operators.assignment import assign_by_deployed_model
from strayfinder.operators.parsing import classify_lines, is_point
from strayfinder.operators.scaling import filter_finite_points
from strayfinder.operators.thresholds import calibrate, score_points
from strayfinder.sources.models import load_model
from strayfinder.sources.store import TableStore

_UNDATED_PARTITION = "undated"


def load_calibrated_model(
    spark: SparkSession,
    catalog_path: str,
    model_name: str,
    baseline: DataFrame | None = None,
) -> Model:
    """Load a model, calibrating it on ``baseline`` if given and using saved thresholds if not."""
    model = load_model(spark, catalog_path, model_name)
    if baseline is not None:
        return calibrate(model, filter_finite_points(baseline))
    if not model.thresholds:
        raise ValueError(
            f"model {model_name!r} was saved without thresholds, so it needs a baseline"
        )
    return model


def score_lines(
    lines_df: DataFrame,
    catalog_path: str,
    model_name: str,
    output_path: str,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Score raw lines with the named model, and return the ``flagged`` table.

    A line is flagged if its score exceeds the threshold from :func:`load_calibrated_model`, or if
    its cluster has no threshold. Lines that are not valid points go to ``quarantine``. A rerun
    overwrites both tables.
    """
    spark = lines_df.sparkSession
    model = load_calibrated_model(spark, catalog_path, model_name, baseline)
    lineage_cols = [column for column in lines_df.columns if column != "raw_line"]
    table_columns = {
        "flagged": [*lineage_cols, "x", "y", "cluster_no", "score", "threshold"],
        "quarantine": [*lineage_cols, "raw_line", "kind"],
    }
    flagged_or_invalid_df = score_points(classify_lines(lines_df), model).filter(
        ~is_point() | is_alert()
    )
    with TableStore(spark, output_path).commit() as txn:
        txn.clear(*table_columns)
        target_table = when(is_point(), "flagged").otherwise("quarantine")
        return txn.route(flagged_or_invalid_df, target_table, table_columns)["flagged"]


def backfill_scores(
    df: DataFrame,
    models: Sequence[Model],
    output_path: str,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Score each finite point with the model deployed at its observation time; return ``scores``.

    The table is partitioned by UTC date. If an inclusive ``date_range`` is given, only those dates
    are read and overwritten. Otherwise all partitions are, including the one for null timestamps.
    """
    points_df = filter_finite_points(df)
    if date_range:
        start, end = (
            datetime.combine(day, time(), UTC)
            for day in (date_range[0], date_range[1] + timedelta(1))
        )
        points_df = points_df.filter(
            (col("observed_at") >= start) & (col("observed_at") < end)
        )

    def should_overwrite(partition: str) -> bool:
        return (
            not date_range
            or date_range[0].isoformat() <= partition <= date_range[1].isoformat()
        )

    assigned_df = assign_by_deployed_model(points_df, models, "observed_at")
    scores_df = assigned_df.select(
        "point_id", "observed_at", "model_name", "cluster_no", "score"
    )
    partition_key = coalesce(
        utc_date("observed_at").cast("string"), lit(_UNDATED_PARTITION)
    )
    with TableStore(df.sparkSession, output_path).commit() as txn:
        txn.replace_parts("scores", scores_df, partition_key, should_overwrite)
        return txn.read("scores")
