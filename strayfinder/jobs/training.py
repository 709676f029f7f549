"""Jobs that train, refit and deploy models, and save them to a catalog."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strayfinder.model import DEFAULT_MAX_ITER, Model
from strayfinder.operators.detection import DetectionSettings, fit_model
from strayfinder.operators.kmeans import cache_training_set
from strayfinder.operators.refitting import lloyd_iterations
from strayfinder.operators.scaling import filter_finite_points, minmax_normalize
from strayfinder.operators.thresholds import calibrate
from strayfinder.sources.models import read_catalog, save_model
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import create_local_df

_SAVED_MODEL_SCHEMA = (
    "cluster_no int, cx double, cy double, n bigint, threshold double, "
    "x_min double, x_max double, y_min double, y_max double"
)
_HISTORY_SCHEMA = (
    "round_no int, cluster_no int, n bigint, cost double, cx double, cy double"
)


def train_model(
    df: DataFrame,
    catalog: str,
    name: str = "main",
    settings: DetectionSettings = DetectionSettings(),
) -> DataFrame:
    """Fit bounds, centers and thresholds on the finite points, and save them as one model.

    Returns the model read back from the catalog, one row per center. Nothing is saved if there are
    no finite points.
    """
    if settings.detector != "center":
        raise ValueError(
            "only the center detector can judge new points by a saved model"
        )
    spark = df.sparkSession
    points_df = filter_finite_points(df)
    model = fit_model(points_df, settings, name)
    if model is None:
        return create_local_df(spark, [], _SAVED_MODEL_SCHEMA)
    with TableStore(spark, catalog).commit() as transaction:
        save_model(spark, transaction, calibrate(model, points_df, settings.n_sigma))
    models_df, centers_df = read_catalog(spark, catalog)
    return (
        centers_df.join(models_df, "model_name")
        .filter(col("model_name") == name)
        .drop("model_name", "deployed_at")
    )


def refit_model(
    df: DataFrame,
    model: Model,
    catalog: str,
    name: str,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """Refit a model's centers on the finite points, and save them with its bounds under ``name``.

    Returns one row per iteration and center, with ``n`` and ``cost`` before the update and the
    position after it. Rerunning an interrupted job resumes after its last completed iteration.
    """
    spark = df.sparkSession
    centers = model.centers
    history = []
    with cache_training_set(
        minmax_normalize(filter_finite_points(df), model.bounds)
    ) as training_set:
        steps = lloyd_iterations(
            training_set, centers, max_iter, progress=f"{catalog}/_progress"
        )
        for iteration, step in enumerate(steps, 1):
            centers = step.means
            cluster_stats = zip(
                model.cluster_nos, step.sizes, step.costs, *centers.T.tolist()
            )
            history += [(iteration, *row) for row in cluster_stats]
    with TableStore(spark, catalog).commit() as transaction:
        save_model(
            spark, transaction, Model(name, model.bounds, centers, model.cluster_nos)
        )
    return create_local_df(spark, history, _HISTORY_SCHEMA)


def deploy_model(
    spark: SparkSession, model: Model, catalog: str, start: datetime
) -> None:
    """Save the model to the catalog as active from ``start``. A naive datetime is treated as UTC."""
    since_epoch = start.replace(tzinfo=start.tzinfo or UTC) - datetime.fromtimestamp(
        0, UTC
    )
    deployed = replace(model, deployed_at=since_epoch // timedelta(microseconds=1))
    with TableStore(spark, catalog).commit() as transaction:
        save_model(spark, transaction, deployed)
