"""Jobs that publish and refresh cleaned points, scaled vectors and outlier tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, when

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier
from strayfinder.functions.numeric import all_finite
from strayfinder.model import AXES, SCALED_AXES, Model
from strayfinder.operators.detection import detect_with_model
from strayfinder.operators.scaling import (
    filter_finite_points,
    compute_bounds,
    minmax_normalize,
    scaled_column_names,
)
from strayfinder.operators.summaries import (
    outlier_chunks_by_cluster,
    outliers_by_cluster,
)
from strayfinder.operators.thresholds import calibrate, score_points
from strayfinder.operators.vectors import unpack_vectors, vector_invalid_reason
from strayfinder.sources.store import TableStore


def publish_clean_points(df: DataFrame, model: Model, output_path: str) -> DataFrame:
    """Split the rows into the ``cleaned`` and ``rejected`` tables, and return ``cleaned``.

    Cleaned points are scaled using bounds computed without the outliers. A rejected row's
    ``reason`` is ``outlier`` or ``unusable``. A rerun overwrites both tables.
    """
    scored_df = score_points(df, calibrate(model, filter_finite_points(df)))
    reason = when(all_finite(AXES), when(is_outlier(), "outlier")).otherwise("unusable")
    classified_df = scored_df.select(*df.columns, reason.alias("reason"))
    is_clean = col("reason").isNull()
    rescaled_df = minmax_normalize(
        classified_df, compute_bounds(classified_df.filter(is_clean))
    )
    table_columns = {
        "cleaned": [*df.columns, *SCALED_AXES],
        "rejected": classified_df.columns,
    }
    with TableStore(df.sparkSession, output_path).commit() as txn:
        txn.clear(*table_columns)
        target_table = when(is_clean, "cleaned").otherwise("rejected")
        return txn.route(rescaled_df, target_table, table_columns)["cleaned"]


def publish_scaled_vectors(
    df: DataFrame, n_dims: int, output_path: str, vector_col: str = "features"
) -> DataFrame:
    """Scale each dimension of the valid vectors to [0, 1], and return the ``vectors`` table.

    Rows whose vector is not ``n_dims`` finite numbers go to ``quarantine`` with their ``defect``.
    """
    valid_df, feature_cols = unpack_vectors(df, vector_col, n_dims)
    passthrough_cols = [name for name in df.columns if name != vector_col]
    scaled_vector = array(*scaled_column_names(feature_cols)).alias("scaled")
    with TableStore(df.sparkSession, output_path).commit() as txn:
        validated_df = df.withColumn(
            "defect", vector_invalid_reason(vector_col, n_dims)
        )
        txn.replace("quarantine", validated_df.dropna(subset="defect"))
        normalized_df = minmax_normalize(valid_df, columns=feature_cols)
        return txn.replace(
            "vectors", normalized_df.select(*passthrough_cols, scaled_vector)
        )


def publish_outlier_lists(df: DataFrame, model: Model, output_path: str) -> DataFrame:
    """Write the ``outliers`` and ``coordinates`` tables, and return an outlier list per cluster."""
    with TableStore(df.sparkSession, output_path).commit() as txn:
        outliers_df = txn.replace(
            "outliers", detect_with_model(filter_finite_points(df), model).outliers
        )
        txn.replace("coordinates", outliers_df.select(*AXES))
    return outliers_by_cluster(outliers_df)


def publish_outlier_chunks(df: DataFrame, model: Model, output_path: str) -> DataFrame:
    """Write the ``outliers``, then write and return them as ``chunks`` of bounded size."""
    with TableStore(df.sparkSession, output_path).commit() as txn:
        outliers_df = txn.replace(
            "outliers", detect_with_model(filter_finite_points(df), model).outliers
        )
        return txn.replace("chunks", outlier_chunks_by_cluster(outliers_df))


def merge_outliers(
    df: DataFrame, key_cols: Sequence[str], model: Model, output_path: str
) -> DataFrame:
    """Detect outliers in ``df`` and merge them into the ``outliers`` table on ``key_cols``.

    Thresholds are recomputed. Writes and returns the ``changes`` table, which lists each existing
    or newly detected outlier with its ``merge_action`` (``insert``, ``update`` or ``delete``) and
    its new ``threshold``. The changes are applied in the same commit.
    """
    detection = detect_with_model(filter_finite_points(df), model)
    detected_df = detection.outliers
    with TableStore(df.sparkSession, output_path).commit() as txn:
        existing_df = (
            txn.read("outliers") if "outliers" in txn.tables else detected_df.limit(0)
        )
        threshold = lookup_by_cluster(detection.model.thresholds)
        changes_df = _compute_changes(existing_df, detected_df, key_cols).withColumn(
            "threshold", threshold
        )
        changes_df = txn.replace("changes", changes_df)
        # Every existing row is updated or deleted, so inserts and updates form the merged table.
        merged_df = changes_df.filter(col("merge_action") != "delete")
        txn.replace("outliers", merged_df.select(*detected_df.columns))
    return changes_df


def _compute_changes(
    existing_df: DataFrame, detected_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    values = struct(
        *(column for column in detected_df.columns if column not in key_cols)
    )
    old_df = existing_df.select(*key_cols, values.alias("old"))
    new_df = detected_df.select(*key_cols, values.alias("new"))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.join(new_df, list(key_cols), "full")
        .select(
            *key_cols,
            action.alias("merge_action"),
            coalesce("new", "old").alias("latest"),
        )
        .select(*key_cols, "merge_action", "latest.*")
    )
