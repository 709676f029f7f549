"""Model persistence: bounds are stored in ``models`` and centroids in ``model_centers``.

A catalog is a directory with these two tables, as plain Parquet or as a table store written by
:func:`save_model`. If both contain a model with the same name, the store takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, unix_micros

from strayfinder.model import MAX_CENTERS, Bounds, Model
from strayfinder.sources.store import Transaction, TableStore, Snapshot
from strayfinder.sources.tables import (
    SCHEMAS,
    collect_at_most,
    has_table,
    create_local_df,
    read_table,
)

# Maximum models per load. With MAX_CENTERS, it bounds every table keyed by model and cluster.
MAX_MODELS = 240

_CENTERS_SCHEMA = f"{SCHEMAS['model_centers']}, n bigint, threshold double"


def read_catalog(
    spark: SparkSession, catalog: str | Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Read the ``models`` and ``model_centers`` tables from a directory or a store snapshot."""
    if isinstance(catalog, Snapshot):
        return catalog.read("models"), catalog.read("model_centers")
    snapshot = TableStore(spark, catalog).latest()
    saved_names = snapshot.labels("models")

    def read_catalog_table(table: str) -> DataFrame:
        if not saved_names:
            return read_table(spark, catalog, table)
        if not has_table(spark, catalog, table):
            return snapshot.read(table)
        parquet_df = read_table(spark, catalog, table).filter(
            ~col("model_name").isin(saved_names)
        )
        return snapshot.read(table).unionByName(parquet_df, allowMissingColumns=True)

    return read_catalog_table("models"), read_catalog_table("model_centers")


def load_models(
    spark: SparkSession, catalog: str | Snapshot, names: Sequence[str] | None = None
) -> list[Model]:
    """Load the named models (all by default), sorted by name. Raises if any is missing."""
    models_df, centers_df = read_catalog(spark, catalog)
    models_df = models_df.withColumn("deployed_at", unix_micros("deployed_at"))
    combined_df = models_df.unionByName(centers_df, allowMissingColumns=True).coalesce(
        1
    )
    if names is not None:
        combined_df = combined_df.filter(col("model_name").isin(list(names)))
    model_rows: dict[str, Row] = {}
    center_rows: dict[str, list[Row]] = {}
    for row in collect_at_most(
        combined_df, MAX_MODELS * MAX_CENTERS, f"centres in {catalog}"
    ):
        if row.cluster_no is None:
            model_rows[row.model_name] = row
        else:
            center_rows.setdefault(row.model_name, []).append(row)
    if missing := sorted(set(names or ()) - set(model_rows)):
        raise LookupError(f"{catalog} has no model named {', '.join(missing)}")
    if len(model_rows) > MAX_MODELS:
        raise ValueError(
            f"more than {MAX_MODELS} models in {catalog}; name the ones to load"
        )
    return [
        _build_model(model_rows[name], center_rows.get(name, []))
        for name in sorted(model_rows)
    ]


def load_model(
    spark: SparkSession, catalog: str | Snapshot, name: str = "main"
) -> Model:
    """Load the named model. Raises if it is missing."""
    return load_models(spark, catalog, [name])[0]


def save_model(spark: SparkSession, txn: Transaction, model: Model) -> None:
    """Write a 2-D model in the transaction, replacing any model with the same name."""
    (x_min, y_min), (x_max, y_max) = model.bounds.lows, model.bounds.highs
    model_rows = [(model.name, model.deployed_at, x_min, x_max, y_min, y_max)]
    center_rows = [
        (
            model.name,
            cluster_no,
            cx,
            cy,
            model.sizes.get(cluster_no, 0),
            model.thresholds.get(cluster_no),
        )
        for cluster_no, (cx, cy) in zip(model.cluster_nos, model.centers.tolist())
    ]
    txn.append(
        "models",
        create_local_df(spark, model_rows, SCHEMAS["models"]).coalesce(1),
        model.name,
    )
    txn.append(
        "model_centers",
        create_local_df(spark, center_rows, _CENTERS_SCHEMA).coalesce(1),
        model.name,
    )


def _build_model(model_row: Row, center_rows: list[Row]) -> Model:
    center_rows = sorted(center_rows, key=lambda center: center.cluster_no)
    model = Model(
        name=model_row.model_name,
        bounds=Bounds(
            (model_row.x_min, model_row.y_min), (model_row.x_max, model_row.y_max)
        ),
        centers=[(center.cx, center.cy) for center in center_rows],
        cluster_nos=tuple(center.cluster_no for center in center_rows),
        deployed_at=model_row.deployed_at,
    )
    return model.with_baseline(
        {row.cluster_no: row for row in center_rows if getattr(row, "n", 0)}
    )
