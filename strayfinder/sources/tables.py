"""Input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strayfinder.sources.files import HadoopDirectory

SCHEMAS = {
    "point_lines": (
        "file_id bigint, line_no bigint, source_id bigint, received_at timestamp, raw_line string"
    ),
    "points": "point_id bigint, source_id bigint, observed_at timestamp, x double, y double",
    "point_stream": (
        "message_id bigint, source_id bigint, observed_at timestamp, arrived_at timestamp, "
        "x double, y double"
    ),
    "feature_vectors": "vector_id bigint, source_id bigint, features array<double>",
    "point_reviews": "review_id bigint, point_id bigint, reviewed_at timestamp, is_faulty boolean",
    "models": (
        "model_name string, deployed_at timestamp, "
        "x_min double, x_max double, y_min double, y_max double"
    ),
    "model_centers": "model_name string, cluster_no int, cx double, cy double",
    "events": "event_id bigint, event_type string, value double, props string",
}

# Number of dimensions of a valid vector in feature_vectors.
VECTOR_SIZE = 12


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir``."""
    return HadoopDirectory(spark, data_dir).has(table_path(".", name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def enforce_schema(df: DataFrame, name: str, required: Sequence[str] = ()) -> DataFrame:
    """Validate ``df`` against the named table's schema and select the declared columns.

    A missing column or type mismatch raises immediately. A null in a ``required`` column fails
    the job that reads the row, so the check needs no extra scan.
    """
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    errors = [
        f"{column} must be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise ValueError(f"input is not a {name} table: {'; '.join(errors)}")
    null_checks = {
        column: coalesce(column, raise_error(f"{name}.{column} must not be null"))
        for column in required
    }
    return df.select(*expected_types).withColumns(null_checks)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python worker tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raises if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
