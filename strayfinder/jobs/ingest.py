"""Ingest raw lines into the points and quarantine tables, counting every line in a ledger.

Loads are append-only. Each row is tagged with its ``load_no``, and readers filter out rows
superseded by a later load of the same source file, so replacing a file rewrites no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from strayfinder.functions.times import utc_date
from strayfinder.operators.parsing import (
    INCOMPLETE,
    POINT,
    UNPARSABLE,
    classify_lines,
    is_point,
)
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import enforce_schema

_REQUIRED_COLUMNS = ["file_id", "line_no", "received_at", "raw_line"]
_LINEAGE_COLUMNS = ["load_no", "file_id", "line_no", "source_id", "received_at"]
_TABLE_COLUMNS = {
    "points": [*_LINEAGE_COLUMNS, "x", "y"],
    "quarantine": [*_LINEAGE_COLUMNS, "raw_line", "kind"],
}
_KIND_BY_COUNT_COLUMN = {
    "n_points": POINT,
    "n_incomplete": INCOMPLETE,
    "n_unparsable": UNPARSABLE,
}


def ingest_lines(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Ingest complete files from a ``point_lines`` table and return :func:`compute_daily_counts`.

    The ``points``, ``quarantine`` and ``ledger`` tables are committed atomically. Loads are
    idempotent, so an interrupted or completed load is safe to rerun.
    """
    lines_df = enforce_schema(lines_df, "point_lines", _REQUIRED_COLUMNS)
    store = TableStore(lines_df.sparkSession, output_path)
    with store.commit() as txn:
        classified_df = classify_lines(lines_df).withColumn(
            "load_no", lit(txn.version_no)
        )
        target_table = when(is_point(), "points").otherwise("quarantine")
        written_dfs = txn.route(classified_df, target_table, _TABLE_COLUMNS)
        txn.append(
            "ledger", _build_ledger(written_dfs["points"], written_dfs["quarantine"])
        )
    return compute_daily_counts(store)


def read_current_rows(store: TableStore, table: str) -> DataFrame:
    """Read ``points``, ``quarantine`` or ``ledger``, keeping only the latest load of each file."""
    version = store.latest()
    df = version.read(table)
    if len(version.labels("ledger")) > 1:
        loads_df = version.read("ledger").select("file_id", "load_no").distinct()
        latest_load_no = F.max("load_no").over(Window.partitionBy("file_id"))
        superseded_df = loads_df.withColumn("latest", latest_load_no).filter(
            col("load_no") < col("latest")
        )
        df = df.join(superseded_df, ["load_no", "file_id"], "left_anti")
    return df.drop("load_no")


def compute_daily_counts(store: TableStore) -> DataFrame:
    """Count the stored files and lines of each kind, per source and UTC received date."""
    count_exprs = [F.sum(name).alias(name) for name in _KIND_BY_COUNT_COLUMN]
    n_lines = F.sum(col("n_points") + col("n_incomplete") + col("n_unparsable"))
    daily_groups = read_current_rows(store, "ledger").groupBy(
        "source_id", "received_date"
    )
    return daily_groups.agg(
        count("*").alias("n_files"), n_lines.alias("n_lines"), *count_exprs
    )


def _build_ledger(points_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count the lines of each kind written by one load, per file."""
    lines_df = (
        points_df.withColumn("kind", lit(POINT))
        .unionByName(quarantine_df, allowMissingColumns=True)
        .withColumn("received_date", utc_date("received_at"))
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(name)
        for name, kind in _KIND_BY_COUNT_COLUMN.items()
    )
    return lines_df.groupBy("load_no", "file_id", "source_id", "received_date").agg(
        *count_exprs
    )
