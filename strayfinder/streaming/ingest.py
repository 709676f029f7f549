"""Parse streaming input lines and track their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.lines import (
    LEADING_COMMA,
    NO_COMMA,
    TRAILING_COMMA,
    defect_case,
)
from strayfinder.functions.times import utc_hour
from strayfinder.operators.parsing import classify_lines, is_point
from strayfinder.sources.store import Transaction
from strayfinder.streaming.feed import FileStreamSource, union_with_stored

_COMMON_COLUMNS = [
    "file_id",
    "line_no",
    "source_id",
    "received_at",
    "kind",
    "defect_case",
]
_TABLE_COLUMNS = {
    "points": [*_COMMON_COLUMNS, "x", "y"],
    "quarantine": [*_COMMON_COLUMNS, "raw_line"],
}


def start_line_ingest(
    spark: SparkSession, feed: FileStreamSource, output: str
) -> StreamingQuery:
    """Append to ``points`` and ``quarantine``, and count lines and defects in ``hourly_counts``.

    Hourly windows are never finalized, so late lines are always counted.
    """
    lines = classify_lines(feed.read(spark, "point_lines"))
    audited = lines.withColumn("defect_case", defect_case(col("raw_line")))
    return feed.start(audited, output, _ingest_batch)


def _ingest_batch(batch: DataFrame, draft: Transaction) -> None:
    written = draft.route(
        batch, when(is_point(), "points").otherwise("quarantine"), _TABLE_COLUMNS
    )
    lines = written["points"].unionByName(
        written["quarantine"], allowMissingColumns=True
    )
    conditions = {"n_lines": lit(True), "n_points": is_point()}
    for case in (NO_COMMA, LEADING_COMMA, TRAILING_COMMA):
        conditions[f"n_case{case}"] = col("defect_case") == case
    lines_by_hour = lines.groupBy(utc_hour("received_at").alias("hour_start"))
    batch_counts = lines_by_hour.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    counts_by_hour = union_with_stored(draft, "hourly_counts", batch_counts).groupBy(
        "hour_start"
    )
    draft.replace(
        "hourly_counts",
        counts_by_hour.agg(*(F.sum(name).alias(name) for name in conditions)),
    )
