"""Read headerless text files and write points as ``(x,y)`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from strayfinder.functions.lines import format_point

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one ``raw_line`` row per line, including blank lines."""
    return spark.read.text(path).select(col("value").alias("raw_line"))


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write ``raw_line`` to a new directory of text files that round-trip via :func:`read_lines`."""
    line = col("raw_line")
    # The reader strips a byte order mark (BOM) at the start of a file, so double it to preserve it.
    partition_start_id = shiftleft(spark_partition_id().cast("bigint"), 33)
    is_first_line = monotonically_increasing_id() == partition_start_id
    bom_prefix = when(
        is_first_line & line.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    lines_df.select(concat(bom_prefix, line)).write.option("maxRecordsPerFile", 0).text(
        path
    )


def outlier_lines(outliers_df: DataFrame) -> DataFrame:
    """Format each row as an ``(x,y)`` string in a ``value`` column."""
    return outliers_df.select(format_point("x", "y").alias("value"))


def write_outliers(outliers_df: DataFrame, path: str) -> None:
    """Write one ``(x,y)`` line per row to a new directory of text files."""
    outlier_lines(outliers_df).write.text(path)
