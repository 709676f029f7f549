"""Queries that read, filter, parse, audit and ingest raw text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayfinder.jobs.audit import audit_text
from strayfinder.jobs.ingest import ingest_lines
from strayfinder.operators import parsing
from strayfinder.plans.inputs import restore_text_files
from strayfinder.sources import text
from strayfinder.sources.scratch import fresh_folder
from strayfinder.sources.tables import read_table, table_path


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the text files, including blank lines."""
    return text.read_lines(spark, restore_text_files(spark, data_dir))


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all lines, including malformed and blank lines."""
    return parsing.count_lines(_read_numbered_lines(spark, data_dir))


def filter_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lines with enough fields for a point, without checking that they are numeric."""
    return parsing.filter_complete_lines(_read_numbered_lines(spark, data_dir))


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines whose first two fields are numeric into points with file ID and line number."""
    return parsing.parse_points(_read_numbered_lines(spark, data_dir))


def parse_points_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines of exactly two numeric fields into points with file ID and line number."""
    return parsing.parse_points_strict(_read_numbered_lines(spark, data_dir))


def classify_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines with their defect type, file ID and line number."""
    return parsing.classify_malformed_lines(_read_numbered_lines(spark, data_dir))


def line_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines on which the two parsers and the audit agree and disagree."""
    return parsing.compare_line_rules(_read_numbered_lines(spark, data_dir))


def audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit job on the text files and return the malformed lines and total line count."""
    return audit_text(
        spark, restore_text_files(spark, data_dir), fresh_folder(spark, "audit")
    )


def ingest_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines into a point table, quarantine the rest, and count by source and day."""
    # Use the files' own schema so the job validates the data as it was actually delivered.
    raw_lines = spark.read.parquet(table_path(data_dir, "point_lines"))
    return ingest_lines(raw_lines, fresh_folder(spark, "ingest"))


def _read_numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines").select(
        "file_id", "line_no", "raw_line"
    )
