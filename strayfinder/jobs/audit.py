"""Audit job that reports the malformed lines and total line count of a text input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from strayfinder.operators.parsing import classify_malformed_lines
from strayfinder.sources.store import TableStore
from strayfinder.sources.tables import create_local_df
from strayfinder.sources.text import read_lines


def audit_text(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write and return the ``audit`` table.

    It contains each malformed ``raw_line`` with its ``defect_case``, plus a summary row with case 0
    and the line count in ``total_lines``. Both are computed in a single scan of the input.
    """
    observation = Observation()
    lines_df = read_lines(spark, input_path).observe(observation, count("*").alias("n"))
    null_total = lit(None).cast("long").alias("total_lines")
    malformed_df = classify_malformed_lines(lines_df).select(
        "defect_case", "raw_line", null_total
    )
    with TableStore(spark, output_path).commit() as txn:
        schema = txn.replace("audit", malformed_df).schema
        txn.append(
            "audit",
            create_local_df(spark, [(0, None, observation.get["n"])], schema),
            "total",
        )
        return txn.read("audit")
