"""Tests for adding result columns to documents and for staging tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
from pyspark.sql.functions import col

from strayfinder.llm.corpus import add_batch_columns, attach, rank
from strayfinder.llm.staging import RollingTable
from tests.llm.samples import make_corpus_df

ROWS = [(1, "one"), (None, None), (3, "three")]


def lengths(docs):
    return add_batch_columns(
        docs, "size int", lambda texts: [pc.binary_length(texts)], "text"
    )


def test_result_column_replaces_existing_column_case_insensitively(spark):
    docs = make_corpus_df(spark, ROWS).selectExpr(
        "*", "'old' AS Size", "'kept' AS rank"
    )
    sizes = lengths(docs).select(rank().alias("rank"), "size")
    for result in (lengths(docs), attach(docs, sizes, {"rank": rank()})):
        assert result.columns == ["doc_id", "text", "rank", "size"]
        assert {row[2:] for row in result.collect()} == {
            ("kept", 3),
            ("kept", None),
            ("kept", 5),
        }


def test_filter_on_result_column_evaluates_udf_once_without_shuffle(spark, capsys):
    lengths(make_corpus_df(spark, ROWS)).filter("size > 3").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rolling_table_keeps_only_latest_version_and_preserves_session_conf(spark):
    table = RollingTable()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    first_df = table.write(spark.range(3))
    old_files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    second_df = table.write(first_df.withColumn("id", col("id") + 1))
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]
    assert old_files and not any(file.exists() for file in old_files)
    assert spark.conf.get(conf_key) == original_value
