"""Test that each pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    with_edge_case_columns,
)

ITEM = make_text(-1, 30)
FOOTER = make_text(-2, 10)
CLEAN_DOCS = [(doc_id, make_text(100 + doc_id, 80)) for doc_id in range(40)]
# Synthetic duplicates, benchmark contamination and low-quality text.
DIRTY_DOCS = [
    (50, make_text(50, 300).upper().replace(" ", "!! ")),
    (51, f"{make_text(51, 80)}\n{FOOTER}"),
    (52, f"{make_text(52, 80)}\n{FOOTER}"),
    (53, CLEAN_DOCS[0][1]),
    (54, CLEAN_DOCS[1][1] + " ka"),
    (55, f"{make_text(55, 80)} {ITEM}"),
    (56, make_text(56, 4000)),
]


def write_tables(spark, data_dir, rows) -> None:
    docs = with_edge_case_columns(make_corpus_df(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.filter("doc_id < 40").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    make_corpus_df(spark, [(1, ITEM)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


@pytest.fixture
def outputs(monkeypatch) -> list:
    """Capture the output DataFrame of each pipeline stage."""
    stage_outputs = []
    original_stage = corpus_pipeline.stage

    def stage_spy(df):
        stage_outputs.append(original_stage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    return stage_outputs


def test_each_stage_removes_expected_documents(spark, output, outputs):
    write_tables(spark, output, [*CLEAN_DOCS, *DIRTY_DOCS, *EDGE_CASE_ROWS])
    pieces = corpus_pipeline.run(spark, output).collect()
    schema = spark.read.parquet(f"{output}/documents.parquet").schema
    assert [stage_df.schema for stage_df in outputs[:-1]] == [schema] * 4

    remaining_ids = {doc_id for doc_id, _ in CLEAN_DOCS + DIRTY_DOCS}
    for stage_df, removed_id in zip(outputs, (50, 53, 54, 55)):
        rows = stage_df.collect()
        remaining_ids.remove(removed_id)
        assert sorted(
            row.doc_id for row in rows if row.doc_id in range(9004)
        ) == sorted(remaining_ids)
    assert {row.doc_id: row.text for row in rows}[52] == make_text(52, 80)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_edge_case_columns_preserved(rows)
    assert sum(piece.piece == 0 for piece in pieces) == len(rows) < len(pieces)


def test_empty_corpus_returns_no_rows(spark, output):
    write_tables(spark, output, [])
    assert corpus_pipeline.run(spark, output).collect() == []
