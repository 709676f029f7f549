"""Test that importance resampling keeps documents similar to the target and samples by weight."""

from __future__ import annotations

import math
from statistics import mean

import pytest

from strayfinder.llm import queries
from strayfinder.llm.quality import (
    _kth_largest,
    keep_resampled,
    select_target_documents,
    resample,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    read_table_rows,
    with_edge_case_columns,
)

CLEAN_DOCS = [(doc_id, make_text(doc_id, 3 + doc_id)) for doc_id in range(150)] + [
    (150, make_text(0, 30_000))
]
# Deliberately corrupted text that simulates low-quality documents.
JUNK_DOCS = [
    *(
        (doc_id, make_text(doc_id, 200).replace(" ", "### "))
        for doc_id in range(200, 210)
    ),
    *((doc_id, make_text(doc_id, 200).upper()) for doc_id in range(210, 220)),
    *((doc_id, f"{make_text(doc_id, 1)} " * 200) for doc_id in range(220, 230)),
]


def test_drops_junk_and_keeps_clean_documents_with_small_target(spark):
    docs = with_edge_case_columns(
        make_corpus_df(spark, [*CLEAN_DOCS, *JUNK_DOCS, *EDGE_CASE_ROWS])
    )
    rows = keep_resampled(docs, make_corpus_df(spark, CLEAN_DOCS[:150:3])).collect()
    selected_ids = [row.doc_id for row in rows]
    assert sorted(doc_id for doc_id in selected_ids if doc_id in range(9004)) == [
        row[0] for row in CLEAN_DOCS
    ]
    assert selected_ids.count(9005) in (0, 2)
    assert_edge_case_columns_preserved(rows)


def test_samples_exactly_k_documents_in_proportion_to_weight(spark):
    docs = make_corpus_df(
        spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(20_000)]
    )
    target = make_corpus_df(
        spark, [(doc_id, "aaab"[doc_id % 4]) for doc_id in range(4000)]
    )
    rows = resample(docs, target, k=1000, temperature=2 / 3).collect()
    # The two texts differ in their unigram and bigram features but have the same shape features.
    assert rows[0].log_ratio == pytest.approx(2 / 3 * math.log(1.5), abs=0.01)
    assert rows[1].log_ratio == pytest.approx(2 / 3 * math.log(0.5), abs=0.01)
    selected_rows = [row for row in rows if row.selected]
    assert sorted(selected_rows) == sorted(
        sorted(rows, key=lambda row: row.sample_key)[-1000:]
    )
    assert mean(row.text == "a" for row in selected_rows) == pytest.approx(
        0.75, abs=0.04
    )


@pytest.mark.parametrize(
    "k, expected", [(0, None), (1, 2**60), (3, 6), (4, 6), (6, -3), (99, -(2**50))]
)
def test_kth_largest_key_is_exact(spark, k, expected):
    keys = spark.sql(
        f"SELECT explode(array({2**60}, 7, 6, 6, 5, -3, -4, {-(2**50)})) AS key"
    )
    assert keys.select(_kth_largest(keys, k)).first()[0] == expected


def test_target_requires_all_labels_to_be_high_quality_and_non_toxic(spark):
    labels = spark.sql(
        """SELECT * FROM VALUES (1, 1, 0), (1, 1, 0), (2, 1, NULL), (3, 1, 1), (4, 0, 0),
        (5, NULL, 0), (6, 1, 0), (6, 0, 0), (NULL, 1, 0) AS labels(doc_id, quality, toxic)"""
    )
    docs = make_corpus_df(spark, CLEAN_DOCS[:9])
    assert sorted(
        row.doc_id for row in select_target_documents(docs, labels).collect()
    ) == [1, 2]
    assert select_target_documents(docs, labels, max_rows=1).count() == 1


def test_handles_empty_corpus_or_target(spark):
    empty_df = make_corpus_df(spark, [])
    assert resample(empty_df, empty_df).collect() == []
    assert keep_resampled(make_corpus_df(spark, JUNK_DOCS), empty_df).count() == len(
        JUNK_DOCS
    )


def test_query_matches_labels_and_selects_unlabelled_documents_at_similar_rate(
    spark, typical
):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(typical, "labels")
    }
    rows = queries.quality_selection(spark, typical).collect()
    selection_rates = {
        label: mean(
            row.selected for row in rows if quality_by_id.get(row.doc_id) == label
        )
        for label in (0, 1, None)
    }
    assert selection_rates[0] < 0.05 and selection_rates[1] > 0.99
    assert selection_rates[None] == pytest.approx(
        mean(quality_by_id.values()), abs=0.05
    )
