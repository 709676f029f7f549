"""Test that decontamination flags only exact word-level matches of benchmark passages."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from strayfinder.llm import decontamination, queries, queries_sql
from strayfinder.llm.decontamination import (
    BLOCK_BYTES,
    cut_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    with_edge_case_columns,
    words,
)

LONG_ITEM_WORDS = words(1, 30)
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[5:18])),
    (9, " ".join(LONG_ITEM_WORDS[5:18])),
    (3, "Short ITEM, here"),
    (4, "echo " * 40),
    (5, None),
    (6, "..."),
    (None, "nameless"),
]
DOCS = [
    (
        1,
        f"{make_text(2, 40)} {'; '.join(LONG_ITEM_WORDS).replace('a', 'A')} {make_text(3, 40)}",
    ),
    (2, " ".join(LONG_ITEM_WORDS[:12])),
    (3, " ".join(LONG_ITEM_WORDS[12:20])),
    (4, f"{make_text(4, 57)} short item here"),
    (5, f"{make_text(4, 58)} short item here"),
    (6, "echo " * 30_000),
    (7, "nameless"),
    *EDGE_CASE_ROWS,
]


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(value: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (value or "").encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = tokenize(item_text)
        size = min(len(item_words), 13)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    item_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(doc_words),
        tuple(sorted(hit_positions)),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 250])
def test_hits_match_brute_force_across_block_sizes(spark, block_bytes):
    docs = with_edge_case_columns(make_corpus_df(spark, DOCS))
    benchmark = make_corpus_df(spark, BENCHMARK_ITEMS, "item_id")
    rows = mark_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    actual = [
        (r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.item_ids), r.contaminated)
        for r in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCS
    )
    assert {row.doc_id for row in rows if row.contaminated} == {1, 4, 6, 7}
    assert_edge_case_columns_preserved(rows)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_gram_hashes = decontamination.gram_hashes
    monkeypatch.setattr(
        decontamination,
        "gram_hashes",
        lambda *args: np.zeros_like(original_gram_hashes(*args)),
    )
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 13
    )
    _, hit_words, item_ids = decontamination._find_hits(
        pa.array(["a c d", "b a"]), window_index
    )
    assert (hit_words.to_pylist(), item_ids.to_pylist()) == ([[1, 2], []], [["2"], []])


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "Keep: short item, HERE! and thïs"),
        (2, "clean"),
        (3, None),
        (4, "nameless"),
    ]
    docs = make_corpus_df(spark, rows).selectExpr("*", "'mine' AS contaminated")
    benchmark = make_corpus_df(spark, BENCHMARK_ITEMS, "item_id")
    assert sorted(drop_contaminated(docs, benchmark).collect()) == [
        (2, "clean", "mine"),
        (3, None, "mine"),
    ]
    texts = [
        row.text for row in sorted(cut_contaminated_spans(docs, benchmark).collect())
    ]
    assert texts == ["Keep: ! and thïs", "clean", None, ""]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        mark_contamination(
            make_corpus_df(spark, []), make_corpus_df(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )
    marked = mark_contamination(
        make_corpus_df(spark, DOCS), make_corpus_df(spark, [], "item_id")
    ).collect()
    assert [row.n_hit for row in marked] == [0] * len(DOCS)


def test_query_matches_reference_sql(spark, typical):
    actual = queries.benchmark_contamination(spark, typical).toArrow()
    assert any(actual["contaminated"].to_pylist())
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{typical}/{name}.parquet").create_view(name)
        assert_same_rows(
            actual, connection.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
        )
