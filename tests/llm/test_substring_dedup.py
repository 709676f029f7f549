"""Suffix array deduplication finds exactly the substrings that occur in an earlier document."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayfinder.llm import queries
from strayfinder.llm.substring_dedup import remove_repeated_substrings
from strayfinder.llm.suffix_array import (
    MergedShards,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    place,
    make_text,
    read_table_rows,
    with_edge_case_columns,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"a\0" * 9]), max_size=60
).map(b"".join)
PASSAGE = make_text(1, 40)
ROWS = [
    (5, f"{make_text(2, 30)} {PASSAGE}"),
    (3, f"{PASSAGE} {make_text(3, 30)} {PASSAGE}"),
    (4, "x" * 49),
    (6, "x" * 50),
    (7, "y" + "x" * 10_000),
    (8, make_text(4, 20_000)),
    (9, make_text(4, 20_000)[30_000:60_000]),
    (9, make_text(5, 30) + " same id"),
    (9, make_text(5, 30) + " other text"),
    (None, make_text(5, 30)),
    *((doc_id, make_text(6, 25)) for doc_id in range(10, 30)),
    *(
        (doc_id, f"{make_text(doc_id % 40, 4)} {PASSAGE[:70]} {make_text(doc_id, 9)}")
        for doc_id in range(30, 90)
    ),
    *EDGE_CASE_ROWS,
]


def brute_force_dedup(rows: list[tuple], min_bytes: int) -> Counter:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen, results = {}, Counter()
    for doc_id, data in sorted(docs, key=lambda row: place(row[0])):
        removed_mask, doc_rank = bytearray(len(data)), place(doc_id)
        for start in range(len(data) - min_bytes + 1):
            if (
                first_seen.setdefault(data[start : start + min_bytes], doc_rank)
                < doc_rank
            ):
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results[
            doc_id,
            spans,
            sum(removed_mask),
            bytes(b for b, is_removed in zip(data, removed_mask) if not is_removed),
        ] += 1
    return results


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 60))
def test_suffix_array_is_sorted_and_lcp_array_is_exact(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES.filter(lambda text: len(text) >= 7), max_size=4))
def test_detects_substrings_seen_in_earlier_shards(texts):
    merged = MergedShards(7)
    for rank, text in enumerate(texts):
        starts = np.arange(len(text) - 6)
        is_duplicate = merged.add(
            np.frombuffer(text, np.uint8), starts, np.full(len(starts), rank)
        )
        assert is_duplicate.tolist() == [
            any(text[i : i + 7] in earlier_text for earlier_text in texts[:rank])
            for i in starts
        ]


@pytest.mark.parametrize(
    "options",
    [{"min_bytes": 50}, {"min_bytes": 20, "shard_bytes": 4000, "hot_texts": 5}],
)
def test_remove_repeated_substrings_matches_brute_force(spark, options):
    rows = remove_repeated_substrings(
        with_edge_case_columns(make_corpus_df(spark, ROWS)), **options
    ).collect()
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.n_removed, bytes(r.kept))
        for r in rows
    ]
    assert Counter(actual) == brute_force_dedup(ROWS, options["min_bytes"])
    assert_edge_case_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_corpus_df(spark, [])).collect() == []


def test_repeated_substrings_query_matches_brute_force(spark, typical):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(typical, "documents")
    ]
    expected = [
        (
            doc_id,
            len(deduplicated) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, n_removed, deduplicated in brute_force_dedup(rows, 50)
    ]
    assert sorted(queries.repeated_substrings(spark, typical).collect()) == sorted(
        expected
    )
