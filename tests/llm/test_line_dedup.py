"""Test that duplicate line blocks are removed from later documents, regardless of frequency."""

from __future__ import annotations

from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from strayfinder.llm import queries
from strayfinder.llm.line_dedup import (
    MIN_BLOCK_BYTES,
    dedup_lines,
    remove_duplicate_blocks,
)
from strayfinder.llm.patience import find_common_blocks, patience_matches
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    read_table_rows,
    with_edge_case_columns,
)

LINES = st.lists(st.integers(0, 9), max_size=25)
A, B, C, D, E, FOOTER = (make_text(seed, 8) for seed in range(6))


@given(LINES, LINES)
def test_matches_are_equal_lines_in_order(old, new):
    matches = patience_matches(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert bool(matches) == bool(set(old) & set(new))


@given(LINES, LINES)
def test_blocks_are_contiguous_in_both_inputs_and_cover_each_common_line_once(old, new):
    blocks = list(find_common_blocks(old, new))
    assert sorted(sum(blocks, [])) == [i for i, line in enumerate(new) if line in old]
    for block in blocks:
        assert block == list(range(block[0], block[-1] + 1))
        assert bytes(new[i] for i in block) in bytes(old)


def test_unique_lines_are_matched_before_repeated_lines():
    assert patience_matches([0, 0, 0, 1, 2], [1, 2, 0, 0, 0]) == [(3, 0), (4, 1)]
    assert list(find_common_blocks([1, 2, 3, 4, 5], [4, 5, 9, 1, 2, 3])) == [
        [3, 4, 5],
        [0, 1],
    ]


def test_removes_duplicate_blocks_from_later_documents_only(spark):
    cases = {
        1: ([A, "Yes.", "", B, C, "No."], [A, "Yes.", "", B, C, "No."]),
        2: ([D, f"  {A}\r", "Yes.", "", B, E, "No."], [D, E, "No."]),
        3: (
            [C, "No.", "moved up", A, "Yes.", "and again", A],
            ["moved up", "and again"],
        ),
        4: (["Yes.", FOOTER, FOOTER], ["Yes.", FOOTER, FOOTER]),
    }
    rows = [(doc_id, "\n".join(before)) for doc_id, (before, _) in cases.items()]
    docs = with_edge_case_columns(
        make_corpus_df(spark, [(None, f"{A}\nlast"), *rows[::-1], *EDGE_CASE_ROWS])
    )
    actual = remove_duplicate_blocks(docs).collect()
    expected = [(doc_id, "\n".join(after)) for doc_id, (_, after) in cases.items()]
    expected += [(None, "last"), *EDGE_CASE_ROWS]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)
    assert [row.removed_lines for row in actual if row.doc_id == 2] == [[1, 2, 3, 4]]
    assert_edge_case_columns_preserved(actual)


def test_fully_deduplicates_large_groups_and_frequent_lines(spark):
    duplicates = [(doc_id, f"{A}\nok\n\n{B}") for doc_id in range(100)]
    footer_docs = [
        (doc_id, f"{make_text(doc_id, 9)}\n{FOOTER}") for doc_id in range(100, 200)
    ]
    long_docs = [(doc_id, "\n".join(map(str, range(20_000)))) for doc_id in (200, 201)]
    docs = make_corpus_df(
        spark, [*duplicates, *footer_docs, *long_docs, (202, None)]
    ).selectExpr("*", "7 AS removed_lines")
    expected = [
        duplicates[0],
        footer_docs[0],
        *((i, make_text(i, 9)) for i in range(101, 200)),
        long_docs[0],
        (202, None),
    ]
    assert sorted(dedup_lines(docs).collect()) == [(*row, 7) for row in expected]


def test_removes_frequent_short_line_blocks_regardless_of_source_document(spark):
    menu, verse = (
        "\n".join(f"{name} {n}" for n in range(30)) for name in ("item", "verse")
    )
    originals = [(1, menu), (2, FOOTER), (3, f"{verse}\n\nend")]
    bodies = [
        (i, f"{make_text(i, 9)}\nitem 7\n{make_text(i + 100, 9)}")
        for i in range(10, 110)
    ]
    with_boilerplate = [
        (i, f"{menu}\n{text}\n{verse}\n\nend" + f"\n{FOOTER}" * (i < 50))
        for i, text in bodies
    ]
    assert (
        sorted(
            dedup_lines(make_corpus_df(spark, originals + with_boilerplate)).collect()
        )
        == originals + bodies
    )


def test_removes_duplicate_block_whose_lines_first_appeared_separately(spark):
    lines = [f"item {n}" for n in range(8)]
    frequent_block = "\n".join(lines)
    rare_block = "\n".join(lines[::-1])
    originals = [*lines, frequent_block, rare_block]
    docs = make_corpus_df(
        spark, enumerate([*originals, *[frequent_block] * 40, rare_block])
    )
    assert sorted(dedup_lines(docs).collect()) == list(enumerate(originals))


def test_handles_empty_input(spark):
    assert dedup_lines(make_corpus_df(spark, [])).collect() == []


def test_query_removes_long_duplicate_lines_and_keeps_originals(spark, typical):
    rows_by_id = {
        row.doc_id: row for row in queries.deduplicated_lines(spark, typical).collect()
    }
    seen = set()
    for doc in sorted(
        read_table_rows(typical, "documents"), key=lambda doc: doc["doc_id"]
    ):
        lines, row = doc["text"].split("\n"), rows_by_id.pop(doc["doc_id"])
        duplicate_indices = {i for i, line in enumerate(lines) if line.strip() in seen}
        long_duplicate_indices = {
            i
            for i in duplicate_indices
            if len(lines[i].strip().encode()) >= MIN_BLOCK_BYTES
        }
        assert long_duplicate_indices <= set(row.removed_lines) <= duplicate_indices
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in row.removed_lines
        )
        seen.update(line.strip() for line in lines)
    assert not rows_by_id
