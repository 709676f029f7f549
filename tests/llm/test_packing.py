"""Test that pieces preserve token IDs and are packed tightly into sequences without gaps."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strayfinder.llm import queries
from strayfinder.llm.bin_search import best_fit_decreasing, improve_packing
from strayfinder.llm.packing import assemble_sequences, pack_pieces
from strayfinder.llm.tokenizing import (
    TOKENIZER_FILE,
    CachedWordEncoder,
    tokenize_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    read_table_rows,
    with_edge_case_columns,
)

FRAGMENTS = [*"ab1.é語🙂  \n\t\r\x1c\x85\xa0 ", "'s", "'", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def encoder(tokenizer) -> CachedWordEncoder:
    return CachedWordEncoder(tokenizer)


def expected_pieces(
    rows: list[tuple], tokenizer: Tokenizer, max_tokens: int
) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = [
            0,
            *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens),
        ]
        pieces += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(pairwise(bounds))
        ]
    return pieces


def sequence_fills(rows: list) -> list[int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_cached_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, bounds = encoder(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == expected


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_adds_bins(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, lengths, 30)
    assert sorted(sum(bins, [])) == list(range(len(lengths))) and len(bins) <= len(
        initial_bins
    )
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    assert (
        len(best_fit_decreasing(lengths, 10)) == 3
        and len(improve_packing(best_fit_decreasing(lengths, 10), lengths, 10)) == 2
    )
    lengths = random.Random(0).choices(range(400, 900), k=3000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert len(initial_bins) > 1.06 * lower_bound
    assert len(improve_packing(initial_bins, lengths, 2048)) - lower_bound < 0.55 * (
        len(initial_bins) - lower_bound
    )


def test_pair_swaps_bring_bin_count_close_to_lower_bound():
    lengths = random.Random(0).choices(range(200, 600), k=20_000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert len(initial_bins) > 1.015 * lower_bound
    assert len(improve_packing(initial_bins, lengths, 2048)) < 1.002 * lower_bound


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_sequences_contain_every_token_exactly_once(spark, file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    rows = [
        *((seed, make_text(seed, seed % 40)) for seed in range(400)),
        (400, "a" + " a" * 62),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = with_edge_case_columns(
        tokenize_pieces(make_corpus_df(spark, rows), path, max_tokens=64)
    )
    packed_df = pack_pieces(pieces_df, capacity=64, group_pieces=300)
    actual = packed_df.collect()
    expected = expected_pieces(rows, Tokenizer.from_file(path), 64)
    assert Counter((*row[:4], bytes(row.ids)) for row in actual) == Counter(expected)
    assert max(sequence_fills(actual)) == 64
    assert_edge_case_columns_preserved(actual)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.packing_plan(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql("SELECT explode(array(5, 11, NULL)) AS length"), capacity=10
        )


def test_query_sequence_count_is_near_optimal(spark, typical, tokenizer):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(typical, "documents")
    ]
    actual = queries.packed_pieces(spark, typical).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, tokenizer, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sequence_lengths = sequence_fills(actual)
    assert (
        max(sequence_lengths) <= 2048
        and len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2
    )
