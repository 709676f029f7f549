"""Tests for word tokenization, hashing, and batch rechunking and grouping."""

from __future__ import annotations

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strayfinder.llm.batches import group_batches, rechunk
from strayfinder.llm.words import ALPHANUMERIC, NON_SPACE, hash_shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("abAB01 \n\x0b\x00_é語.", max_size=40), min_size=1, max_size=6
)
PATTERNS = {ALPHANUMERIC: rb"[a-z0-9\x80-\xff]+", NON_SPACE: rb"[^\x20\x09-\x0d]+"}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_match_regex_and_hash_without_collisions(texts, token_rule):
    expected = [
        re.findall(PATTERNS[token_rule], (text or "").encode().lower())
        for text in texts
    ]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], token_rule)
    tokens = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == expected
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_shingles_do_not_cross_document_boundaries():
    words = split_words(pa.array(["a b c d", "", "A, b", "b c d", "a b"]))
    hashes, offsets = hash_shingles(words.hashes(), words.bounds, 3)
    assert offsets.tolist() == [0, 2, 2, 3, 4, 5]
    assert hashes[1] == hashes[3] and hashes[2] == hashes[4] and len(set(hashes)) == 3


def test_rechunk_limits_chunk_size_and_preserves_rows():
    texts = ["x" * 10] * 50 + ["y" * 500, None] + ["z"] * 5
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in rechunk([batch[:7], batch[:0], batch[7:]], 100)
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[:-1]) <= 125 for chunk in chunks)


def test_groups_span_batch_boundaries():
    batch = pa.record_batch({"key": [1, 1, 2, 2, 2, 3]})
    groups = group_batches([batch[:3], batch[:0], batch[3:]], "key")
    assert [sum(map(len, group)) for group in groups] == [2, 3, 1]
