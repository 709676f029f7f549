"""Test that near-duplicate clusters match those from brute-force pairwise alignment."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayfinder.llm import near_dedup
from strayfinder.llm.alignment import banded_edit_distance, is_within_edit_distance
from strayfinder.llm.components import contract_to_stars, connected_components
from strayfinder.llm.near_dedup import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from strayfinder.llm.order_minhash import (
    label_occurrences,
    min_hash_positions,
    sketch_hashes,
)
from strayfinder.llm.prefixes import find_prefix_filter_pairs
from strayfinder.llm.words import mix64, hash_shingles, split_words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    with_edge_case_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=40)


def edit_distance(first: list, second: list) -> int:
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def apply_random_edits(text: list[str], seed: int, n_edits: int) -> list[str]:
    rng, edited = random.Random(seed), list(text)
    for edit in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = [f"new{seed}x{edit}"]
    return edited


def signature_similarity(first: list[int], second: list[int]) -> float:
    kmers = mix64(np.array(first + second, np.uint64))
    bounds = np.array([0, len(first), len(kmers)])
    labelled = label_occurrences(kmers, bounds)
    first_signature, second_signature = sketch_hashes(
        labelled, min_hash_positions(labelled, bounds, 2000, 2)
    )
    return (first_signature == second_signature).mean()


@settings(max_examples=500, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 30))
def test_banded_edit_distance_is_exact_up_to_limit(first, second, limit):
    distance = edit_distance(first, second)
    assert banded_edit_distance(first, second, limit) == min(distance, limit + 1)
    assert is_within_edit_distance(np.array(first), np.array(second), limit) == (
        distance <= limit
    )


def test_sketch_similarity_reflects_overlap_order_and_repeats():
    kmers = list(range(3000))
    assert signature_similarity(kmers, kmers) == 1
    assert signature_similarity(kmers, kmers[:1500]) == pytest.approx(0.25, abs=0.04)
    assert signature_similarity(kmers, kmers[1500:] + kmers[:1500]) == pytest.approx(
        0.5, abs=0.04
    )
    assert signature_similarity(kmers, kmers[::-1]) == 0
    assert signature_similarity([7] * 200, [7] * 100) == pytest.approx(0.25, abs=0.04)


def test_connected_components_handles_long_paths_and_hubs(spark):
    path = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = dict.fromkeys(range(1, 30), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert dict(connected_components(edges_df).collect()) == expected
    assert dict(zip(*contract_to_stars(edges))) == expected


def test_clusters_match_brute_force(spark):
    base = words(1, 60)
    shared_passage = words(2, 35)
    stream = words(3, 150)
    texts = [apply_random_edits(base, seed, 2) for seed in range(25)]
    texts += [stream[start : start + 60] for start in range(0, 40, 5)]
    for seed in range(10, 40):
        texts += [
            shared_passage + words(seed, 25),
            apply_random_edits(shared_passage + words(seed, 25), seed, 1),
        ][: 1 + seed % 2]
    for seed, n_shared in ((50, 48), (51, 47)):
        texts += [
            words(seed, 60),
            words(seed, n_shared) + [f"other{n}" for n in range(60 - n_shared)],
        ]
    texts += [base[30:] + base[:30], *[words(4, 60)] * 20]
    random.Random(0).shuffle(texts)

    expected = list(range(len(texts)))
    for (i, first), (j, second) in combinations(enumerate(texts), 2):
        if expected[i] != expected[j] and len(set(first) & set(second)) > 20:
            if 5 * edit_distance(first, second) <= max(len(first), len(second)):
                merged_roots = expected[i], expected[j]
                expected = [
                    min(merged_roots) if root in merged_roots else root
                    for root in expected
                ]
    assert 30 < len(set(expected)) < 40

    actual = cluster_near_duplicates(
        make_corpus_df(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [row[2:] for row in sorted(actual)] == [
        (root, root == i) for i, root in enumerate(expected)
    ]


def test_finds_near_duplicates_among_documents_sharing_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 10)
    shared_passage = words(1, 140)
    originals = [shared_passage + words(seed, 60) for seed in range(10, 70)]
    near_duplicates = [[*text[:-1], "changed"] for text in originals[:20]]
    docs = make_corpus_df(spark, enumerate(map(" ".join, originals + near_duplicates)))
    # With a single one-sample sketch, most texts hash to one bucket that cannot be split further.
    actual = cluster_near_duplicates(docs, MatchConfig(sketches=1, samples=1)).collect()
    assert [row.class_id for row in sorted(actual)] == [*range(60), *range(20)]


def test_finds_all_matches_in_oversized_bucket(spark):
    # All texts share the shingle with the minimum hash in the only sketch, forcing a single bucket.
    vocabulary = [f"word{n}" for n in range(12_000)]
    hashes = split_words(pa.array([" ".join(vocabulary)])).hashes()
    kmers, bounds = hash_shingles(hashes, np.array([0, len(vocabulary)]), 1)
    shared_word = vocabulary.pop(
        min_hash_positions(label_occurrences(kmers, bounds), bounds, 1, 1).item()
    )
    texts = []
    for start in range(0, 10_000, 100):
        pair_words = vocabulary[start : start + 100]
        texts += [
            [shared_word, *pair_words[:49]],
            [shared_word, *pair_words[:39], *pair_words[50:60]],
        ]
    docs = make_corpus_df(spark, enumerate(map(" ".join, texts)))
    actual = cluster_near_duplicates(
        docs, MatchConfig(shingle_words=1, sketches=1, samples=1)
    ).collect()
    assert [row.class_id for row in sorted(actual)] == [
        i - i % 2 for i in range(len(texts))
    ]


def test_shared_passage_does_not_cause_quadratic_comparisons(spark, monkeypatch):
    original_map_batches = near_dedup.map_batches
    comparison_row_counts = []

    def map_batches_spy(df, *args):
        if "meeting" in df.columns:
            comparison_row_counts.append(df.count())
        return original_map_batches(df, *args)

    monkeypatch.setattr(near_dedup, "map_batches", map_batches_spy)
    shared_passage = words(1, 35)
    originals = [
        shared_passage + [f"own{seed}x{n}" for n in range(15)] for seed in range(1500)
    ]
    near_duplicates = [[*text[:-1], "changed"] for text in originals[:100]]
    docs = make_corpus_df(spark, enumerate(map(" ".join, originals + near_duplicates)))
    actual = cluster_near_duplicates(docs, MatchConfig(sketches=4, samples=1)).collect()
    assert [row.class_id for row in sorted(actual)] == [*range(1500), *range(100)]
    assert comparison_row_counts and sum(comparison_row_counts) < 4 * len(actual)


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_oversized_bucket_matches_brute_force_for_rare_and_common_words(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 6)
    rng, texts = random.Random(0), []
    for _ in range(150):
        vocabulary = range(rng.choice([8, 200, 100_000]))
        text = rng.choices(vocabulary, k=rng.choice([1, 2, 5, 10, 20]))
        edited = list(text)
        for _ in range(round((1 - similarity) * len(text)) + rng.randrange(2)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = [rng.randrange(1 << 32)]
        texts += [text, edited]
    similar_pairs = [
        (i, j)
        for (i, first), (j, second) in combinations(enumerate(texts), 2)
        if edit_distance(first, second)
        <= round((1 - similarity) * max(len(first), len(second)), 6)
    ]
    assert len(similar_pairs) > 50

    bucket_df = spark.range(len(texts)).selectExpr(
        "0L AS main", "id AS node", "id AS root", "array(7L) AS buckets"
    )
    packed = [np.array(text, np.uint32).tobytes() for text in texts]
    texts_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "words": packed})
    )
    edges = near_dedup._link_clusters(
        bucket_df, texts_df, MatchConfig(similarity)
    ).collect()
    assert dict(zip(*contract_to_stars(edges))) == dict(
        zip(*contract_to_stars(similar_pairs))
    )


def test_prefix_filter_pairs_on_rare_words_and_emits_self_pairs_for_common_words(spark):
    overlapping_texts = [
        [*range(35), *range(100 * seed, 100 * seed + 15)] for seed in range(1, 301)
    ]
    texts = [
        *overlapping_texts,
        [*overlapping_texts[0][:-1], 99],
        *[list(range(40, 60))] * 9,
    ]
    packed = [np.array(text, np.uint32).tobytes() for text in texts]
    texts_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "words": packed})
    )
    bucket_df = texts_df.selectExpr("*", "0L AS main", "node AS root")
    actual = find_prefix_filter_pairs(
        bucket_df, lambda max_length: max_length - max_length // 5, 8
    ).collect()
    assert sorted(row[1:] for row in actual) == [
        (0, 300),
        *((node, node) for node in range(301, 310)),
    ]


@settings(deadline=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=5), st.sampled_from([0.3, 0.5, 0.8, 1]))
def test_candidate_filter_has_no_false_negatives(texts, similarity):
    packed = pa.array([np.array(text, np.uint32).tobytes() for text in texts])
    pair_mask = np.ones((len(texts), len(texts)), bool)
    candidates = set(
        near_dedup._filter_candidate_pairs(packed, packed, pair_mask, similarity)
    )
    for i, j in set(np.ndindex(pair_mask.shape)) - candidates:
        max_length = max(len(texts[i]), len(texts[j]))
        assert edit_distance(texts[i], texts[j]) > round(
            (1 - similarity) * max_length, 6
        )


def test_keeps_one_document_per_cluster(spark):
    long_doc_words = words(5, 20_000)
    originals = [
        (1, " ".join(long_doc_words)),
        (2, "Two words"),
        (3, " ".join(long_doc_words[:10_000] + words(6, 10_000))),
    ]
    near_duplicates = [
        (4, " ".join(apply_random_edits(long_doc_words, 0, 700))),
        (5, "two, WORDS!"),
        (None, "Two words"),
    ]
    docs = with_edge_case_columns(
        make_corpus_df(spark, [*near_duplicates, *originals, *EDGE_CASE_ROWS])
    )
    rows = drop_near_duplicates(docs).collect()
    expected = {*originals, *EDGE_CASE_ROWS} - {(9002, ""), (None, None)}
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert_edge_case_columns_preserved(rows)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        MatchConfig(similarity=0)
