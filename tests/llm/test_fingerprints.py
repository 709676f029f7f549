"""Test that fingerprints give unbiased estimates of the Jaccard similarity of shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from strayfinder.llm.fingerprints import (
    FingerprintConfig,
    add_fingerprints,
    fingerprint,
    estimate_jaccard,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    make_text,
    with_edge_case_columns,
    words,
)


def jaccard(first: str, second: str) -> float:
    a, b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (first, second)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "layout", [FingerprintConfig(), FingerprintConfig(bins=512, bits=1)]
)
@pytest.mark.parametrize("n_words", [16, 1500])
def test_estimates_are_accurate_and_unbiased_for_sparse_and_dense_bins(
    spark, layout, n_words
):
    pairs = []
    for seed in range(150):
        base_words = words(seed, n_words)
        n_shared = n_words * (seed % 4 + 5) // 10
        pairs.append(
            (
                " ".join(base_words),
                " ".join(
                    base_words[:n_shared] + words(-seed - 999, n_words - n_shared)
                ),
            )
        )
    pairs_df = spark.createDataFrame(
        pa.table(list(zip(*pairs)), names=["a", "b"])
    ).coalesce(1)
    estimates_df = pairs_df.select(
        estimate_jaccard(fingerprint("a", layout), fingerprint("b", layout), layout)
    )
    errors = np.array(
        [row[0] - jaccard(*pair) for row, pair in zip(estimates_df.collect(), pairs)]
    )
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.055


def test_fingerprints_match_for_same_words_and_differ_otherwise(spark):
    long_text = make_text(1, 60_000)
    rows = [
        (1, "One, two!"),
        (2, "one  TWO"),
        (3, long_text),
        (4, f"{long_text} {make_text(2, 60_000)}"),
        *EDGE_CASE_ROWS,
    ]
    fingerprinted_df = add_fingerprints(
        with_edge_case_columns(make_corpus_df(spark, rows))
    )
    actual = fingerprinted_df.collect()
    fingerprints = [bytes(row.fingerprint) for row in actual]
    assert {len(fp) for fp in fingerprints} == {FingerprintConfig().n_bytes}
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        4,
        10,
        10,
        12,
        13,
    ]
    assert_edge_case_columns_preserved(actual)

    similarity_to_long, similarity_to_null = (
        estimate_jaccard("fingerprint", lit(other).cast("binary"))
        for other in (fingerprints[2], None)
    )
    estimates, null_estimates = zip(
        *fingerprinted_df.select(similarity_to_long, similarity_to_null).collect()
    )
    assert (
        estimates[2] == 1
        and estimates[3] == pytest.approx(0.5, abs=0.1)
        and max(estimates[4:]) < 0.08
    )
    assert set(null_estimates) == {None}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert add_fingerprints(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="bins"):
        FingerprintConfig(bins=100)
