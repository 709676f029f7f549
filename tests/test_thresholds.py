"""Tests for the outlier threshold, its robust variants, and the scalable joins and ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from strayfinder.functions.moments import is_outlier, compute_sigma_threshold
from strayfinder.operators import joins, ranking, robust, summaries
from strayfinder.operators.thresholds import (
    cluster_score_stats,
    merge_stats,
    sigma_filter,
    with_threshold,
)
from strayfinder.sources.tables import create_local_df
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    make_points_df,
    reference_thresholds,
)

# Each case is (scores, expected threshold, expected outliers).
CASES = {
    "the smallest group that can flag": ([0] * 17 + [18], 17.492423, [18]),
    "exactly on the threshold": ([0] * 16 + [17], 17, []),
    "two exactly on the threshold": ([0.1] * 32 + [0.7] * 2, 0.7, []),
    "beyond three sigma only": ([0] * 15 + [16], 16.491933, []),
    "not by the sample deviation": ([0] * 16 + [2, 10], 9.904271, [10]),
    "unusually low": ([20] * 19 + [0], 36.435596, []),
    "equal scores": ([0.1] * 1000, 0.1, []),
    "a single score": ([5], 5, []),
    "a small spread on a large mean": (
        [1e9] * 17 + [1e9 + 18],
        1e9 + 17.492423,
        [1e9 + 18],
    ),
}


def make_scores_df(spark, groups):
    rows = [
        (cluster_no, float(score))
        for cluster_no, scores in enumerate(groups)
        for score in scores
    ]
    return create_local_df(spark, rows, "cluster_no int, score double").repartition(5)


@pytest.mark.parametrize("case", CASES)
def test_sigma_threshold_flags_expected_outliers(spark, case):
    scores, expected_threshold, expected_outliers = CASES[case]
    result_df = with_threshold(make_scores_df(spark, [scores]))
    assert result_df.first().threshold == pytest.approx(expected_threshold, abs=1e-6)
    assert [
        row.score for row in result_df.where(is_outlier()).collect()
    ] == expected_outliers
    assert [
        score
        for score in scores
        if score > compute_sigma_threshold(np.array(scores, float))
    ] == expected_outliers


def test_sigma_filter_is_numerically_stable_with_large_offset(spark):
    jitter = np.random.default_rng(0).integers(0, 8, 5000) / 4
    groups = [[0] * 1000 + [100], [*jitter, 3, 4], [0] * 16 + [17], [0.25] * 999]
    scores_df = make_scores_df(spark, [np.add(group, 1.7e15) for group in groups])
    outliers_pdf = to_sorted_pandas(
        sigma_filter(scores_df, ["cluster_no"], "score"), "cluster_no"
    )
    scores_pdf = to_sorted_pandas(scores_df, "cluster_no")
    expected = scores_pdf.score[
        scores_pdf.score > reference_thresholds(scores_pdf.score, scores_pdf.cluster_no)
    ]
    assert (
        (outliers_pdf.score - 1.7e15).tolist()
        == (expected - 1.7e15).tolist()
        == [100, 4]
    )


def test_equal_scores_have_exactly_zero_stddev_across_partitions(spark):
    values = [i / 7 for i in range(1, 40)]
    stats_df = cluster_score_stats(
        make_scores_df(spark, [[value] * 53 for value in values])
    )
    actual = stats_df.select("score_mean", "score_stddev", "threshold").collect()
    assert sorted(actual) == [(value, 0.0, value) for value in values]


def test_merged_partition_stats_match_full_aggregation(spark):
    rng = np.random.default_rng(0)
    scores_df = make_scores_df(
        spark, [rng.random(200), 1e6 + rng.random(200), [0.1] * 200, [3.0]]
    )
    partition_stats_df = cluster_score_stats(
        scores_df.withColumn("part", spark_partition_id()), ["cluster_no", "part"]
    )
    assert_same_rows(
        merge_stats(partition_stats_df, ["cluster_no"]),
        cluster_score_stats(scores_df).drop("threshold"),
    )


@pytest.mark.parametrize("hot_rows", [10, 10**6], ids=["with a hot group", "without"])
def test_results_are_unchanged_when_groups_exceed_broadcast_limit(
    spark, monkeypatch, hot_rows
):
    rng = np.random.default_rng(0)
    keys = [None] * 2000 + [str(i % 80) for i in range(4000)]
    df = create_local_df(
        spark, zip(keys, rng.lognormal(0, 2, 6000).tolist()), "key string, v double"
    )
    expected = sigma_filter(df, ["key"], "v").toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)
    monkeypatch.setattr(joins, "HOT_GROUP_ROWS", hot_rows)
    assert expected["key"].null_count
    assert_same_rows(sigma_filter(df, ["key"], "v"), expected)


def test_medians_are_exact_with_range_narrowing(spark, monkeypatch):
    monkeypatch.setattr(robust, "MEDIAN_VALUES", 3)
    rng = np.random.default_rng(0)
    groups = [
        rng.random(9001),
        rng.lognormal(0, 12, 2000),
        [1.0] * 500 + [2.0] * 500,
        [*rng.random(300), *[0.5] * 700],
        [*rng.random(100), *[1.0] * 700],
        [7.0] * 10,
        [1.0, 4.0],
    ]
    medians = robust.cluster_medians(make_scores_df(spark, groups), col("score"))
    assert medians == {
        cluster_no: np.median(scores) for cluster_no, scores in enumerate(groups)
    }


@pytest.mark.parametrize("local_blocks", [1, 500, 10**5])
def test_count_before_works_across_any_number_of_blocks(
    spark, monkeypatch, local_blocks
):
    monkeypatch.setattr(ranking, "LOCAL_BLOCKS", local_blocks)
    rng = np.random.default_rng(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-50, 50),
        *rng.integers(-(2**40), 2**40, 900).tolist(),
    }
    pdf = pd.DataFrame({"id": sorted(ids)})
    pdf["key"], pdf["size"] = rng.integers(1, 4, (2, len(pdf)))
    result_df = ranking.count_before(
        spark.createDataFrame(pdf), ["key"], "id", col("size")
    )
    expected = pdf.groupby("key")["size"].cumsum() - pdf["size"]
    assert to_sorted_pandas(result_df, "id").n_before.tolist() == expected.tolist()


def test_skewed_cluster_outliers_are_split_into_consecutive_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_BITS", 6)
    cluster_no = (col("point_id") % 1000 == 0).cast("int")
    outliers_df = make_points_df(spark, np.ones((5000, 2))).withColumn(
        "cluster_no", cluster_no
    )
    chunks_df = summaries.outlier_chunks_by_cluster(outliers_df)
    skewed_pdf = to_sorted_pandas(chunks_df.where("cluster_no = 0"), "chunk_no")
    assert skewed_pdf.chunk_no.tolist() == list(
        range(200)
    ) and skewed_pdf.n.tolist() == [25] * 199 + [20]
    point_ids = [point["point_id"] for chunk in skewed_pdf.outliers for point in chunk]
    assert point_ids == [i for i in range(5000) if i % 1000]
    assert summaries.flatten_outliers(chunks_df).count() == 5000
