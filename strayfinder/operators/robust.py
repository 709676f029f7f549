"""Outlier thresholds that are robust to a few extreme values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    struct,
    when,
)

from strayfinder.functions.constants import lookup_by_cluster
from strayfinder.functions.moments import is_outlier
from strayfinder.model import DEFAULT_MAX_ITER, DEFAULT_N_SIGMA
from strayfinder.operators.thresholds import collect_by_cluster, cluster_score_stats
from strayfinder.sources.scratch import cached
from strayfinder.sources.tables import create_local_df

# Scale factor from median absolute deviation to standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

# Maximum number of values per cluster held in memory when computing an exact median.
MEDIAN_VALUES = 50_000

_HISTOGRAM_BINS = 2048


class _MedianBracket(NamedTuple):
    """An interval containing a cluster's middle values, and an upper bound on its distinct count."""

    low: float
    high: float
    size: int

    def is_too_wide(self) -> bool:
        return self.size > MEDIAN_VALUES and self.low < self.high


def cluster_medians(scored_df: DataFrame, value: Column) -> dict[int, float]:
    """Compute the exact median of ``value`` per cluster, for clusters of any size.

    Histogram passes narrow an interval around the middle values. Clamping to that interval
    preserves the median and limits the distinct values that Spark's exact median holds in memory.
    """
    extents = scored_df.groupBy("cluster_no").agg(
        F.min(value), F.max(value), count("*")
    )
    brackets = {
        cluster_no: _MedianBracket(*row[1:])
        for cluster_no, row in collect_by_cluster(extents).items()
    }
    while wide_brackets := {
        cluster_no: bracket
        for cluster_no, bracket in brackets.items()
        if bracket.is_too_wide()
    }:
        brackets |= _narrow_brackets(scored_df, value, wide_brackets)
    low, high = _bracket_bound_columns(brackets)
    medians = scored_df.groupBy("cluster_no").agg(
        F.median(least(greatest(value, low), high))
    )
    return {
        cluster_no: row[1] for cluster_no, row in collect_by_cluster(medians).items()
    }


def median_rule_outliers(
    scored_df: DataFrame, n_sigma: float = DEFAULT_N_SIGMA
) -> DataFrame:
    """Return points scoring more than ``n_sigma`` scaled MADs above their cluster's median.

    Adds ``score_median``, the median absolute deviation (MAD) ``score_mad``, and ``threshold``.
    """
    with cached(scored_df.select("cluster_no", "score")) as scores:
        median = lookup_by_cluster(cluster_medians(scores, col("score")))
        mad = lookup_by_cluster(cluster_medians(scores, F.abs(col("score") - median)))
    stat_columns = {
        "score_median": median,
        "score_mad": mad,
        "threshold": median + n_sigma * MAD_TO_SIGMA * mad,
    }
    return scored_df.withColumns(stat_columns).filter(is_outlier())


def sigma_clipping(
    scored_df: DataFrame,
    n_sigma: float = DEFAULT_N_SIGMA,
    max_iter: int = DEFAULT_MAX_ITER,
) -> DataFrame:
    """Remove outliers iteratively until none remain or ``max_iter`` is reached.

    Returns the removed points with the ``round_no`` and the ``threshold`` that removed them. Each
    iteration filters the input by the latest cluster thresholds, so no rows are rewritten.
    """
    band_rows = []
    with cached(scored_df.select("cluster_no", "score")) as scores:
        remaining_df, prev_thresholds = scores, {}
        for iteration in range(1, max_iter + 1):
            stats = collect_by_cluster(
                cluster_score_stats(remaining_df, n_sigma=n_sigma)
            )
            thresholds = {
                cluster_no: row.threshold
                for cluster_no, row in stats.items()
                if row.score_max > row.threshold
            }
            if not thresholds:
                break
            band_rows += [
                (
                    cluster_no,
                    iteration,
                    threshold,
                    prev_thresholds.get(cluster_no, math.inf),
                )
                for cluster_no, threshold in thresholds.items()
            ]
            remaining_df, prev_thresholds = (
                scores.filter(col("score") <= lookup_by_cluster(thresholds)),
                thresholds,
            )
    schema = "cluster_no int, round_no int, threshold double, _top double"
    bands = create_local_df(scored_df.sparkSession, band_rows, schema)
    min_threshold = lookup_by_cluster(
        {cluster_no: threshold for cluster_no, _, threshold, _ in band_rows}
    )
    joined_df = scored_df.filter(col("score") > min_threshold).join(
        broadcast(bands), "cluster_no"
    )
    return joined_df.filter(is_outlier() & (col("score") <= col("_top"))).drop("_top")


def score_quantiles(
    scored_df: DataFrame, quantiles: Mapping[str, float], accuracy: int = 4000
) -> DataFrame:
    """Return each cluster's size ``n`` and named score quantiles, within ``n / accuracy`` ranks."""
    percentiles = percentile_approx("score", list(quantiles.values()), accuracy)
    estimates = (percentiles[index].alias(name) for index, name in enumerate(quantiles))
    return scored_df.groupBy("cluster_no").agg(count("*").alias("n"), *estimates)


def _bracket_bound_columns(
    brackets: Mapping[int, _MedianBracket],
) -> tuple[Column, Column]:
    return (
        lookup_by_cluster(
            {cluster_no: bracket.low for cluster_no, bracket in brackets.items()}
        ),
        lookup_by_cluster(
            {cluster_no: bracket.high for cluster_no, bracket in brackets.items()}
        ),
    )


def _narrow_brackets(
    scored_df: DataFrame, value: Column, brackets: Mapping[int, _MedianBracket]
) -> dict[int, _MedianBracket]:
    """Narrow each bracket to the histogram bin that contains the middle values."""
    low, high = _bracket_bound_columns(brackets)
    # The upper bound gets its own bin, so every pass makes progress.
    bin_index = (
        when(value < low, -1)
        .when(value < high, floor((value - low) / (high - low) * _HISTOGRAM_BINS))
        .otherwise(_HISTOGRAM_BINS + 1 + (value > high).cast("int"))
    )
    bins = (
        scored_df.filter(col("cluster_no").isin(list(brackets)))
        .groupBy("cluster_no", bin_index.alias("bin"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("size"),
        )
    )
    window = Window.partitionBy("cluster_no")
    half_count = F.sum("size").over(window) / 2
    running_count = F.sum("size").over(window.orderBy("bin"))
    bin_struct = struct("low", "high", "size")
    median_bins = (
        bins.withColumn(
            "is_middle",
            (running_count >= half_count) & (running_count - col("size") <= half_count),
        )
        .filter("is_middle")
        .groupBy("cluster_no")
        .agg(F.min(bin_struct), F.max(bin_struct))
    )
    return {
        cluster_no: (
            _MedianBracket(*first)
            if first == last
            else _MedianBracket(first.high, last.low, 2)
        )
        for cluster_no, (_, first, last) in collect_by_cluster(median_bins).items()
    }
