"""Sorting and ranking operators that avoid sorting a whole cluster or dataset in one task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    rint,
    row_number,
    shiftright,
    try_divide,
)

from strayfinder.operators.joins import GroupSummary
from strayfinder.operators.thresholds import (
    collect_by_cluster,
    cluster_score_stats,
    with_cluster_values,
)
from strayfinder.sources.scratch import materialize
from strayfinder.sources.tables import create_local_df

# Each window partition spans at most 2 ** BLOCK_BITS consecutive values.
BLOCK_BITS = 16

# Maximum number of block totals to sum on the driver. Above this, offsets are computed recursively.
LOCAL_BLOCKS = 20_000


def preview(
    df: DataFrame, order_by: Sequence[Column | str], limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``. Each task keeps only its local top rows."""
    return df.orderBy(*order_by).limit(limit)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows by ``order_by``, with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so skewed groups add no extra shuffle volume.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= limit)


def count_before(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: Column
) -> DataFrame:
    """Add ``n_before``, the exclusive prefix sum of ``weight`` per group, sorted by ``order_by``.

    ``order_by`` must be an integer column that is unique within a group; it and the keys must be
    non-null. Its high bits partition each group into blocks of bounded size. Prefix sums are
    computed per block and then offset by the totals of the preceding blocks.
    """
    block_keys = [*keys, "_block"]
    blocked_df = df.withColumns(
        {"_block": shiftright(order_by, BLOCK_BITS), "_weight": weight}
    )
    totals = blocked_df.groupBy(*block_keys).agg(F.sum("_weight").alias("_total"))
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.sum("_weight").over(window) - col("_weight")
    joined_df = blocked_df.withColumn("_within", prefix_sum).join(
        _compute_block_offsets(totals, keys), block_keys
    )
    return joined_df.select(
        *df.columns, (col("_offset") + col("_within")).alias("n_before")
    )


def outlier_ranking(scored_df: DataFrame, decimals: int = 4) -> DataFrame:
    """Add each point's rounded ``z_score`` within its cluster and its global ``rank_no``.

    Ties share a rank and leave a gap, as in SQL ``RANK``. Only distinct z-scores are ranked.
    """
    stats = collect_by_cluster(cluster_score_stats(scored_df))
    raw_z_score = try_divide(col("score") - col("score_mean"), "score_stddev")
    z_score = F.round(coalesce(raw_z_score, lit(0.0)), decimals).alias("z_score")
    # Z-scores are bounded by sqrt(cluster size), so the cap only affects NaN from distance overflow.
    sort_key = rint(least("z_score", lit(1e9)) * -(10**decimals)).cast("long")
    with_stats_df = with_cluster_values(scored_df, stats, "score_mean", "score_stddev")
    standardized_df = with_stats_df.select(*scored_df.columns, z_score).withColumn(
        "_step", sort_key
    )
    key_counts = materialize(
        standardized_df.groupBy("_step").agg(count("*").alias("_size"))
    )
    prefix_sums = materialize(count_before(key_counts, [], "_step", col("_size")))
    ranks = GroupSummary(prefix_sums, ["_step"], "_size")
    rank_no = (col("n_before") + 1).alias("rank_no")
    return ranks.attach(standardized_df).select(*scored_df.columns, "z_score", rank_no)


def _compute_block_offsets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's ``_offset``, the sum of the preceding block totals in its group."""
    collected_totals = totals.limit(LOCAL_BLOCKS + 1).collect()
    if len(collected_totals) <= LOCAL_BLOCKS:
        running_totals: Counter = Counter()
        offsets = []
        for *group, block, total in sorted(collected_totals):
            offsets.append((*group, block, running_totals[tuple(group)]))
            running_totals[tuple(group)] += total
        schema = totals.withColumnRenamed("_total", "_offset").schema
        return broadcast(create_local_df(totals.sparkSession, offsets, schema))
    blocks = materialize(totals.withColumnRenamed("_block", "_inner"))
    if blocks.filter(~col("_inner").isin(-1, 0)).isEmpty():
        # Base case: only the sign bit remains, so each group has at most two blocks.
        previous_total = lag("_total", default=0).over(
            Window.partitionBy(*keys).orderBy("_inner")
        )
        prefix_sums = blocks.withColumn("n_before", previous_total)
    else:
        prefix_sums = count_before(blocks, keys, "_inner", col("_total"))
    return prefix_sums.drop("_total").withColumnsRenamed(
        {"_inner": "_block", "n_before": "_offset"}
    )
