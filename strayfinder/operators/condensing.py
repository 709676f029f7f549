"""Approximations based on bounded-size weighted coresets, built in one scan without sampling.

Each task reduces its partition to weighted cell means, which are then merged by tree aggregation.
Each input point contributes its weight to exactly one coreset point. Only coresets are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, spark_partition_id, xxhash64

from strayfinder.kernels.arrays import (
    batch_to_points,
    iter_distance_blocks,
    iter_group_indices,
)
from strayfinder.kernels.condensing import compute_cell_means
from strayfinder.model import DEFAULT_N_SIGMA, SCALED_AXES, Model
from strayfinder.operators.assignment import kmeans_assign
from strayfinder.operators.thresholds import with_threshold
from strayfinder.operators.tiling import WEIGHTED_POINT_COLUMNS

# Rows that a task reduces at a time, and the number of partial coresets combined per merge.
CHUNK_ROWS = 500_000
FAN_IN = 64

# Exponent of the distances that the coreset must approximate.
DISTANCE_POWER = 1
SQUARED_DISTANCE_POWER = 2


def build_coresets(
    scaled: DataFrame, keys: Sequence[str], size: int, power: int
) -> DataFrame:
    """Reduce each of a few groups to at most ``size`` rows of ``x_norm``, ``y_norm``, ``weight``."""
    source = scaled.select(*keys, *SCALED_AXES, lit(1.0).alias("weight"))
    keyed = source.withColumns(
        {"_group": xxhash64(*keys), "_part": spark_partition_id()}
    )

    def reduce_table(table: pa.Table, max_size: int) -> pa.Table:
        groups = np.asarray(table["_group"])
        weighted_points = batch_to_points(table, WEIGHTED_POINT_COLUMNS)
        row_indices, means = compute_cell_means(
            groups, weighted_points, max_size, power
        )
        columns = dict(zip(table.column_names, table.take(row_indices).columns))
        return pa.table(columns | dict(zip(WEIGHTED_POINT_COLUMNS, means)))

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield from reduce_table(chunk, 2 * size).to_batches()

    def merge_coresets(coresets: DataFrame, max_size: int) -> DataFrame:
        # Row order is not guaranteed after a shuffle, so sort to keep the result deterministic.
        sort_keys = [(name, "ascending") for name in WEIGHTED_POINT_COLUMNS]
        rekeyed = coresets.withColumn("_part", (col("_part") / FAN_IN).cast("int"))
        return rekeyed.groupBy("_group", "_part").applyInArrow(
            lambda table: reduce_table(table.sort_by(sort_keys), max_size),
            rekeyed.schema,
        )

    n_partitions = source.rdd.getNumPartitions()
    coresets = keyed.mapInArrow(reduce_partition, keyed.schema)
    while n_partitions > FAN_IN:
        coresets, n_partitions = merge_coresets(coresets, 2 * size), math.ceil(
            n_partitions / FAN_IN
        )
    return merge_coresets(coresets, size).drop("_group", "_part")


def weighted_point_summary(scaled: DataFrame, size: int = 5000) -> DataFrame:
    """Build a coreset of at most ``size`` points that approximates the k-means cost of any centres.

    Returns ``x_norm``, ``y_norm``, ``weight`` and, on every row, the input count as ``n_points``.
    """
    with_count = scaled.withColumn("n_points", lit(scaled.count()).cast("long"))
    return build_coresets(
        with_count, ["n_points"], size, SQUARED_DISTANCE_POWER
    ).select(*WEIGHTED_POINT_COLUMNS, "n_points")


def approx_distance_sum(
    points: DataFrame, model: Model, n_sigma: float = DEFAULT_N_SIGMA, size: int = 256
) -> DataFrame:
    """Assign points and estimate each one's sum of intra-cluster distances without shuffling them.

    Adds the estimate as ``score``, and the cluster's ``threshold``. Each point is compared with
    its cluster's coreset of at most ``size`` points. The estimate never exceeds the exact sum, and
    the error is well under one percent at the default size.
    """
    assigned = kmeans_assign(points, model)
    coreset_table = build_coresets(
        assigned, ["cluster_no"], size, DISTANCE_POWER
    ).toArrow()
    weighted_points = batch_to_points(coreset_table, WEIGHTED_POINT_COLUMNS)
    coresets = {
        cluster: weighted_points[:, indices]
        for cluster, indices in iter_group_indices(coreset_table["cluster_no"])
    }

    @arrow_udf("double")
    def estimate_distance_sum(
        cluster_no: pa.Array, x: pa.Array, y: pa.Array
    ) -> pa.Array:
        targets, sums = np.stack([x, y]), np.empty(len(x))
        for cluster, indices in iter_group_indices(cluster_no):
            for block, sq_distances in iter_distance_blocks(
                targets[:, indices], coresets[cluster][:2]
            ):
                # Unlike a matrix product, this keeps rounding independent of a row's batch position.
                sums[indices[block]] = (
                    np.sqrt(sq_distances, out=sq_distances) * coresets[cluster][2]
                ).sum(axis=1)
        return pa.array(sums)

    scored = assigned.withColumn(
        "score", estimate_distance_sum("cluster_no", *SCALED_AXES)
    )
    return with_threshold(scored, n_sigma)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
