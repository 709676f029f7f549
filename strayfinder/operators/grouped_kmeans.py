"""Per-group scaling, k-means models and thresholds, for any number of groups of any size.

Small groups are shuffled once, and each task fits and scores many of them in memory. Large groups
are cached without a shuffle, initialized from a bounded sample and then fitted by aggregating over
all their points. Their models are stored in a DataFrame and never gathered in a single process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    least,
    lit,
    max_by,
    nanvl,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from strayfinder.functions.moments import (
    is_outlier,
    score_moments,
    sigma_threshold,
    compute_sigma_threshold,
)
from strayfinder.functions.numeric import squared_distance, uniform_hash
from strayfinder.kernels.arrays import batch_to_points
from strayfinder.kernels.kmeans import center_scores, init_centers
from strayfinder.model import (
    AXES,
    CENTER_AXES,
    DEFAULT_MAX_ITER,
    DEFAULT_N_SIGMA,
    SCALED_AXES,
)
from strayfinder.operators.joins import GroupSummary
from strayfinder.operators.kmeans import TOLERANCE, max_sample_iterations
from strayfinder.sources.scratch import cached, materialize

# Groups up to this size are fitted in a single task. Larger groups are initialized from a sample
# of up to twice this many rows.
TASK_ROWS = 20_000

# Each point is compared with all of its group's centres, so a group's model has to be small.
MAX_GROUP_CENTERS = 16

_BOUNDS_COLUMNS = ["_x_min", "_x_max", "_y_min", "_y_max"]
_DETECTION_SCHEMA = (
    "x_norm double, y_norm double, cluster_no int, cx double, cy double, "
    "score double, threshold double"
)


def per_group_outliers(
    points: DataFrame,
    key: str,
    id_column: str,
    k: int = 5,
    max_iter: int = DEFAULT_MAX_ITER,
    n_sigma: float = DEFAULT_N_SIGMA,
    seed: int = 0,
) -> DataFrame:
    """Detect outliers independently for each value of ``key``, treating null as its own group.

    Adds ``x_norm``, ``y_norm``, ``cluster_no``, ``cx``, ``cy``, ``score``, ``threshold`` and
    ``is_outlier`` to every point. ``id_column`` must be unique within each group.
    """
    if not 1 <= k <= MAX_GROUP_CENTERS:
        raise ValueError(f"k must be from 1 to {MAX_GROUP_CENTERS}, not {k}")
    agg_funcs = {"min": F.min, "max": F.max, "mean": avg, "stddev": stddev_pop}
    agg_exprs = [
        agg_func(axis).alias(f"_{axis}_{name}")
        for axis in AXES
        for name, agg_func in agg_funcs.items()
    ]
    group_stats = points.groupBy(key).agg(count("*").alias("_n"), *agg_exprs)
    large_groups = GroupSummary(
        materialize(group_stats.filter(col("_n") > TASK_ROWS)), [key], "_n"
    )
    if large_groups.is_empty:
        scored = _detect_in_small_groups(points, key, k, max_iter, n_sigma, seed)
        return scored.withColumn("is_outlier", is_outlier())

    with cached(
        large_groups.attach(points).select(key, id_column, *AXES)
    ) as large_group_points:
        initial_models = _init_group_centers(
            large_groups.attach(large_group_points),
            key,
            id_column,
            k,
            max_sample_iterations(max_iter),
            seed,
        )
        models = _run_lloyd_iterations(
            large_group_points,
            initial_models,
            key,
            k,
            max_iter - max_sample_iterations(max_iter),
            n_sigma,
        )
    return (
        _assign_nearest_center(GroupSummary(models, [key], "_n").attach(points), k)
        .withColumn("threshold", col("_thresholds")[col("cluster_no")])
        .drop("_n", *_BOUNDS_COLUMNS, "_centers", "_thresholds")
        .unionByName(
            _detect_in_small_groups(
                large_groups.without(points), key, k, max_iter, n_sigma, seed
            )
        )
        .withColumn("is_outlier", is_outlier())
    )


def _detect_in_small_groups(
    points: DataFrame, key: str, k: int, max_iter: int, n_sigma: float, seed: int
) -> DataFrame:
    """Add the ``_DETECTION_SCHEMA`` columns for groups that each fit in a single task."""
    schema = StructType([*points.schema, *StructType.fromDDL(_DETECTION_SCHEMA)])

    def score_groups(batch: pa.RecordBatch, group_ends: list[int]) -> pa.RecordBatch:
        coords = batch_to_points(batch, AXES)
        groups = [coords[:, start:end] for start, end in pairwise([0, *group_ends])]
        x, y, labels, *rest = np.hstack(
            [_detect_in_group(group, k, max_iter, n_sigma, seed) for group in groups]
        )
        columns = [
            *batch[: group_ends[-1]].columns,
            x,
            y,
            labels.astype(np.int32),
            *rest,
        ]
        return pa.record_batch(columns, schema.names)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            group_ends = pc.run_end_encode(rows[key]).run_ends.to_pylist()[:-1]
            if group_ends:
                yield score_groups(rows, group_ends)
            pending = [rows[max(group_ends, default=0) :]]
        yield from (score_groups(rows, [len(rows)]) for rows in pending)

    return (
        points.repartition(key)
        .sortWithinPartitions(key, *AXES)
        .mapInArrow(score_partition, schema)
    )


def _detect_in_group(
    coords: np.ndarray, k: int, max_iter: int, n_sigma: float, seed: int
) -> np.ndarray:
    """Scale, fit and score one group, returning one array row per ``_DETECTION_SCHEMA`` column."""
    shifted = coords / 2 - coords.min(axis=1, keepdims=True) / 2
    span = shifted.max(axis=1, keepdims=True)
    scaled = shifted / np.where(span > 0, span, 1.0)
    weights = np.ones(coords.shape[1])
    rng = np.random.default_rng(seed)
    centers, _ = init_centers(scaled, weights, k, max_iter, rng)
    labels, scores = center_scores(scaled, centers)
    while (
        not (sizes := np.bincount(labels, minlength=len(centers))).all()
        and scores.any()
    ):
        centers[sizes.argmin()] = scaled[:, scores.argmax()]
        labels, scores = center_scores(scaled, centers)
    thresholds = np.empty(len(scores))
    for cluster_no in np.flatnonzero(sizes):
        thresholds[labels == cluster_no] = compute_sigma_threshold(
            scores[labels == cluster_no], n_sigma
        )
    return np.vstack([scaled, labels, centers[labels].T, scores, thresholds])


def _run_lloyd_iterations(
    points: DataFrame,
    initial_models: DataFrame,
    key: str,
    k: int,
    max_iter: int,
    n_sigma: float,
) -> DataFrame:
    """Iterate each group to convergence or ``max_iter``; return its centres and ``_thresholds``."""
    active_models = GroupSummary(materialize(initial_models), [key], "_n")
    group_columns = [key, "_n", *_BOUNDS_COLUMNS]
    final_models = []
    for iteration in range(max_iter + 1):
        step_result = materialize(
            _compute_lloyd_step(
                _assign_nearest_center(active_models.attach(points), k), key, k, n_sigma
            )
        )
        is_done = col("_has_converged") | lit(iteration == max_iter)
        final_models.append(
            step_result.filter(is_done).select(
                *group_columns, "_centers", "_thresholds"
            )
        )
        next_models = step_result.filter(~is_done).select(
            *group_columns, col("_next").alias("_centers")
        )
        active_models = GroupSummary(next_models, [key], "_n")
        if active_models.is_empty:
            break
    return reduce(DataFrame.unionByName, final_models)


def _scale_by_group_bounds(value: Column, axis: str) -> Column:
    """Min-max scale a value using its group's bounds. Halving first prevents overflow."""
    low = col(f"_{axis}_min") / 2
    high = col(f"_{axis}_max") / 2
    return coalesce(try_divide(value / 2 - low, high - low), lit(0.0))


def _normalize(points: DataFrame) -> DataFrame:
    scaled = (_scale_by_group_bounds(col(axis), axis) for axis in AXES)
    return points.withColumns(dict(zip(SCALED_AXES, scaled)))


def _init_group_centers(
    points: DataFrame, key: str, id_column: str, k: int, max_iter: int, seed: int
) -> DataFrame:
    """Return each group's size, bounds and initial centres, given points joined to group stats."""
    # Oversample points far from their group's mean so that rare outliers are not missed.
    mean = [_scale_by_group_bounds(col(f"_{axis}_mean"), axis) for axis in AXES]
    variances = [
        _scale_by_group_bounds(col(f"_{axis}_min") + col(f"_{axis}_stddev"), axis) ** 2
        for axis in AXES
    ]
    relative_sq_distance = try_divide(
        squared_distance(SCALED_AXES, mean), variances[0] + variances[1]
    )
    importance = 1 + coalesce(nanvl(relative_sq_distance, lit(0.0)), lit(0.0))
    sample = (
        _normalize(points)
        .withColumn("chance", least(TASK_ROWS * importance / col("_n"), lit(1.0)))
        .filter(uniform_hash([id_column], seed) < col("chance"))
        .select(key, "_n", *_BOUNDS_COLUMNS, *SCALED_AXES, "chance")
    )
    group_columns = [key, "_n", *_BOUNDS_COLUMNS]

    def fit_sample(group_sample: pa.Table) -> pa.Table:
        values = batch_to_points(group_sample, [*SCALED_AXES, "chance"])
        values = values.take(np.lexsort(values), axis=1)
        rng = np.random.default_rng(seed)
        centers, _ = init_centers(values[:2], 1 / values[2], k, max_iter, rng)
        center_structs = [dict(zip(CENTER_AXES, center)) for center in centers.tolist()]
        return (
            group_sample.select(group_columns)
            .slice(0, 1)
            .append_column("_centers", pa.array([center_structs]))
        )

    centers = lit(None).cast("array<struct<cx: double, cy: double>>").alias("_centers")
    return sample.groupBy(key).applyInArrow(
        fit_sample, sample.select(*group_columns, centers).schema
    )


def _assign_nearest_center(points: DataFrame, k: int) -> DataFrame:
    """Scale each point and assign it to the nearest centre in its ``_centers`` array."""
    sq_distance_exprs = (
        f"pow(x_norm - get(_centers, {cluster_no}).cx, 2d) + pow(y_norm - get(_centers, {cluster_no}).cy, 2d)"
        for cluster_no in range(k)
    )
    nearest_expr = (
        "int(array_position(_squares, array_min(_squares))) - 1 AS cluster_no"
    )
    return (
        _normalize(points)
        .selectExpr("*", f"array({', '.join(sq_distance_exprs)}) AS _squares")
        .selectExpr(
            "* EXCEPT (_squares)", nearest_expr, "sqrt(array_min(_squares)) AS score"
        )
        .selectExpr(
            "*", "_centers[cluster_no].cx AS cx", "_centers[cluster_no].cy AS cy"
        )
    )


def _compute_lloyd_step(
    assigned: DataFrame, key: str, k: int, n_sigma: float
) -> DataFrame:
    """Compute each group's current thresholds and its updated centres (``_next``).

    Empty clusters are dropped. A group left with fewer than ``k`` centres is reseeded from the
    farthest points of its clusters.
    """
    group_columns = [key, "_n", *_BOUNDS_COLUMNS]
    cluster_stats = assigned.groupBy(*group_columns, "cluster_no", *CENTER_AXES).agg(
        *score_moments(),
        avg(col("x_norm") - col("cx")).alias("dx"),
        avg(col("y_norm") - col("cy")).alias("dy"),
        max_by("x_norm", "score").alias("far_x"),
        max_by("y_norm", "score").alias("far_y"),
    )

    def make_center(x: Column, y: Column) -> Column:
        return struct(x.alias("cx"), y.alias("cy"))

    def collect_sorted(sort_key: Column, value: Column) -> Column:
        entries = sort_array(
            collect_list(struct(sort_key.alias("order"), value.alias("value")))
        )
        return array_compact(entries["value"])

    n, cluster_no = col("n"), col("cluster_no")
    means = collect_sorted(
        cluster_no, make_center(col("cx") + col("dx"), col("cy") + col("dy"))
    )
    farthest = when(col("score_max") > 0, make_center(col("far_x"), col("far_y")))
    cost = F.sum(n * (col("score_mean") ** 2 + col("score_stddev") ** 2))
    cost_reduction = F.sum(n * (col("dx") ** 2 + col("dy") ** 2))
    has_converged = (cost == 0) | (
        (count("*") == k) & (cost_reduction <= TOLERANCE * cost)
    )
    return cluster_stats.groupBy(*group_columns).agg(
        collect_sorted(cluster_no, make_center(col("cx"), col("cy"))).alias("_centers"),
        collect_sorted(cluster_no, sigma_threshold(n_sigma)).alias("_thresholds"),
        F.slice(concat(means, collect_sorted(-col("score_max"), farthest)), 1, k).alias(
            "_next"
        ),
        has_converged.alias("_has_converged"),
    )
