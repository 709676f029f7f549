"""Assign 2-D points to their nearest center, without a shuffle and without leaving the JVM.

Comparing every point with every center would dominate the cost of a scan. Instead, a grid index
lists the few centers that can be nearest in each cell. The lists are embedded in the query plan as
literals, and each point is compared only with its own cell's candidates. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from strayfinder.functions.constants import array_sql
from strayfinder.functions.numeric import euclidean_distance, min_max_scale
from strayfinder.kernels.candidates import N_STEPS, AxisBins, find_cell_candidates
from strayfinder.model import AXES, CENTER_AXES, SCALED_AXES, Model
from strayfinder.sources.tables import create_local_df

# Candidates are compared in generated code, a few at a time, since most points need only the first
# few. Candidates beyond the unroll limit fall back to a loop.
_CANDIDATES_PER_STEP = 6
_MAX_UNROLLED_CANDIDATES = 24

_ASSIGNMENT_SCHEMA = (
    "x_norm double, y_norm double, cluster_no int, cx double, cy double, score double"
)


def kmeans_assign(points: DataFrame, model: Model) -> DataFrame:
    """Scale ``x`` and ``y`` by the model's bounds and find each point's nearest center.

    Adds ``x_norm``, ``y_norm``, ``cluster_no``, the center's ``cx`` and ``cy``, and the Euclidean
    distance to it as ``score``. Ties go to the lowest cluster number. Columns from a previous
    assignment are replaced.
    """
    return _find_nearest_centers(
        _with_columns(points, *_scaled_columns(0, model)), [model], runner_up=False
    )


def assign_per_model(
    points: DataFrame, models: Sequence[Model], runner_up: bool = False
) -> DataFrame:
    """Like :func:`kmeans_assign` for several models in one scan: a row per point and ``model_name``.

    With ``runner_up``, also adds the distance to the second-nearest center as ``runner_up``.
    """
    if not models:
        empty_df = _with_null_assignment(points).limit(0)
        return (
            empty_df.withColumn("runner_up", F.col("score")) if runner_up else empty_df
        )
    scaled_structs = array(
        *(_scaled_struct(model_idx, model) for model_idx, model in enumerate(models))
    )
    return _find_nearest_centers(
        _with_columns(points, inline(scaled_structs)), models, runner_up
    )


def assign_by_deployed_model(
    points: DataFrame, models: Sequence[Model], time_col: str
) -> DataFrame:
    """Assign each point using the latest model deployed as of ``time_col``, adding ``model_name``.

    Ties in deployment time go to the first model by name. Points with a null timestamp, or from
    before the first deployment, get nulls.
    """
    deployed = [model for model in models if model.deployed_at is not None]
    deployed.sort(key=lambda model: (-model.deployed_at, model.name))
    if not deployed:
        return _with_null_assignment(points)
    model_cases = [
        when(
            unix_micros(time_col) >= model.deployed_at, _scaled_struct(model_idx, model)
        )
        for model_idx, model in enumerate(deployed)
    ]
    scaled_points = _with_columns(points, inline(array(coalesce(*model_cases))))
    return _find_nearest_centers(scaled_points, deployed, runner_up=False)


def kmeans_centers(spark: SparkSession, model: Model) -> DataFrame:
    """Return the model's centers as a DataFrame of ``cluster_no``, ``cx`` and ``cy``."""
    rows = zip(model.cluster_nos, *model.centers.T.tolist())
    return create_local_df(spark, rows, "cluster_no int, cx double, cy double")


def attach_centers(df: DataFrame, model: Model) -> DataFrame:
    """Join ``cx`` and ``cy`` on ``cluster_no``. Model size is capped, so broadcasting is safe."""
    return df.join(broadcast(kmeans_centers(df.sparkSession, model)), "cluster_no")


def center_distance(assigned_points: DataFrame, model: Model) -> DataFrame:
    """Add the center and ``score`` to scaled points that already have a ``cluster_no``."""
    score = euclidean_distance(SCALED_AXES, CENTER_AXES)
    return attach_centers(assigned_points, model).withColumn("score", score)


def _with_columns(points: DataFrame, *columns: Column) -> DataFrame:
    stale_columns = [
        "model_name",
        *SCALED_AXES,
        "cluster_no",
        *CENTER_AXES,
        "score",
        "runner_up",
    ]
    return points.drop(*stale_columns).select("*", *columns)


def _with_null_assignment(points: DataFrame) -> DataFrame:
    null_struct = lit(None).cast(f"struct<model_name string, {_ASSIGNMENT_SCHEMA}>")
    return _with_columns(points, inline(array(null_struct)))


def _scaled_columns(model_idx: int, model: Model) -> list[Column]:
    scaled = map(min_max_scale, AXES, model.bounds.lows, model.bounds.highs)
    return [
        lit(model_idx).alias("_model"),
        *(col.alias(name) for col, name in zip(scaled, SCALED_AXES)),
    ]


def _scaled_struct(model_idx: int, model: Model) -> Column:
    return struct(
        lit(model.name).alias("model_name"), *_scaled_columns(model_idx, model)
    )


def _find_nearest_centers(
    scaled_points: DataFrame, models: Sequence[Model], runner_up: bool
) -> DataFrame:
    """Find each scaled point's nearest center in the model at index ``_model``."""
    centers = np.concatenate([model.centers for model in models])
    cluster_nos = array_sql(
        [cluster_no for model in models for cluster_no in model.cluster_nos], "int"
    )
    cx, cy = (array_sql(values, "double") for values in centers.T.tolist())
    candidates, max_candidates = _candidates_sql(models, rank=2 if runner_up else 1)

    nearest_center = "_candidates[int(array_position(_squares, _least)) - 1]"
    result_exprs = [f"{nearest_center} AS _center", "sqrt(_least) AS _score"]
    if runner_up:
        # Descending order puts the unused (null) slots last.
        runner_up_squared = "get(sort_array(_squares, false), size(_candidates) - 2)"
        result_exprs.append(f"sqrt({runner_up_squared}) AS runner_up")
    lookup_exprs = [f"{candidates} AS _candidates", f"{cx} AS _cx", f"{cy} AS _cy"]
    if max_candidates <= _MAX_UNROLLED_CANDIDATES:
        # As columns, the arrays are not inlined at each use, and generated code never copies them.
        lookup_exprs = [f"inline(array(struct({', '.join(lookup_exprs)})))"]
    return (
        scaled_points.selectExpr("*", *lookup_exprs)
        .selectExpr("*", *_squared_distances_sql(max_candidates))
        # The generator blocks predicate pushdown, so downstream filters never repeat the search.
        .selectExpr("*", f"inline(array(struct({', '.join(result_exprs)})))")
        .selectExpr(
            "* EXCEPT (_model, _candidates, _cx, _cy, _squares, _least, _center, _score)",
            f"{cluster_nos}[_center] AS cluster_no",
            "_cx[_center] AS cx",
            "_cy[_center] AS cy",
            "_score AS score",
        )
    )


def _squared_distances_sql(max_candidates: int) -> list[str]:
    """Build SQL for the candidates' squared distances (``_squares``) and minimum (``_least``)."""

    def build_squared_distance(center: str) -> str:
        return f"pow(x_norm - _cx[{center}], 2d) + pow(y_norm - _cy[{center}], 2d)"

    def unroll_step(start: int) -> str:
        slots = range(start, min(start + _CANDIDATES_PER_STEP, max_candidates))
        squared_distances = ", ".join(
            build_squared_distance(f"get(_candidates, {slot})") for slot in slots
        )
        return f"if(size(_candidates) > {start}, array({squared_distances}), array())"

    parts = [
        unroll_step(start)
        for start in range(
            0, min(max_candidates, _MAX_UNROLLED_CANDIDATES), _CANDIDATES_PER_STEP
        )
    ]
    if max_candidates > _MAX_UNROLLED_CANDIDATES:
        remaining = (
            f"slice(_candidates, {_MAX_UNROLLED_CANDIDATES + 1}, {max_candidates})"
        )
        parts.append(f"transform({remaining}, _c -> {build_squared_distance('_c')})")
    # Each part is referenced twice, so subexpression elimination computes it once in its own method.
    # The JVM would not JIT-compile one huge method, and interpreting it is many times slower.
    minima = ", ".join(f"array_min({part})" for part in parts)
    return [
        f"concat({', '.join(parts)}) AS _squares",
        f"least({minima}, NULL) AS _least",
    ]


def _candidates_sql(models: Sequence[Model], rank: int) -> tuple[str, int]:
    """Return SQL for a point's candidate indices into all centers, and the maximum list size."""
    centers = np.concatenate([model.centers for model in models])
    n_grid_lines = min(64, math.ceil(3 * math.sqrt(max(model.k for model in models))))
    x_bins, y_bins = (AxisBins(values, n_grid_lines) for values in centers.T)
    offsets = accumulate((model.k for model in models), initial=0)
    cell_candidates = [
        (candidates + offset).tolist()
        for model, offset in zip(models, offsets)
        for candidates in find_cell_candidates(model.centers, x_bins, y_bins, rank)
    ]

    def build_bin_lookup(column: str, bins: AxisBins) -> str:
        step = f"double(floor({column} * {1 / bins.step}d)) - {bins.first_step}d"
        step_to_bin = array_sql(bins.strip_of_step.tolist(), "int")
        return f"{step_to_bin}[int(least(greatest({step}, 0d), {N_STEPS}d))]"

    cell_idx = f"(_model * {x_bins.count} + {build_bin_lookup('x_norm', x_bins)}) * {y_bins.count} + {build_bin_lookup('y_norm', y_bins)}"
    return f"{array_sql(cell_candidates, 'array<int>')}[{cell_idx}]", max(
        map(len, cell_candidates)
    )
