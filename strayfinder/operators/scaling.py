"""Min-max scaling, for any number of axes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from strayfinder.functions.numeric import all_finite, min_max_unscale, min_max_scale
from strayfinder.model import AXES, SCALED_AXES, Bounds


def scaled_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the scaled columns added by :func:`minmax_normalize`."""
    return [f"{column}_norm" for column in columns]


def filter_finite_points(df: DataFrame, columns: Sequence[str] = AXES) -> DataFrame:
    """Keep rows whose coordinates are all finite, as required by the other operators."""
    return df.filter(all_finite(columns))


def column_bounds(df: DataFrame, columns: Sequence[str] = AXES) -> DataFrame:
    """Return one row with ``n_points``, ``n_skipped`` and each column's ``_min`` and ``_max``.

    A row with any null or non-finite coordinate is skipped on every axis.
    """
    is_valid = all_finite(columns)
    min_max_exprs = [
        agg_func(when(is_valid, col(column))).alias(f"{column}_{name}")
        for column in columns
        for name, agg_func in (("min", F.min), ("max", F.max))
    ]
    n_points = count_if(is_valid)
    return df.agg(
        n_points.alias("n_points"),
        (count("*") - n_points).alias("n_skipped"),
        *min_max_exprs,
    )


def compute_bounds(points: DataFrame, columns: Sequence[str] = AXES) -> Bounds:
    """Compute the bounds of finite points in one pass. All bounds are 0 for empty input."""
    min_max_row = points.agg(*map(F.min, columns), *map(F.max, columns)).collect()[0]
    values = tuple(float(value or 0) for value in min_max_row)
    return Bounds(values[: len(columns)], values[len(columns) :])


def minmax_normalize(
    points: DataFrame, bounds: Bounds | None = None, columns: Sequence[str] = AXES
) -> DataFrame:
    """Add a scaled ``<column>_norm`` for each axis. ``bounds`` defaults to the input's bounds."""
    bounds = bounds or compute_bounds(points, columns)
    scaled_exprs = map(min_max_scale, columns, bounds.lows, bounds.highs)
    return points.withColumns(
        dict(zip(scaled_column_names(columns), scaled_exprs, strict=True))
    )


def minmax_denormalize(
    df: DataFrame,
    bounds: Bounds,
    columns: Sequence[str] = SCALED_AXES,
    output_columns: Sequence[str] = AXES,
) -> DataFrame:
    """Convert the scaled ``columns`` back to original units and add them as ``output_columns``."""
    unscaled_exprs = map(min_max_unscale, columns, bounds.lows, bounds.highs)
    return df.withColumns(dict(zip(output_columns, unscaled_exprs, strict=True)))
