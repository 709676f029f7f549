"""Per-group score statistics and the outlier threshold derived from them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from strayfinder.model import DEFAULT_N_SIGMA

MOMENT_COLUMNS = ("n", "score_mean", "score_stddev", "score_min", "score_max")

# Tolerances for floating-point error in a threshold, relative to the scores' range and magnitude.
_RANGE_TOLERANCE = 1e-13
_MAGNITUDE_TOLERANCE = 2.0**-49


def mean(column: str) -> Column:
    """Return the mean, clamped to [min, max] so that it is exact when all values are equal."""
    return expr(f"least(greatest(avg(`{column}`), min(`{column}`)), max(`{column}`))")


def stddev(column: str) -> Column:
    """Return the population standard deviation, which is exactly 0 when all values are equal."""
    return expr(f"if(min(`{column}`) = max(`{column}`), 0d, stddev_pop(`{column}`))")


def score_moments(score_col: str = "score") -> list[Column]:
    """Return the aggregate expressions for ``MOMENT_COLUMNS``."""
    agg_fns = [count, mean, stddev, F.min, F.max]
    return [
        agg_fn(score_col).alias(name) for agg_fn, name in zip(agg_fns, MOMENT_COLUMNS)
    ]


def sigma_threshold(n_sigma: float | str = DEFAULT_N_SIGMA) -> Column:
    """Return the mean plus ``n_sigma`` standard deviations, computed from ``MOMENT_COLUMNS``.

    ``n_sigma`` is a number or a column name. The maximum score equals the threshold when all
    scores are equal, or when one in ``n_sigma ** 2 + 1`` is higher and the rest are equal. To
    avoid flagging it, a threshold within floating-point tolerance of the maximum is snapped to it.
    """
    multiplier = f"`{n_sigma}`" if isinstance(n_sigma, str) else f"{float(n_sigma)}d"
    threshold = f"(score_mean + {multiplier} * score_stddev)"
    magnitude = "greatest(abs(score_min), abs(score_max))"
    tolerance = f"{_RANGE_TOLERANCE}d * (score_max - score_min) + {_MAGNITUDE_TOLERANCE}d * {magnitude}"
    return expr(
        f"if(abs({threshold} - score_max) <= {tolerance}, score_max, {threshold})"
    )


def compute_sigma_threshold(
    scores: np.ndarray, n_sigma: float = DEFAULT_N_SIGMA
) -> float:
    """Compute :func:`sigma_threshold` with NumPy for a group held in memory by a single task."""
    score_min, score_max = scores.min(), scores.max()
    threshold = (
        score_min + (scores - score_min).mean() + n_sigma * (scores - score_min).std()
    )
    tolerance = _RANGE_TOLERANCE * (score_max - score_min) + _MAGNITUDE_TOLERANCE * max(
        abs(score_min), abs(score_max)
    )
    return score_max if abs(threshold - score_max) <= tolerance else threshold


def is_outlier() -> Column:
    """Check whether ``score`` is strictly greater than ``threshold``."""
    return col("score") > col("threshold")


def is_alert() -> Column:
    """Check whether a new point is an outlier or belongs to a cluster with no baseline."""
    return coalesce(is_outlier(), lit(True))


def merge_moments(partial_moments: Column) -> Column:
    """Merge a short array of ``MOMENT_COLUMNS`` structs from disjoint groups; null if empty.

    Uses the pairwise update of Chan, Golub and LeVeque (1979), which is numerically stable when
    the variance is small relative to the mean.
    """

    def merge_pair(a: Column, b: Column) -> Column:
        n = a["n"] + b["n"]
        weight_a, weight_b = a["n"] / n, b["n"] / n
        delta = b["score_mean"] - a["score_mean"]
        within_variance = (
            weight_a * a["score_stddev"] ** 2 + weight_b * b["score_stddev"] ** 2
        )
        values = [
            n,
            a["score_mean"] + delta * weight_b,
            sqrt(within_variance + weight_a * weight_b * delta**2),
            least(a["score_min"], b["score_min"]),
            greatest(a["score_max"], b["score_max"]),
        ]
        merged = struct(
            *(value.alias(name) for value, name in zip(values, MOMENT_COLUMNS))
        )
        return when(a.isNull(), b).otherwise(merged)

    fields_ddl = ", ".join(
        f"{name}: {'bigint' if name == 'n' else 'double'}" for name in MOMENT_COLUMNS
    )
    return aggregate(
        partial_moments, lit(None).cast(f"struct<{fields_ddl}>"), merge_pair
    )
