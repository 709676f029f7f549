"""Numeric column expressions for point coordinates."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. A range predicate allows pushdown."""
    value = _to_column(value)
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: Sequence[Column | str]) -> Column:
    """Return true if every value is finite, otherwise false or null."""
    return reduce(and_, map(is_finite, values))


def squared_distance(a: Sequence[Column | str], b: Sequence[Column | str]) -> Column:
    """Return the squared Euclidean distance between two points, given one column per axis."""
    differences = [_to_column(p) - _to_column(q) for p, q in zip(a, b, strict=True)]
    return reduce(add, (difference * difference for difference in differences))


def euclidean_distance(a: Sequence[Column | str], b: Sequence[Column | str]) -> Column:
    """Return the Euclidean distance between two points, given one column per axis."""
    return sqrt(squared_distance(a, b))


def min_max_scale(value: Column | str, low: float, high: float) -> Column:
    """Map ``low`` to 0 and ``high`` to 1, without clipping. A constant axis maps to 0."""
    if low == high:
        return lit(0.0)
    if math.isinf(high - low):
        return (_to_column(value) / 2 - low / 2) / (high / 2 - low / 2)
    return (_to_column(value) - low) / (high - low)


def min_max_unscale(value: Column | str, low: float, high: float) -> Column:
    """Invert :func:`min_max_scale`."""
    if math.isinf(high - low):
        return (_to_column(value) * (high / 2 - low / 2) + low / 2) * 2
    return _to_column(value) * (high - low) + low


def grid_bin(scaled_value: Column | str, bins: int) -> Column:
    """Return a scaled value's zero-based bin index. Values outside [0, 1] go to the edge bins."""
    return least(greatest(_to_column(scaled_value) * bins, lit(0)), lit(bins - 1)).cast(
        "int"
    )


def uniform_hash(values: Sequence[Column | str], seed: int) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *values), 11) / float(2**53)
