"""Operators for points whose coordinates are stored in a single array or vector column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    get,
    lit,
    when,
)

from strayfinder.functions.numeric import all_finite
from strayfinder.model import SCALED_AXES


def assemble_features(
    points: DataFrame,
    columns: Sequence[str] = SCALED_AXES,
    output_column: str = "features",
) -> DataFrame:
    """Add the coordinates as a dense feature vector for Spark ML estimators."""
    return points.withColumn(output_column, array_to_vector(array(*columns)))


def vector_invalid_reason(column: str, size: int) -> Column:
    """Return the reason an array is invalid, or null if it consists of ``size`` finite numbers."""
    # array_contains returns null if nothing matches and an element is null, so this catches both.
    has_no_nan_or_null = ~array_contains(column, math.nan)
    is_valid = has_no_nan_or_null & all_finite([array_min(column), array_max(column)])
    return (
        when(col(column).isNull(), "missing")
        .when(array_size(column) != size, "wrong_length")
        .when(~coalesce(is_valid, lit(False)), "not_finite")
    )


def unpack_vectors(
    df: DataFrame, column: str, size: int
) -> tuple[DataFrame, list[str]]:
    """Return valid rows with the array split into one column per element, and the new names."""
    element_columns = {f"{column}_{index}": get(column, index) for index in range(size)}
    valid_df = df.filter(vector_invalid_reason(column, size).isNull())
    return valid_df.withColumns(element_columns).drop(column), list(element_columns)
