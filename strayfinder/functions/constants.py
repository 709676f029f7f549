"""Constant arrays and small lookup tables embedded in expressions as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, map_from_arrays, try_element_at

from strayfinder.model import MAX_CENTERS


def array_sql(values: Sequence, element_type: str) -> str:
    """Return SQL for a constant numeric array, planned as one literal regardless of length."""
    values_json = json.dumps(list(values), separators=(",", ":"))
    return f"from_json('{values_json}', 'array<{element_type}>')"


def lookup_by_cluster(
    values: Mapping[int, float], cluster_col: Column | str = "cluster_no"
) -> Column:
    """Look up the value for each row's cluster, returning null if there is none."""
    if all(0 <= cluster_no < MAX_CENTERS for cluster_no in values):
        dense_values = [
            values.get(cluster_no) for cluster_no in range(max(values, default=0) + 1)
        ]
        return get(expr(array_sql(dense_values, "double")), cluster_col)
    keys = expr(array_sql(list(values), "int"))
    lookup_map = map_from_arrays(keys, expr(array_sql(list(values.values()), "double")))
    return try_element_at(lookup_map, cluster_col)
