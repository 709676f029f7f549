"""Skew-aware joins between rows and their per-group summary, for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Maximum size of a broadcast table, as estimated by `_estimate_row_bytes`.
BROADCAST_BYTES = 32 << 20

# Groups with more rows than this are hot keys, which should not be shuffled to a single task.
HOT_GROUP_ROWS = 250_000


class GroupSummary:
    """A precomputed table with one row per group, where ``size`` names the row count column.

    The table's size is estimated once. Small tables use a broadcast join. Larger tables use a
    shuffle join, except for the few hot keys, whose summary rows are broadcast to avoid a skewed
    shuffle. Join keys are compared with null-safe equality.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], size: str = "n") -> None:
        self.table = table
        self._keys = list(keys)
        row_bytes = _estimate_row_bytes(table)
        agg_exprs = [F.sum(row_bytes), F.max(row_bytes), F.sum(size), F.max(size)]
        n_bytes, max_row_bytes, n_rows, max_group_rows = (
            value or 0 for value in table.agg(*agg_exprs).collect()[0]
        )
        self.is_empty = n_bytes == 0
        self._is_small = n_bytes <= BROADCAST_BYTES
        # At most BROADCAST_BYTES / max_row_bytes groups can exceed this threshold.
        skew_threshold = max(HOT_GROUP_ROWS, n_rows * max_row_bytes / BROADCAST_BYTES)
        self._hot = (
            table.filter(col(size) > skew_threshold)
            if max_group_rows > skew_threshold
            else None
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join ``df`` to the summary on the group keys, adding the summary's columns."""
        if self._is_small:
            return self._join(df, broadcast(self.table))
        if self._hot is None:
            return self._join(df, self.table)
        hot_groups = broadcast(self._hot)
        non_hot_joined = self._join(self._join(df, hot_groups, "left_anti"), self.table)
        return non_hot_joined.unionByName(self._join(df, hot_groups))

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` with no matching group in the summary (left anti join)."""
        if self._is_small:
            return self._join(df, broadcast(self.table), "left_anti")
        if self._hot is not None:
            df = self._join(df, broadcast(self._hot), "left_anti")
        return self._join(df, self.table, "left_anti")

    def _join(self, df: DataFrame, summary: DataFrame, how: str = "inner") -> DataFrame:
        aliases = {key: f"_group_{key}" for key in self._keys}
        join_conditions = [
            col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
        ]
        return df.join(summary.withColumnsRenamed(aliases), join_conditions, how).drop(
            *aliases.values()
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in a hash table, in bytes. Array elements count as small structs."""
    size = lit(32 + 8 * len(table.columns))
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += 32 * coalesce(array_size(field.name), lit(0))
    return size
