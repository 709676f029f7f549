"""Store tables partitioned by UTC arrival day."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date

from strayfinder.functions.times import utc_date
from strayfinder.sources.store import Transaction

# A daily table with more parts than this is compacted into one part on read.
MAX_DAY_PARTS = 32


def arrival_day() -> Column:
    """Return the UTC date of ``arrived_at`` as days since the Unix epoch."""
    return unix_date(utc_date("arrived_at"))


def collect_arrival_days(messages: DataFrame) -> set[int]:
    """Collect the distinct arrival days of the messages."""
    return {day for (day,) in messages.select(arrival_day()).distinct().collect()}


class DailyTables:
    """One table per day, named ``<prefix>/<epoch day>``."""

    def __init__(self, txn: Transaction, prefix: str) -> None:
        self._draft = txn
        self._prefix = prefix

    @property
    def days(self) -> set[int]:
        """The epoch days that have rows."""
        split_names = (table.partition("/") for table in self._draft.tables)
        return {int(day) for prefix, _, day in split_names if prefix == self._prefix}

    def append(self, messages: DataFrame) -> None:
        """Append each row to the table for its ``arrived_at`` day."""
        self._draft.append_each(self._prefix, messages, arrival_day())

    def read(self, days: Iterable[int]) -> DataFrame:
        """Union the tables for the given days, which must be a non-empty subset of :attr:`days`."""
        return reduce(
            DataFrame.union, (self._read(f"{self._prefix}/{day}") for day in days)
        )

    def drop(self, days: Iterable[int]) -> None:
        """Drop the given days' tables from the next store version."""
        self._draft.clear(*(f"{self._prefix}/{day}" for day in days))

    def _read(self, table: str) -> DataFrame:
        df = self._draft.read(table)
        if len(self._draft.labels(table)) > MAX_DAY_PARTS:
            return self._draft.replace(table, df)
        return df
