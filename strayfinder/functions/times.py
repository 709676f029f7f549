"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor the timestamp to a multiple of ``period_micros``, returning epoch microseconds."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to its UTC hour."""
    return timestamp_micros(period_start(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        (period_start(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )
