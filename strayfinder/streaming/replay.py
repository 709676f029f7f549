"""Replay an archived table through streaming jobs, for backfills and testing on historical data."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from strayfinder.sources.scratch import new_scratch_path
from strayfinder.streaming.feed import FileStreamSource, await_all


def replay(
    archive: DataFrame,
    time_col: str,
    *jobs: Callable[[FileStreamSource], StreamingQuery],
    n_chunks: int = 2,
) -> None:
    """Replay all rows unchanged, chunked into equal ranges of ``time_col``, which must not be null.

    After each chunk is written, the jobs resume from their checkpoints in the given order, as
    scheduled jobs would, and process the available files.
    """
    feed = FileStreamSource(new_scratch_path(archive.sparkSession))
    micros = unix_micros(time_col)
    min_micros, max_micros = (
        value or 0 for value in archive.agg(F.min(micros), F.max(micros)).collect()[0]
    )
    boundaries = {
        min_micros + (max_micros + 1 - min_micros) * i // n_chunks
        for i in range(n_chunks + 1)
    }
    for start, end in pairwise(
        timestamp_micros(lit(boundary)) for boundary in sorted(boundaries)
    ):
        chunk = archive.filter((col(time_col) >= start) & (col(time_col) < end))
        chunk.write.mode("append").parquet(feed.inbox)
        for job in jobs:
            await_all([job(feed)])
