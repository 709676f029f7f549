"""A file stream source with exactly-once micro-batch commits to a table store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from strayfinder.functions.times import MICROS_PER_WEEK, period_start, utc_date
from strayfinder.operators.scaling import filter_finite_points
from strayfinder.sources.scratch import cached
from strayfinder.sources.store import Transaction, TableStore
from strayfinder.sources.tables import SCHEMAS
from strayfinder.streaming.days import DailyTables, collect_arrival_days

_POLL_SECONDS = 5

# Set on the micro-batch session so that small batches are cached and written in few partitions.
_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

BatchWriter = Callable[[DataFrame, Transaction], object]


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a landing directory.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps running; without one, it
    processes the available files and stops. ``max_files`` limits the files per micro-batch.
    """

    inbox: str
    interval: str | None = None
    max_files: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the directory as a stream using the declared schema of ``table``."""
        options = {"maxFilesPerTrigger": self.max_files} if self.max_files else {}
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(self.inbox)
        )

    def points(self, spark: SparkSession) -> DataFrame:
        """Stream the messages with finite coordinates, including duplicates."""
        return filter_finite_points(self.read(spark, "point_stream"))

    def start_once_each(
        self, messages: DataFrame, output: str, process_batch: BatchWriter
    ) -> StreamingQuery:
        """Like :meth:`start`, but deduplicate by ``message_id`` before calling ``process_batch``.

        Duplicates share the same ``arrived_at``, so seen ids are partitioned by arrival day and
        committed with the batch, and each batch reads only the days it touches. Deduplication is
        exact for arbitrarily late data and uses no Spark state store. Filter first if possible,
        to store fewer ids.
        """

        def deduplicate_and_process(batch: DataFrame, txn: Transaction) -> None:
            seen_ids = DailyTables(txn, "seen")
            new_messages = batch.dropDuplicates(["message_id"])
            if seen_ids.days and (days := seen_ids.days & collect_arrival_days(batch)):
                new_messages = new_messages.join(
                    seen_ids.read(days).select("message_id"), "message_id", "left_anti"
                )
            batch.sparkSession.conf.set(_COALESCE_CACHED_CONF, "true")
            with cached(new_messages):
                process_batch(new_messages, txn)
                seen_ids.append(new_messages.select("message_id", "arrived_at"))

        return self.start(messages, output, deduplicate_and_process)

    def start(
        self, stream: DataFrame, output: str, process_batch: BatchWriter
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch in a transaction on the store at ``output``.

        The batch id is committed with the tables, so a batch replayed after a restart is skipped.
        """
        store = TableStore(stream.sparkSession, output)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            last_batch_id = store.latest().notes.get("batch_id", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint in {output} is older than its tables"
                )
            if batch_id > last_batch_id:
                with store.commit() as txn:
                    process_batch(batch, txn)
                    txn.notes["batch_id"] = batch_id

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{output}/_checkpoint")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def union_with_stored(txn: Transaction, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the matching columns of the stored table, if it exists."""
    if table not in txn.tables:
        return df
    return txn.read(table).select(*df.columns).unionByName(df)


def merge_by_week(
    txn: Transaction,
    table: str,
    df: DataFrame,
    time_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``df`` into the table's weekly partitions by ``time_col``, using ``merge_fn``.

    Only affected weeks are read and rewritten, so batch cost does not grow with the history.
    """
    week = utc_date(timestamp_micros(period_start(time_col, MICROS_PER_WEEK))).cast(
        "string"
    )
    txn.merge_parts(
        table, df, week, lambda stored, new: merge_fn(stored.unionByName(new))
    )
