"""Materialize corpus-sized intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strayfinder.sources.files import HadoopDirectory
from strayfinder.sources.scratch import create_scratch_dir

_ROW_GROUP_BYTES = 16 << 20
_INPUT_FILES_PER_SUMMARY_FILE = 16

# Config overrides applied while writing a table. Upstream shuffle files are cleaned up immediately,
# so an operator only needs disk space for its largest step rather than all steps combined. Arrow
# batches sent to Python are capped in bytes, since one row may hold a long text or a token payload.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def stage(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back, so that they survive executor loss."""
    return RollingTable().write(rows)


def stage_summary(summary: DataFrame) -> DataFrame:
    """:func:`stage` an aggregate that is much smaller than its input, coalesced to fewer files."""
    parallelism = summary.sparkSession.sparkContext.defaultParallelism
    n_files = len(summary.inputFiles()) // _INPUT_FILES_PER_SUMMARY_FILE
    return stage(summary.coalesce(max(n_files, parallelism)))


def join_summary(
    rows: DataFrame, summary: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing hot keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which holds for an aggregate only after it has been staged.
    """
    return rows.join(stage_summary(summary).hint("merge"), join_key, how)


class RollingTable:
    """A staged table that is rewritten repeatedly and retains only its latest version."""

    def __init__(self) -> None:
        self._folder: HadoopDirectory | None = None

    def write(self, rows: DataFrame) -> DataFrame:
        """:func:`stage` the rows, which may depend on the previous version, then delete that version."""
        spark = rows.sparkSession
        scratch_dir = create_scratch_dir(spark)
        original_conf = {key: spark.conf.get(key) for key in _STAGING_CONF}
        try:
            for key, value in _STAGING_CONF.items():
                spark.conf.set(key, value)
            writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.parquet(f"{scratch_dir.path}/data", compression="zstd")
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)
        if self._folder:
            self._folder.remove_temporary()
        self._folder = scratch_dir
        return spark.read.schema(rows.schema).parquet(f"{scratch_dir.path}/data")
