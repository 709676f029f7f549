"""Scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from strayfinder.sources.files import HadoopDirectory

_TEMP_DIRS: dict[str, str] = {}
_TEMP_DIRS_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset. It then gets a temporary folder, which goes
    with all its content when the application ends. The session's settings are not touched.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    with _TEMP_DIRS_LOCK:
        if sc.applicationId not in _TEMP_DIRS:
            path = Path(tempfile.gettempdir(), f"strayfinder-{uuid.uuid4().hex}")
            HadoopDirectory(spark, f"file:{path}").create_temporary()
            _TEMP_DIRS[sc.applicationId] = f"file:{path}"
    return _TEMP_DIRS[sc.applicationId]


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/strayfinder/{app_id}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> HadoopDirectory:
    """Create a scratch directory that is deleted on application exit."""
    scratch_dir = HadoopDirectory(spark, fresh_folder(spark, "scratch"))
    scratch_dir.create_temporary()
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path inside a new directory from :func:`create_scratch_dir`."""
    return f"{create_scratch_dir(spark).path}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared directory, truncating its lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
