"""Versioned job output: plain Parquet or text tables with atomic multi-table commits.

Spark writes every change to a new subdirectory. A JSON manifest under ``_versions`` then lists the
subdirectories that make up each table, and readers use the latest manifest. If a job stops before
committing, the previous version stays current. Nothing is deleted, so old versions stay readable.
An append records only its own subdirectory and a pointer to the previous version, so manifest
size stays constant however long a stream runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from strayfinder.sources.files import HadoopDirectory, CommitLog

# Number of hash buckets used to partition upserted tables by key.
UPSERT_BUCKETS = 16


class TableStore:
    """Versioned tables under ``root``. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._versions = _versions(spark, self._root)

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been committed."""
        version_no, manifest = self._newest()
        return Snapshot(self._spark, self._root, version_no, **manifest)

    def read(self, table: str) -> DataFrame:
        """Read the table from the latest snapshot. Later commits do not affect the result."""
        return self.latest().read(table)

    @contextmanager
    def commit(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an exception."""
        version_no, manifest = self._newest()
        txn = Transaction(self._spark, self._root, version_no + 1, **manifest)
        yield txn
        self._versions.write(txn.version_no, {"tables": txn.tables, "notes": txn.notes})

    def _newest(self) -> tuple[int, dict[str, Any]]:
        version_no = self._versions.last_no()
        empty_manifest = {"tables": {}, "notes": {}}
        return version_no, (
            self._versions.read(version_no) if version_no else empty_manifest
        )


class Snapshot:
    """One store version. Each table is a set of labelled partitions; ``notes`` is job metadata."""

    def __init__(
        self, spark: SparkSession, root: str, version_no: int, tables: dict, notes: dict
    ) -> None:
        self._spark = spark
        self._root = root
        self.version_no = version_no
        self.tables = tables
        self.notes = notes

    def labels(self, table: str) -> list[str]:
        """Return the sorted partition labels, or an empty list if the table does not exist."""
        return sorted(self._parts(table)) if table in self.tables else []

    def paths(self, table: str, labels: Sequence[str] | None = None) -> list[str]:
        """Return the table's data directories, optionally limited to the given partitions."""
        if table not in self.tables:
            raise LookupError(f"{self._root} has no table {table!r}")
        partitions = self.tables[table]["parts"]
        if labels is None or not partitions.keys() >= set(labels):
            partitions = self._parts(table)
        return [
            f"{self._root}/{partitions[label]}"
            for label in (partitions if labels is None else labels)
        ]

    def read(self, table: str, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        paths = self.paths(table, labels)
        schema = StructType.fromJson(self.tables[table]["schema"])
        reader = self._spark.read.schema(schema).format(self.tables[table]["format"])
        # Recursive lookup disables partition discovery, so directory names don't become columns.
        return reader.option("recursiveFileLookup", True).load(paths)

    def _parts(self, table: str) -> dict[str, str]:
        """Map partition labels to directories, including those inherited from earlier versions."""
        entries = [self.tables[table]]
        commit_log = _versions(self._spark, self._root)
        while "earlier" in entries[-1]:
            entries.append(commit_log.read(entries[-1]["earlier"])["tables"][table])
        return {
            label: path
            for entry in reversed(entries)
            for label, path in entry["parts"].items()
        }


class Transaction(Snapshot):
    """An uncommitted version. Reads include the transaction's own writes."""

    def __init__(
        self, spark: SparkSession, root: str, version_no: int, tables: dict, notes: dict
    ) -> None:
        super().__init__(spark, root, version_no, dict(tables), notes)
        self._committed = tables

    def append(
        self,
        table: str,
        df: DataFrame,
        label: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Add a partition, replacing any with the same label, and return the written rows."""
        label = label or self._own_label
        path = self._new_folder(table)
        df.write.format(file_format).save(f"{self._root}/{path}")
        self._register(table, df.schema, {label: path}, file_format)
        return self.read(table, [label])

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table and return the written rows."""
        self.clear(table)
        return self.append(table, df, file_format=file_format)

    def clear(self, *tables: str) -> None:
        """Remove the tables from this version without deleting their data files."""
        for table in tables:
            self.tables.pop(table, None)

    def merge_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge ``df`` into the affected partitions using ``merge_fn(existing_df, df)``.

        Other partitions are neither read nor written. ``partition_expr`` must have low cardinality.
        """
        affected_labels = {
            value for (value,) in df.select(partition_expr).distinct().collect()
        }
        existing_labels = sorted(affected_labels.intersection(self.labels(table)))
        existing_df = (
            self.read(table, existing_labels) if existing_labels else df.limit(0)
        )
        self.replace_parts(
            table,
            merge_fn(existing_df, df),
            partition_expr,
            affected_labels.__contains__,
        )

    def upsert(
        self, table: str, df: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> None:
        """Upsert ``df`` into the table, matching on ``keys`` with null-safe equality.

        If ``agg_exprs`` are given, matching rows are aggregated instead of replaced. Keys are
        hashed into buckets, and only the affected buckets are rewritten.
        """

        def merge_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if agg_exprs:
                return (
                    existing_df.unionByName(updates_df).groupBy(*keys).agg(*agg_exprs)
                )
            join_condition = [
                col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
            ]
            unmatched_df = existing_df.alias("stored").join(
                updates_df.alias("new"), join_condition, "left_anti"
            )
            return unmatched_df.unionByName(updates_df)

        bucket = pmod(xxhash64(*keys), lit(UPSERT_BUCKETS)).cast("string")
        self.merge_parts(table, df, bucket, merge_rows)

    def append_each(self, prefix: str, df: DataFrame, suffix: Column) -> None:
        """Append each row to the table ``<prefix>/<suffix>``, evaluating ``suffix`` per row."""
        for name, path in self._write_parts(
            prefix, df.withColumn("part", suffix)
        ).items():
            self._register(f"{prefix}/{name}", df.schema, {self._own_label: path})

    def route(
        self, df: DataFrame, destination: Column, tables: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``destination``, in a single pass over ``df``.

        ``tables`` maps table names to their columns. Returns the rows written to each table.
        """
        tables_by_column: dict[str, list[str]] = {}
        for table, columns in tables.items():
            for column in columns:
                tables_by_column.setdefault(column, []).append(table)
        masked_columns = [
            when(col("part").isin(names), col(c)).alias(c)
            for c, names in tables_by_column.items()
        ]
        routed_df = df.withColumn("part", destination).select("part", *masked_columns)
        paths_by_table = self._write_parts("-".join(tables), routed_df)
        written_dfs = {}
        for table, columns in tables.items():
            partitions = (
                {self._own_label: paths_by_table[table]}
                if table in paths_by_table
                else {}
            )
            self._register(table, df.select(*columns).schema, partitions)
            written_dfs[table] = self.read(table, list(partitions))
        return written_dfs

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        predicate: Callable[[str], bool],
    ) -> None:
        """Drop partitions whose label matches ``predicate``; add ``df`` by ``partition_expr``."""
        partitions = self._write_parts(table, df.withColumn("part", partition_expr))
        self.drop_parts(table, predicate)
        self._register(table, df.schema, partitions)

    def drop_parts(self, table: str, predicate: Callable[[str], bool]) -> None:
        """Remove partitions whose label matches ``predicate`` from this version."""
        if table in self.tables:
            retained_partitions = {
                label: path
                for label, path in self._parts(table).items()
                if not predicate(label)
            }
            self.tables[table] = self.tables[table] | {"parts": retained_partitions}
            self.tables[table].pop("earlier", None)

    @property
    def _own_label(self) -> str:
        return f"{self.version_no:08d}"

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self._own_label}-{uuid.uuid4().hex[:12]}"

    def _write_parts(self, name: str, df: DataFrame) -> dict[str, str]:
        path = self._new_folder(name)
        df.write.partitionBy("part").parquet(f"{self._root}/{path}")
        entries = HadoopDirectory(self._spark, f"{self._root}/{path}").names()
        return {entry.removeprefix("part="): f"{path}/{entry}" for entry in entries}

    def _register(
        self,
        table: str,
        schema: StructType,
        partitions: dict[str, str],
        file_format: str = "parquet",
    ) -> None:
        entry = self.tables.get(table, {"parts": {}})
        if entry is self._committed.get(table) and self._own_label in partitions:
            entry = {"parts": {}, "earlier": self.version_no - 1}
        metadata = {"format": file_format, "schema": schema.jsonValue()}
        self.tables[table] = entry | metadata | {"parts": entry["parts"] | partitions}


def _versions(spark: SparkSession, root: str) -> CommitLog:
    return CommitLog(spark, f"{root}/_versions")
