"""Tests for atomic commits of job outputs and scratch storage in the shared directory."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from strayfinder.model import Bounds, Model
from strayfinder.sources.files import HadoopDirectory, CommitLog
from strayfinder.sources.models import load_model, load_models, save_model
from strayfinder.sources.scratch import materialize, get_shared_dir
from strayfinder.sources.store import TableStore, Snapshot
from strayfinder.sources.tables import collect_at_most, create_local_df
from tests.helpers import crash_at_commit


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_commit_leaves_all_tables_unchanged(spark, output):
    store = TableStore(spark, output)
    with store.commit() as txn:
        txn.replace("a", spark.range(2))
    with crash_at_commit(), store.commit() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
    assert ids(store.read("a")) == [0, 1]
    with pytest.raises(LookupError):
        store.read("b")


def test_replace_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    store = TableStore(spark, str(tmp_path))
    with store.commit() as txn:
        before = txn.replace("a", spark.range(2))
    with store.commit() as txn:
        txn.replace("a", spark.range(5, 7))
    assert (ids(before), ids(store.read("a"))) == ([0, 1], [5, 6])
    assert (tmp_path / "notes.txt").exists()


def test_concurrent_write_conflict_fails_later_commit(spark, output):
    store = TableStore(spark, output)
    with pytest.raises(FileExistsError), store.commit() as slow_txn:
        slow_txn.notes["by"] = "slower"
        with store.commit() as fast_txn:
            fast_txn.notes["by"] = "quicker"
    assert store.latest().notes == {"by": "quicker"}


def test_route_writes_matching_rows_and_columns_to_each_table(spark, output):
    df = spark.range(5).withColumn("twice", col("id") * 2)
    columns_by_table = {"low": ["id"], "high": ["id", "twice"], "unused": ["twice"]}
    with TableStore(spark, output).commit() as txn:
        written = txn.route(
            df, when(col("id") < 4, "low").otherwise("high"), columns_by_table
        )
    assert {name: table.columns for name, table in written.items()} == columns_by_table
    assert [written[name].count() for name in columns_by_table] == [4, 1, 0]


def test_upsert_matches_null_keys(spark, output):
    store = TableStore(spark, output)
    for rows in ([(None, 1), ("a", 1)], [(None, 2), ("b", 2)]):
        with store.commit() as txn:
            txn.upsert("t", create_local_df(spark, rows, "key string, n int"), ["key"])
    assert sorted(store.read("t").collect(), key=str) == [("a", 1), ("b", 2), (None, 2)]


def test_upsert_rewrites_only_affected_buckets(spark, output):
    store = TableStore(spark, output)
    sum_expr = F.sum("n").alias("n")
    paths = []
    for df in (spark.range(200), spark.range(1)):
        with store.commit() as txn:
            txn.upsert("t", df.withColumn("n", lit(1).cast("long")), ["id"], sum_expr)
        paths.append(set(store.latest().paths("t")))
    assert len(paths[0]) == len(paths[1]) > 1 and len(paths[1] - paths[0]) == 1
    assert sorted(store.read("t").collect()) == [
        (0, 2),
        *((row_id, 1) for row_id in range(1, 200)),
    ]


def test_commit_metadata_size_does_not_grow_with_appends(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    mock_df = Mock(schema=spark.range(0).schema)
    with patch.object(Snapshot, "read"):
        for _ in range(200):
            with store.commit() as txn:
                txn.append("t", mock_df)
    sizes = [
        file.stat().st_size for file in sorted((tmp_path / "_versions").glob("*.json"))
    ]
    assert sizes[199] < 1.05 * sizes[1]
    assert len(set(store.latest().paths("t"))) == 200
    with store.commit() as txn:
        txn.drop_parts("t", lambda label: int(label) > 3)
    assert list(map(int, store.latest().labels("t"))) == [1, 2, 3]


def test_commit_log_finds_latest_entry(spark, output):
    commit_log = CommitLog(spark, output)
    for entry_no in range(1, 12):
        assert commit_log.last_no() == entry_no - 1
        commit_log.write(entry_no, [entry_no / 3])
    assert commit_log.read(commit_log.last_no()) == [11 / 3]


def test_save_model_round_trips_and_upserts_by_name(spark, output):
    bounds = Bounds((-1.0, 0.1), (2.0, 0.1))
    model = Model(
        "main",
        bounds,
        [(0.1, 0.2), (1 / 3, 4.0)],
        (3, 8),
        {8: 0.5},
        {8: 40},
        deployed_at=7,
    )
    for model_to_save in (
        replace(model, centers=np.zeros((2, 2))),
        replace(model, name="other"),
        model,
    ):
        with TableStore(spark, output).commit() as txn:
            save_model(spark, txn, model_to_save)
    main_model, other_model = load_models(spark, output)
    np.testing.assert_equal(vars(main_model), vars(model))
    assert other_model.name == "other"


def test_missing_model_error_includes_model_name(spark, odd):
    with pytest.raises(LookupError, match="no model named nightly"):
        load_model(spark, odd, "nightly")


def test_collect_at_most_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_materialize_writes_to_shared_directory(spark):
    df = materialize(spark.range(3))
    assert ids(df) == [0, 1, 2]
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file for file in df.inputFiles()
    )


def test_existing_directory_is_never_treated_as_temporary(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopDirectory(spark, str(tmp_path)).create_temporary()
    with pytest.raises(PermissionError):
        HadoopDirectory(spark, str(tmp_path)).remove_temporary()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
