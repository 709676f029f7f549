"""Tests that each CLI command writes its operator's result to a new directory."""

from __future__ import annotations

from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from strayfinder.llm.cli import main
from strayfinder.llm.queries import PSEUDONYM_KEY_SETTING
from tests.llm.samples import make_text

# The email address here and the secret key below are dummy test values.
TEXTS = [make_text(0, 60), make_text(0, 60), f"{make_text(2, 60)} jo@example.com", None]


@pytest.fixture
def run(spark, tmp_path):
    """A function that runs a command on ``TEXTS`` and returns its output path and sorted rows."""
    docs = pa.table(
        {"doc_id": range(len(TEXTS)), "text": TEXTS, "lang": ["xx"] * len(TEXTS)}
    )
    pq.write_table(docs, tmp_path / "docs")
    pq.write_table(
        pa.table({"item_id": [1], "text": [make_text(2, 60)]}), tmp_path / "items"
    )
    output_dirs = (tmp_path / f"out{i}" for i in count())

    def run_command(command, *options, source=tmp_path / "docs", output=None):
        output = output or next(output_dirs)
        main([command, *map(str, (source, output, *options))])
        return output, sorted(spark.read.parquet(str(output)).collect())

    return run_command


@pytest.mark.parametrize(
    "command, describe, expected",
    [
        ("dedup-lines", lambda row: row.doc_id, [0, 2, 3]),
        ("dedup-near", lambda row: row.doc_id, [0, 2, 3]),
        ("dedup-substrings", lambda row: bool(row.kept), [True, False, True, False]),
        ("languages", lambda row: row.lang_pred, ["xx", "xx", "xx", "und"]),
        ("perplexity", lambda row: row.n_known, [61, 61, 62, 1]),
        ("fingerprint", lambda row: len(row.fingerprint), [128] * 4),
    ],
)
def test_command_writes_expected_output(run, command, describe, expected):
    assert list(map(describe, run(command)[1])) == expected


def test_commands_read_target_and_benchmark_tables(run, tmp_path):
    items_path = tmp_path / "items"
    assert len(run("select", "--target", items_path, "--k", 1)[1]) == 1
    assert [
        row.doc_id for row in run("decontaminate", "--benchmark", items_path)[1]
    ] == [0, 1, 3]
    assert (
        run("decontaminate", "--benchmark", items_path, "--cut")[1][2].text
        == " jo@example.com"
    )


def test_pack_writes_token_ids(run):
    _, sequences = run("pack", "--tokens", 64)
    assert all(len(row.ids) // 4 == sum(row.lengths) <= 64 for row in sequences)
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {0, 1, 2, 3}


def test_pseudonymize_requires_key_and_output_is_not_overwritten(run, spark):
    with pytest.raises(SystemExit, match="secret key"):
        run("pseudonymize")
    spark.conf.set(PSEUDONYM_KEY_SETTING, "test key")
    try:
        pseudonymized_dir, rows = run("pseudonymize")
        assert "jo@example" not in rows[2].text
        with pytest.raises(AnalysisException, match="exists"):
            run("fingerprint", output=pseudonymized_dir)
        assert [
            row.text for row in run("restore", source=pseudonymized_dir)[1]
        ] == TEXTS
    finally:
        spark.conf.unset(PSEUDONYM_KEY_SETTING)
