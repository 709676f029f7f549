"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne su ta ri vo pe du ga zi é ñu".split()

# Nulls, blanks, duplicate rows and a duplicate id, which can be appended to any corpus.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "!?! ..."),
    (None, "a row that has no id at all"),
    (None, None),
    (9005, "one of two rows that are the same in every column"),
    (9005, "one of two rows that are the same in every column"),
    (9006, "an id that is used twice"),
    (9006, "with 二つの texts\x00 and a NUL 🙂"),
]

# Names that collide with the operators' temporary columns, and some that need quoting.
EDGE_CASE_COLUMNS = [
    "rank",
    "variant",
    "Digest",
    "node",
    "line",
    "key",
    "copy",
    "_0",
    "a.b",
    "c`d",
]


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(seed: int, count: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables))


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``(id, text)`` rows, with at most three partitions."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def with_edge_case_columns(docs: DataFrame) -> DataFrame:
    extra_exprs = ["'mine'"] * (len(EDGE_CASE_COLUMNS) - 1) + ["CAST(NULL AS string)"]
    return docs.selectExpr("*", *extra_exprs).toDF(*docs.columns, *EDGE_CASE_COLUMNS)


def assert_edge_case_columns_preserved(rows: list) -> None:
    expected = ["mine"] * (len(EDGE_CASE_COLUMNS) - 1) + [None]
    assert rows and all(
        [row[name] for name in EDGE_CASE_COLUMNS] == expected for row in rows
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def place(doc_id: int | None) -> float:
    """Return the sort key for a document id, with nulls last."""
    return float("inf") if doc_id is None else doc_id
