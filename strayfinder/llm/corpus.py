"""Helpers for reading corpus tables, building document keys and adding result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    named_struct,
    octet_length,
    sha2,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from strayfinder.llm.batches import CHUNK_BYTES, chunk_slices
from strayfinder.sources.tables import table_path

_NULL_ID_RANK = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def rank() -> Column:
    """Return a document's sort key in the corpus: its id, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))


def text_digest() -> Column:
    """Return a 128-bit content hash that identifies the text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {"rank": rank(), "variant": xxhash64(text_or_empty())}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    schema: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch as a plain sequence of columns."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _release_memory_after(
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in work(batches)
        )

    return rows.mapInArrow(map_partition, schema)


def chunked_udf(
    work: Callable[..., pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``work`` on chunks of its inputs. The first input is text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [work(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(
            apply_in_chunks(*batch.flatten()) for batch in batches
        )

    udf = arrow_udf(process_batches, return_type)

    def call_udf(*inputs: Column | str) -> Column:
        fields = (
            arg for i, value in enumerate(inputs) for arg in (lit(f"_{i}"), value)
        )
        return udf(named_struct(*fields))

    return call_udf


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield the results, then release unused Arrow memory that an idle worker would retain."""
    yield from results
    pa.default_memory_pool().release_unused()


def add_batch_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Sequence],
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns that ``compute`` derives from chunks of the inputs. The first input is text.

    Only the input columns are serialized to Python, and no shuffle is needed.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_struct(*chunks: pa.Array) -> pa.Array:
        return pa.record_batch(
            list(compute(*chunks)), schema=arrow_schema
        ).to_struct_array()

    struct_col = chunked_udf(compute_struct, StructType.fromDDL(schema))(*inputs)
    # The generator blocks predicate pushdown, which would evaluate the UDF a second time.
    return docs.select(
        *_passthrough_columns(docs, arrow_schema.names).values(),
        inline(array(struct_col)),
    )


def attach(
    docs: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join ``results`` to the documents on ``join_keys``.

    Results grow with the corpus, so they are never broadcast. Adaptive execution handles key skew.
    """
    new_cols = [name for name in results.columns if name not in join_keys]
    passthrough = _passthrough_columns(docs, new_cols)
    aliased = {f"_{i}": column for i, column in enumerate(passthrough.values())}
    joined = docs.select(*alias_columns(aliased), *alias_columns(join_keys)).join(
        results.hint("merge"), list(join_keys), "left"
    )
    return joined.select(*aliased, *new_cols).toDF(*passthrough, *new_cols)


def _passthrough_columns(docs: DataFrame, replaced: Iterable[str]) -> dict[str, Column]:
    excluded = {name.lower() for name in replaced}
    return {
        name: col("`{}`".format(name.replace("`", "``")))
        for name in docs.columns
        if name.lower() not in excluded
    }


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or edits text, returning only the input columns.

    Columns other than ``doc_id`` and ``text`` get temporary names, so the transform's intermediate
    columns cannot overwrite them.
    """
    temp_names = [
        name if name.lower() in ("doc_id", "text") else f"_other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)
