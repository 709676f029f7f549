"""Deduplicate blocks of lines across documents, keeping the copy in the earliest document.

Each document containing a rare line is paired only with the first document containing it, so the
number of candidate pairs grows linearly, not quadratically. Each pair is aligned by patience diff.
A frequent line does not indicate which documents overlap, so each later copy is a standalone block.

A line below the minimum block size is matched with its neighbours, using the shortest blocks that
start or end at it. These blocks likewise yield candidate pairs if rare, and are removed if frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strayfinder.llm.batches import sizes_to_offsets, flatten_lists, segment_ids
from strayfinder.llm.corpus import (
    attach,
    document_key,
    apply_preserving_columns,
    map_batches,
    alias_columns,
    text_or_empty,
)
from strayfinder.llm.patience import find_common_blocks
from strayfinder.llm.staging import join_summary, stage, stage_summary
from strayfinder.llm.words import GOLDEN_GAMMA

RARE_LINE_MAX_DOCS = 32
MIN_BLOCK_BYTES = 16

_DOC_KEY_COLUMNS = ["rank", "variant"]
_TRIM_CHARS = " \t\r"


def remove_duplicate_blocks(
    docs: DataFrame,
    min_block_bytes: int = MIN_BLOCK_BYTES,
    rare_documents: int = RARE_LINE_MAX_DOCS,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add their 0-based line numbers as ``removed_lines``.

    Lines are split on LF and compared after trimming spaces, tabs and CRs. A duplicate block is
    removed if its lines total at least ``min_block_bytes``. A line of that size is therefore removed
    whenever any earlier document contains it, while shorter and blank lines are removed only as part
    of a duplicate block. A line or block is rare if it appears in at most ``rare_documents``
    documents; more frequent ones are removed without alignment.

    Duplicates are detected on the original input, and repeats within a document are kept. Ties on id
    are broken by text hash; rows equal in both count as one document. A null text stays null.

    Null ids sort last. Empty input returns no rows, and an existing ``removed_lines`` column is
    overwritten.
    """
    lines = transform(
        split(text_or_empty(), "\n"), lambda line: btrim(line, lit(_TRIM_CHARS))
    )
    fingerprints = stage_summary(
        docs.select(*alias_columns(document_key()), lines.alias("lines"))
        .select(
            *_DOC_KEY_COLUMNS,
            transform("lines", lambda line: xxhash64(line)).alias("hashes"),
            transform("lines", lambda line: octet_length(line)).alias("sizes"),
        )
        .distinct()
    )
    duplicate_lines = stage(_find_duplicate_lines(fingerprints))
    duplicate_blocks = stage_summary(
        _find_duplicate_blocks(_find_minimal_blocks(fingerprints, min_block_bytes))
    )
    is_long = col("size") >= min_block_bytes
    is_rare = col("n_documents") <= rare_documents
    pairs = _build_candidate_pairs(
        duplicate_lines.filter(is_rare), duplicate_blocks.filter(is_rare)
    )
    block_lines = explode(sequence("start", col("end") - 1))
    removals = (
        _align_pairs(pairs, fingerprints, min_block_bytes)
        .union(
            duplicate_lines.filter(is_long & ~is_rare).select(*_DOC_KEY_COLUMNS, "line")
        )
        .union(duplicate_blocks.filter(~is_rare).select(*_DOC_KEY_COLUMNS, block_lines))
        .groupBy(*_DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )
    annotated_docs = attach(docs, stage_summary(removals), document_key())
    removed_lines = col("removed_lines")
    return annotated_docs.withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _remove_lines(removed_lines)
            ),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Apply :func:`remove_duplicate_blocks` and drop documents that become blank as a result."""
    should_keep = (size("removed_lines") == 0) | col("text").rlike(r"\S")
    return apply_preserving_columns(
        docs, lambda df: remove_duplicate_blocks(df, **options).filter(should_keep)
    )


def _find_duplicate_lines(fingerprints: DataFrame) -> DataFrame:
    """Return each non-blank line found in an earlier document, with the ``first`` such document."""
    doc_key = struct(*_DOC_KEY_COLUMNS)
    duplicate_hashes = (
        fingerprints.select(
            doc_key.alias("document"), explode(array_distinct("hashes")).alias("hash")
        )
        .groupBy("hash")
        .agg(count("*").alias("n_documents"), F.min("document").alias("first"))
        .filter("n_documents > 1")
    )
    lines = (
        fingerprints.select(
            *_DOC_KEY_COLUMNS,
            posexplode(arrays_zip("hashes", "sizes")).alias("line", "of"),
        )
        .select(
            *_DOC_KEY_COLUMNS,
            "line",
            col("of.hashes").alias("hash"),
            col("of.sizes").alias("size"),
        )
        .filter("size > 0")
    )
    return (
        join_summary(lines, duplicate_hashes, "hash")
        .filter(col("first") != doc_key)
        .drop("hash")
    )


def _find_minimal_blocks(fingerprints: DataFrame, min_block_bytes: int) -> DataFrame:
    """Find the shortest blocks of at least ``min_block_bytes`` that start or end at each short line.

    Emits at most two rows per line. The minimal blocks within any block cover all its short lines.
    """

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            (hashes, doc_offsets), (sizes, _) = flatten_lists(
                batch["hashes"]
            ), flatten_lists(batch["sizes"])
            byte_offsets = sizes_to_offsets(sizes)
            short_lines = np.flatnonzero(sizes < min_block_bytes)
            forward_ends = np.searchsorted(
                byte_offsets, byte_offsets[short_lines] + min_block_bytes
            )
            backward_starts = (
                np.searchsorted(
                    byte_offsets,
                    byte_offsets[short_lines + 1] - min_block_bytes,
                    "right",
                )
                - 1
            )
            starts = np.append(short_lines, backward_starts)
            ends = np.append(forward_ends, short_lines + 1)
            rows = np.tile(segment_ids(doc_offsets)[short_lines], 2)
            in_bounds = (starts >= doc_offsets[rows]) & (ends <= doc_offsets[rows + 1])
            rows = rows[in_bounds]
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            yield (
                *batch.select(_DOC_KEY_COLUMNS).take(rows).columns,
                _hash_runs(hashes, starts, ends),
                starts - doc_offsets[rows],
                ends - doc_offsets[rows],
            )

    docs_with_short_lines = fingerprints.filter(array_min("sizes") < min_block_bytes)
    return map_batches(
        docs_with_short_lines,
        "rank long, variant long, hash long, start int, end int",
        extract_blocks,
    )


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each run of line hashes, independent of its start offset."""
    powers = np.full(len(hashes), GOLDEN_GAMMA).cumprod()
    inverses = np.full(
        len(hashes), pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64
    ).cumprod()
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes.view(np.uint64) * powers))
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]).view(np.int64)


def _find_duplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Return each block found in an earlier document, with the ``first`` such document."""
    doc_key = struct(*_DOC_KEY_COLUMNS)
    duplicate_hashes = (
        blocks.select(*_DOC_KEY_COLUMNS, "hash")
        .distinct()
        .groupBy("hash")
        .agg(count("*").alias("n_documents"), F.min(doc_key).alias("first"))
        .filter("n_documents > 1")
    )
    return (
        join_summary(blocks, duplicate_hashes, "hash")
        .filter(col("first") != doc_key)
        .drop("hash")
    )


def _build_candidate_pairs(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each document with its candidate sources and the line range to align against each.

    The range covers the blocks and lines matched to that source, extending each matched line up to
    the nearest lines matched to another source.
    """
    window = Window.partitionBy(*_DOC_KEY_COLUMNS).orderBy("line")
    return (
        lines.select(
            *_DOC_KEY_COLUMNS,
            "first",
            (lag("line", default=-1).over(window) + 1).alias("start"),
            lead("line", default=2**31 - 1).over(window).alias("end"),
        )
        .union(blocks.select(*_DOC_KEY_COLUMNS, "first", "start", "end"))
        .groupBy(*_DOC_KEY_COLUMNS, "first")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _align_pairs(
    pairs: DataFrame, fingerprints: DataFrame, min_block_bytes: int
) -> DataFrame:
    """Align each pair and return the later document's lines in sufficiently large common blocks."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows, line_numbers = [], []
            columns = batch.select(["old", "new", "sizes", "start"]).columns
            for row, values in enumerate(zip(*columns)):
                old_hashes, new_hashes, sizes, start = (
                    value.as_py() for value in values
                )
                for block in find_common_blocks(old_hashes, new_hashes):
                    if sum(sizes[index] for index in block) >= min_block_bytes:
                        rows += [row] * len(block)
                        line_numbers += [start + index for index in block]
            yield *batch.select(_DOC_KEY_COLUMNS).take(
                pa.array(rows, pa.int64())
            ).columns, line_numbers

    slice_args = col("start") + 1, least("end", size("hashes")) - col("start")
    later_docs = pairs.join(fingerprints.hint("merge"), _DOC_KEY_COLUMNS).select(
        *_DOC_KEY_COLUMNS,
        "first",
        "start",
        F.slice("hashes", *slice_args).alias("new"),
        F.slice("sizes", *slice_args).alias("sizes"),
    )
    earlier_docs = fingerprints.select(
        struct(*_DOC_KEY_COLUMNS).alias("first"), col("hashes").alias("old")
    )
    joined = later_docs.join(earlier_docs.hint("merge"), "first")
    return map_batches(joined, "rank long, variant long, line int", align_batches)


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
