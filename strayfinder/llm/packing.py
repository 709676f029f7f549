"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from strayfinder.llm.batches import sizes_to_offsets, segment_ids
from strayfinder.llm.bin_search import best_fit_decreasing, improve_packing
from strayfinder.llm.staging import stage
from strayfinder.llm.tokenizing import SEQUENCE_TOKENS

PIECES_PER_GROUP = 50_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces are
    hash-partitioned into groups of about ``group_pieces``, so each group has the corpus's length
    distribution and there is no key skew. Each group is packed by best-fit decreasing and improved
    by local search. Duplicate rows each get their own position. Raises ``ValueError`` if a length
    is null, below 1 or above ``capacity``.

    Ties on length are broken by input order. Empty input returns no rows. Existing columns with the
    output names are overwritten.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id().alias("row")
    indexed = stage(input_df.select(row_id, "length", struct("*").alias("all")))
    is_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = indexed.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces do not have a length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        row_ids = group["row"].to_numpy()
        lengths = group["length"].to_pylist()
        bins = improve_packing(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        order = np.concatenate(bins)
        bin_offsets = sizes_to_offsets([len(items) for items in bins])
        bin_starts = bin_offsets[segment_ids(bin_offsets)]
        token_offsets = sizes_to_offsets(np.array(lengths)[order])[:-1]
        return pa.table(
            {
                "row": row_ids[order],
                "sequence_id": row_ids[order[bin_starts]],
                "offset": token_offsets - token_offsets[bin_starts],
            }
        )

    n_groups = max(-(-n_pieces // group_pieces), 1)
    assignments = (
        indexed.select(
            "row", "length", pmod(xxhash64("row"), lit(n_groups)).alias("group")
        )
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "row long, sequence_id long, offset long")
    )
    return indexed.join(assignments.hint("merge"), "row").select(
        "all.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
