"""Find and remove benchmark passages in training text.

The word windows (n-grams) of the benchmark items are hashed and broadcast. Every document window
is looked up by hash, and each hit is verified by comparing the words. The corpus is not shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from strayfinder.llm.batches import (
    flatten_bytes,
    flatten_lists,
    segment_ids,
    concat_ranges,
    to_binary,
    to_lists,
)
from strayfinder.llm.corpus import (
    add_batch_columns,
    attach,
    apply_preserving_columns,
    text_digest,
    total_text_bytes,
)
from strayfinder.llm.staging import stage
from strayfinder.llm.words import Words, gram_hashes, split_words

WINDOW_WORDS = 13
# Maximum benchmark text per broadcast. Its window index takes about 15 times as much memory.
BLOCK_BYTES = 4 << 20

_FILTER_BITS = 22
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


class _WindowIndex(NamedTuple):
    """Index of the distinct windows in a set of benchmark items, sorted by hash."""

    hashes: np.ndarray
    has_prefix: np.ndarray
    sizes: np.ndarray
    distinct_sizes: list[int]
    word_numbers: np.ndarray
    vocabulary: pa.Array
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    one_in: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns measuring each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    item's windows are its n-grams of ``window`` words; a shorter item is one window, and a null or
    wordless item has none. The new columns are ``n_words``, ``hit_words`` (zero-based indices of
    the words inside any matching window), ``n_hit``, ``item_ids`` (distinct, sorted as strings; an
    item with a null id can match but is not listed) and ``contaminated`` (true if at least one
    word matches and the matching fraction is at least ``1 / one_in``).

    A benchmark larger than ``block_bytes`` is partitioned into blocks, with one corpus scan each.

    Null text has no words, and an empty benchmark matches nothing. Duplicate rows get the same
    result, empty input gives no rows, and existing columns with the new names are overwritten.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_blocks = -(-total_text_bytes(items) // block_bytes)
    if n_blocks > 1:
        marked = _scan_blocks(docs, items, window, n_blocks)
    else:
        marked = _scan_broadcast(docs, items, window)
    n_hit = F.size("hit_words").cast("long")
    return marked.withColumns(
        {
            "item_ids": array_sort(array_distinct(array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (n_hit * one_in >= col("n_words")),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by :func:`mark_contamination`, leaving the rest unchanged."""
    return apply_preserving_columns(
        docs,
        lambda df: mark_contamination(df, benchmark, **options).filter(
            "NOT contaminated"
        ),
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove each span of matching words, keeping all documents. Null text stays null."""

    def remove_spans(df: DataFrame) -> DataFrame:
        marked = mark_contamination(df, benchmark, **options)
        return add_batch_columns(
            marked, "text string", _remove_hit_words, "text", "hit_words"
        )

    return apply_preserving_columns(docs, remove_spans)


def _scan_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(
        tuple(_build_window_index(items.toArrow(), window))
    )
    return add_batch_columns(
        docs,
        _HITS_SCHEMA,
        lambda texts: _find_hits(texts, _WindowIndex(*index_bc.value)),
        "text",
    )


def _scan_blocks(
    docs: DataFrame, items: DataFrame, window: int, n_blocks: int
) -> DataFrame:
    """Scan the corpus once per benchmark block, then join the merged hits to the documents."""
    texts = docs.select(text_digest().alias("digest"), "text")
    block_hits = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        hits = _scan_broadcast(texts, block_items, window).drop("text")
        block_hits.append(
            stage((hits.filter("size(hit_words) > 0") if block else hits).distinct())
        )
    merged = (
        reduce(DataFrame.union, block_hits)
        .groupBy("digest")
        .agg(
            F.max("n_words").alias("n_words"),
            expr(
                "array_sort(array_distinct(flatten(collect_list(hit_words)))) AS hit_words"
            ),
            flatten(collect_list("item_ids")).alias("item_ids"),
        )
    )
    return attach(docs, stage(merged), {"digest": text_digest()})


def _build_window_index(items: pa.Table, window: int) -> _WindowIndex:
    words = split_words(items["text"].combine_chunks())
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - window + 1, lengths > 0)
    item_idx = np.repeat(np.arange(len(lengths)), counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    sizes = np.minimum(lengths, window)[item_idx]

    word_hashes = words.hashes()
    hashes = np.zeros(len(starts), np.uint64)
    encoded = words.strings().dictionary_encode()
    word_ids = np.full((len(starts), window), -1, np.int32)
    distinct_sizes = np.unique(sizes).tolist()
    for size in distinct_sizes:
        selected = np.flatnonzero(sizes == size)
        hashes[selected] = gram_hashes(word_hashes, size)[starts[selected]]
        ngrams = np.lib.stride_tricks.sliding_window_view(
            encoded.indices.to_numpy(), size
        )
        word_ids[selected, :size] = ngrams[starts[selected]]

    order = np.argsort(hashes)
    word_ids = word_ids[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (word_ids[1:] != word_ids[:-1]).any(axis=1)
    has_prefix = np.zeros(1 << _FILTER_BITS, bool)
    has_prefix[hashes >> (64 - _FILTER_BITS)] = True
    return _WindowIndex(
        hashes=hashes[order][is_new],
        has_prefix=has_prefix,
        sizes=sizes[order][is_new],
        distinct_sizes=distinct_sizes,
        word_numbers=word_ids[is_new],
        vocabulary=encoded.dictionary,
        item_bounds=np.append(np.flatnonzero(is_new), len(order)),
        items=item_idx[order],
        item_ids=items["item_id"].combine_chunks(),
    )


def _find_hits(
    texts: pa.Array, windows: _WindowIndex
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    words = split_words(texts)
    hashes = words.hashes()
    is_hit = np.zeros(len(hashes), bool)
    match_keys = [np.empty(0, np.int64)]
    for size in windows.distinct_sizes:
        text_idx, starts, window_idx = _find_occurrences(
            words, gram_hashes(hashes, size), size, windows
        )
        is_hit[starts[:, None] + np.arange(size)] = True
        match_keys.append(text_idx << 32 | window_idx)
    text_idx, window_idx = np.divmod(np.unique(np.concatenate(match_keys)), 1 << 32)
    counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
    item_ids = windows.item_ids.take(
        windows.items[concat_ranges(windows.item_bounds[window_idx], counts)]
    )
    item_offsets = np.searchsorted(
        np.repeat(text_idx, counts), np.arange(len(texts) + 1)
    )

    hit_idx = np.flatnonzero(is_hit)
    hit_offsets = np.searchsorted(hit_idx, words.bounds)
    hit_words = to_lists(hit_idx - words.bounds[segment_ids(hit_offsets)], hit_offsets)
    return np.diff(words.bounds), hit_words, to_lists(item_ids, item_offsets)


def _find_occurrences(
    words: Words, ngram_hashes: np.ndarray, size: int, windows: _WindowIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text, start word and window indices of each verified match of ``size`` words."""
    starts = np.flatnonzero(
        windows.has_prefix[(ngram_hashes >> (64 - _FILTER_BITS)).view(np.int64)]
    )
    low = np.searchsorted(windows.hashes, ngram_hashes[starts])
    counts = np.searchsorted(windows.hashes, ngram_hashes[starts], "right") - low
    starts = np.repeat(starts, counts)
    window_idx = concat_ranges(low, counts)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    is_valid = (starts + size <= words.bounds[text_idx + 1]) & (
        windows.sizes[window_idx] == size
    )
    text_idx = text_idx[is_valid]
    starts = starts[is_valid]
    window_idx = window_idx[is_valid]

    actual = words.strings((starts[:, None] + np.arange(size)).ravel())
    expected = windows.vocabulary.take(windows.word_numbers[window_idx, :size].ravel())
    is_match = (
        pc.equal(actual, expected)
        .to_numpy(zero_copy_only=False)
        .reshape(-1, size)
        .all(axis=1)
    )
    return text_idx[is_match], starts[is_match], window_idx[is_match]


def _remove_hit_words(texts: pa.Array, hit_words: pa.Array) -> list[pa.Array]:
    words = split_words(texts, lower=False)
    positions, offsets = flatten_lists(hit_words)
    hit_idx = positions + words.bounds[segment_ids(offsets)]
    continues_span = (np.diff(hit_idx, prepend=-2) == 1) & (positions > 0)
    starts = np.where(continues_span, words.ends[hit_idx - 1], words.starts[hit_idx])
    drop_idx = concat_ranges(starts, words.ends[hit_idx] - starts)
    data, text_offsets = flatten_bytes(texts)
    cleaned = to_binary(
        np.delete(data, drop_idx),
        text_offsets - np.searchsorted(drop_idx, text_offsets),
    )
    return [pc.if_else(texts.is_valid(), cleaned.view(pa.string()), None)]
